"""A common query interface for the sales star schema, whether stored or derived from silver.

Logically, the fact table is always the order lines left-joined to both dimensions. Callers request
the attributes they need, and joins that cannot affect the result are pruned.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, year

from starkiln.functions.dates import month_of
from starkiln.functions.nulls import isin_null_safe
from starkiln.operators.distinct import Measure, totals_with_distinct_counts
from starkiln.operators.joins import (
    Lookup,
    attach_all,
    frequent_keys,
    find_duplicate_key_rows,
)
from starkiln.operators.ordering import add_surrogate_keys
from starkiln.session import materialize, run_concurrently, estimate_task_count


class StoredDimension:
    """A dimension table whose unique surrogate ``key`` is already present on the order lines."""

    def __init__(self, table: DataFrame, key: str):
        self.members = self.keyed = table
        self.key = self.link = key
        self.links = table.select(key)

    def lookup(self, columns: Sequence[str]) -> Lookup | None:
        """Return a lookup for this dimension's attributes in ``columns``, or None if not needed."""
        selected = [
            name
            for name in columns
            if name in self.members.columns and name != self.key
        ]
        return (
            Lookup(self.members.select(self.link, *selected), self.link)
            if selected
            else None
        )

    def presence(self) -> None:
        """Return None: unmatched order lines already have a null key, so no join is needed."""


@dataclass
class DerivedDimension:
    """A dimension joined to order lines on a natural key, ``link``, which may have duplicates.

    Generating surrogate keys sorts the whole dimension, so it is deferred until ``key`` is needed.
    Order lines keep their own ``link`` column, so grouping by it includes unmatched values.
    """

    build: Callable[[], DataFrame]
    attributes: Collection[str]
    key: str
    link: str
    key_order: Sequence[str]
    _lookups: dict[tuple[str, ...], Lookup] = field(default_factory=dict, init=False)

    @cached_property
    def members(self) -> DataFrame:
        """The dimension rows without surrogate keys."""
        return self.build()

    @cached_property
    def keyed(self) -> DataFrame:
        """The dimension table with dense surrogate keys."""
        return add_surrogate_keys(self.members, self.key_order, self.key)

    @cached_property
    def links(self) -> DataFrame:
        """The materialized natural key column, with one row per dimension member."""
        return materialize(self.members.select(self.link))

    def lookup(self, columns: Sequence[str]) -> Lookup:
        """Return a lookup for this dimension's subset of ``columns``, cached per instance."""
        available = {self.key, *self.attributes} - {self.link}
        selected = tuple(name for name in columns if name in available)
        if selected not in self._lookups:
            self._lookups[selected] = (
                self._describing(selected) if selected else self._multiplying()
            )
        return self._lookups[selected]

    def presence(self) -> Lookup:
        """Return a lookup that sets ``key`` to true on a match, without building surrogate keys."""
        return Lookup(self.links.withColumn(self.key, lit(True)), self.link)

    def _describing(self, columns: Sequence[str]) -> Lookup:
        if self.key in columns:
            return Lookup(self.keyed.select(self.link, *columns), self.link)
        return Lookup(materialize(self.members.select(self.link, *columns)), self.link)

    def _multiplying(self) -> Lookup:
        """Return a key-only lookup to preserve join fan-out, which only duplicate keys cause."""
        full_lookup = Lookup(self.links, self.link)
        if full_lookup.is_small:
            return full_lookup
        return Lookup(
            materialize(find_duplicate_key_rows(self.links, self.link)), self.link
        )


Dimension = StoredDimension | DerivedDimension


@dataclass(frozen=True)
class Star:
    """A star schema of order lines with customer and product dimensions."""

    lines: DataFrame
    customers: Dimension
    products: Dimension

    def where(self, condition: Column) -> "Star":
        """Return a copy filtered by ``condition``, which may only reference order line columns."""
        return replace(self, lines=self.lines.where(condition))

    def dated(self) -> "Star":
        """Return a copy that excludes order lines with a null order date."""
        return self.where(isnotnull("order_date"))

    def sales(self, *attributes: str) -> DataFrame:
        """Return fact rows with ``order_year``, ``order_month`` and requested dimension columns."""
        return self._lines_with(self._lookups(attributes))

    def sales_for_reuse(self, *columns: str) -> DataFrame:
        """Select only the given fact columns and dimension attributes, for repeated reads.

        Broadcast joins are cheaper to recompute than to store; shuffle joins are materialized.
        """
        lookups = self._lookups(columns)
        df = self._lines_with(lookups).select(*columns)
        return df if all(lookup.is_small for lookup in lookups) else materialize(df)

    def sales_with_orphans(self) -> DataFrame:
        """Return fact rows with an ``is_orphan`` flag, true if either dimension has no match."""
        builders = [self.products.presence, self.customers.presence]
        lookups = [
            lookup
            for lookup in run_concurrently(self.lines.sparkSession, builders)
            if lookup
        ]
        keys = self.products.key, self.customers.key
        is_orphan = isnull(keys[0]) | isnull(keys[1])
        return self._lines_with(lookups).withColumn("is_orphan", is_orphan).drop(*keys)

    def totals(self, *by: str, **amounts: str | Column) -> DataFrame:
        """Sum ``amounts``, grouped by any fact columns or dimension attributes."""
        return self._aggregated(
            by, {name: (F.sum, amount) for name, amount in amounts.items()}
        )

    def order_spans(self, *by: str) -> DataFrame:
        """Return the ``first_order`` date, ``last_order`` date and total ``spending`` per group."""
        measures = {
            "first_order": (F.min, "order_date"),
            "last_order": (F.max, "order_date"),
            "spending": (F.sum, "sales_amount"),
        }
        return self._aggregated(by, measures)

    def member_totals(
        self,
        dimension: Dimension,
        measures: Mapping[str, Measure],
        distinct: Mapping[str, str],
    ) -> DataFrame:
        """Compute ``measures`` and ``distinct`` counts per ``dimension`` key, including null.

        The join and aggregation run in fixed-size tasks, so a larger input increases the task
        count rather than the memory per task.
        """
        builders = [
            partial(self._lookups, [dimension.key, *distinct.values()]),
            partial(self._workload, dimension.link),
        ]
        lookups, (num_tasks, hot_join_keys) = run_concurrently(
            self.lines.sparkSession, builders
        )
        # Any number of rare join keys can be unmatched, so always treat null as a hot key.
        hot_keys = [None]
        if hot_join_keys:
            hot_rows = dimension.keyed.where(
                isin_null_safe(col(dimension.link), hot_join_keys)
            )
            hot_keys += [key for (key,) in hot_rows.select(dimension.key).collect()]
        df = self._lines_with(lookups, num_tasks)
        return totals_with_distinct_counts(
            df, dimension.key, measures, distinct, hot_keys, num_tasks
        )

    def _workload(self, join_key: str) -> tuple[int, Collection]:
        """Return the estimated task count and the hot ``join_key`` values that would cause skew."""
        num_tasks = estimate_task_count(self.lines)
        return num_tasks, frequent_keys(self.lines, join_key, num_tasks)

    def _aggregated(
        self, by: Sequence[str], measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Pre-aggregate per product or customer, join that dimension, then aggregate by ``by``.

        The join processes one row per member rather than one per order line, which avoids skew.
        Measures must use functions that support re-aggregation: sum, min and max.
        """
        lookups = self._lookups(by)
        deferred = next(
            (lookup for lookup in lookups if len(lookup.table.columns) > 1), None
        )
        df = self._lines_with([lookup for lookup in lookups if lookup is not deferred])
        partial_aggs = [
            agg_func(value).alias(name) for name, (agg_func, value) in measures.items()
        ]
        if deferred is None:
            return df.groupBy(*by).agg(*partial_aggs)

        group_columns = [name for name in by if name not in deferred.table.columns]
        pre_aggregated = df.groupBy(deferred.on, *group_columns).agg(*partial_aggs)
        final_aggs = [
            agg_func(name).cast(pre_aggregated.schema[name].dataType).alias(name)
            for name, (agg_func, _) in measures.items()
        ]
        return (
            deferred.attach(pre_aggregated, hot_keys={}).groupBy(*by).agg(*final_aggs)
        )

    def _lookups(self, columns: Sequence[str]) -> list[Lookup]:
        builders = [
            partial(self.products.lookup, columns),
            partial(self.customers.lookup, columns),
        ]
        return [
            lookup
            for lookup in run_concurrently(self.lines.sparkSession, builders)
            if lookup
        ]

    def _lines_with(
        self, lookups: Sequence[Lookup], num_tasks: int | None = None
    ) -> DataFrame:
        """Add period columns to the order lines and join ``lookups``.

        Hot keys are salted using two columns that most analyses already read.
        """
        periods = {
            "order_year": year("order_date"),
            "order_month": month_of("order_date"),
        }
        df = self.lines.withColumns(periods)
        return attach_all(df, lookups, ["order_date", "sales_amount"], num_tasks)
