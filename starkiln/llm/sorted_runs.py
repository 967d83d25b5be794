"""LSM-style sorted runs: an append-only keyed table written in batches.

Each run is bucketed Parquet sorted by key, so a sort-merge join shuffles only the other side. When
a level reaches ``fan_out`` runs, they are compacted into a single run at the next level. This keeps
both write amplification and the number of runs read per batch logarithmic.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkiln.sources.folders import Folder


@dataclass(frozen=True)
class Manifest:
    """A snapshot of the table: each run's level, keyed by folder name, and committed batch IDs."""

    buckets: int
    number: int = 0
    levels: dict[str, int] = field(default_factory=dict)
    batches: list[str] = field(default_factory=list)


class SortedRuns:
    """Sorted runs stored under ``location``. Duplicate keys resolve to the max of each column.

    A run is written before the manifest that commits it, so an interrupted write leaves the
    previous state intact. ``buckets`` is fixed by the first batch and defaults to
    ``spark.sql.shuffle.partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        fan_out: int,
        buckets: int | None = None,
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self._spark = spark
        self._schema = schema
        self._key = list(key)
        self._fan_out = fan_out
        self._runs = Folder(spark, f"{location}/runs")
        self._manifests = Folder(spark, f"{location}/manifests")
        if manifests := self._manifests.entries():
            self.manifest = Manifest(
                **json.loads(self._manifests.read_text(manifests[-1].name))
            )
        else:
            self.manifest = Manifest(
                buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            )

    def read(self) -> list[DataFrame]:
        """Return the current runs, oldest first."""
        return [self._read(name) for name in self.manifest.levels]

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch as a level-0 run, then compact any full levels."""
        levels = {**self.manifest.levels, self._write(df): 0}
        self._save(levels=levels, batches=[*self.manifest.batches, batch_id])
        level = 0
        while len(runs_to_compact := self._names_at(level)) >= self._fan_out:
            compacted = self._write(
                reduce(DataFrame.unionByName, map(self._read, runs_to_compact))
            )
            remaining = {
                name: lvl for name, lvl in self.manifest.levels.items() if lvl != level
            }
            level += 1
            self._save(levels={**remaining, compacted: level})

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or uncommitted runs for a retention job to delete."""
        run_names = (entry.name for entry in self._runs.entries())
        return [
            self._path(name) for name in run_names if name not in self.manifest.levels
        ]

    def _names_at(self, level: int) -> list[str]:
        return [name for name, lvl in self.manifest.levels.items() if lvl == level]

    def _write(self, df: DataFrame) -> str:
        """Write a new run and return its name.

        Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        """
        name = f"run_{uuid4().hex}"
        buckets = self.manifest.buckets
        aggs = [
            F.max(column).alias(column)
            for column in df.columns
            if column not in self._key
        ]
        run = df.repartition(buckets, *self._key).groupBy(self._key).agg(*aggs)
        writer = (
            run.write.format("parquet").bucketBy(buckets, self._key).sortBy(self._key)
        )
        writer.saveAsTable(name, path=self._path(name))
        self._spark.sql(f"DROP TABLE {name}")
        return name

    def _read(self, name: str) -> DataFrame:
        """Read a run via a short-lived catalog table; the DataFrame retains the bucket spec."""
        table = f"run_{uuid4().hex}"
        key = ", ".join(self._key)
        location = self._path(name).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table} ({self._schema}) USING parquet CLUSTERED BY ({key}) "
            f"SORTED BY ({key}) INTO {self.manifest.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            return self._spark.table(table)
        finally:
            self._spark.sql(f"DROP TABLE {table}")

    def _save(self, **changes) -> None:
        manifest = replace(self.manifest, number=self.manifest.number + 1, **changes)
        self._manifests.create_text(
            f"{manifest.number:010}.json", json.dumps(asdict(manifest))
        )
        self.manifest = manifest

    def _path(self, name: str) -> str:
        return f"{self._runs.path}/{name}"
