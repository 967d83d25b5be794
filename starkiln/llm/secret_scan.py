"""Incremental secret scanning of all file versions, deduplicated by content hash.

Each version's text is identified by its SHA-256 hash, the *blob*. A ledger records which blobs have
been scanned with which rule versions, along with the findings. A scan processes only the (blob,
rule) pairs missing from the ledger, then joins the findings back to every path that references the
blob. Implemented entirely in Spark SQL.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from starkiln.llm.columns import packed, unpack_columns
from starkiln.operators.joins import Lookup, try_broadcast
from starkiln.sources.folders import truncate_lineage
from starkiln.sources.tables import Table

# An entry with a null start only marks the blob as scanned by that rule.
_LEDGER_SCHEMA = "blob string, rule string, start int, end int"


class Rule(NamedTuple):
    """A Java regex whose leftmost, non-overlapping matches are reported as secrets of ``kind``.

    A match is discarded, and its text is not rescanned, if capture group ``group`` is shorter than
    ``min_length`` characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so editing a rule triggers a rescan of every blob."""
        return sha256(repr(tuple(self)).encode()).hexdigest()[:16]


# Assignments to common credential names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials detected by their enclosing format.
FORMAT_RULES = (
    Rule(
        "pem",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"
        r"(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+"),
    Rule("bearer", r"Bearer\x20[\w.~+/-]{20,}+=*+"),
    Rule("login", r"://[^\s/:@]++:[^\s/@]++@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """Persistent scan history, stored under ``location``. Secret values are never stored.

    Each scan commits its entries atomically, so an interrupted scan is safe to rerun.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = Table(spark, location)
        self._table.create(StructType.fromDDL(_LEDGER_SCHEMA))

    def entries(self) -> DataFrame:
        return self._table.read()

    def scan(
        self, versions: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> DataFrame:
        """Return ``versions`` with ``text`` replaced by ``blob`` and ``findings`` columns.

        ``findings`` is an array of (kind, start, end), sorted by start and then by rule order.
        Offsets are in code points, end exclusive. Null text is treated as empty and has no
        findings; long text is never truncated. Other columns, such as path and commit, pass through
        unchanged (including nulls and duplicates) unless named ``blob`` or ``findings``. Empty
        input returns an empty DataFrame.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("a scan needs at least one rule")
        text = coalesce("text", lit(""))
        hashed = versions.withColumns({"text": text, "blob": sha2(text, 256)})
        paths = truncate_lineage(packed(hashed.drop("text"), blob=col("blob")))

        prefilter = _build_blob_prefilter(
            paths, among=self.entries().count() // len(rules)
        )
        pending = truncate_lineage(
            _find_unscanned_blobs(paths, prefilter(self.entries()), rules)
        )
        if not pending.isEmpty():
            texts = _build_blob_prefilter(pending, among=paths.count())(
                hashed.select("blob", "text")
            )
            # Duplicates are dropped before the shuffle, so no blob becomes a hot key.
            texts = texts.dropDuplicates(["blob"]).join(pending, "blob")
            scan_markers = pending.select("blob", explode("rules").alias("rule"))
            entries = _scan_texts(texts, rules).unionByName(
                scan_markers, allowMissingColumns=True
            )
            self._table.append(entries, part=uuid4().hex)

        blob_findings = truncate_lineage(
            _findings_by_blob(prefilter(self.entries()), rules)
        )
        joined = Lookup(blob_findings, "blob").attach(paths)
        return unpack_columns(joined, findings=coalesce("findings", array()))


def _build_blob_prefilter(
    targets: DataFrame, among: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a broadcast semi-join filter that drops non-target blobs before the next shuffle.

    The filter is a no-op unless ``targets`` has fewer than ``among / 2`` rows and can be broadcast.
    """
    keys = (
        try_broadcast(targets.select("blob")) if 2 * targets.count() < among else None
    )
    return lambda df: df if keys is None else df.join(keys, "blob", "left_semi")


def _find_unscanned_blobs(
    paths: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, each with its pending rule versions."""
    rule_versions = [rule.version for rule in rules]
    scan_markers = entries.where(isnull("start") & col("rule").isin(rule_versions))
    scanned = scan_markers.groupBy("blob").agg(collect_set("rule").alias("seen"))
    pending_rules = array_except(lit(rule_versions), coalesce("seen", array()))
    blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", pending_rules.alias("rules")).where(size("rules") > 0)


def _findings_by_blob(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_order = array_position(lit([rule.version for rule in rules]), col("rule"))
    kinds = lit([rule.kind for rule in rules])
    spans = entries.where(isnotnull("start")).withColumn(
        "order", rule_order.cast("int")
    )
    sorted_spans = sort_array(collect_list(struct("start", "order", "end")))

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span.order).alias("kind")
        return struct(kind, span.start.alias("start"), span.end.alias("end"))

    findings = transform(sorted_spans, to_finding).alias("findings")
    return spans.where(col("order") > 0).groupBy("blob").agg(findings)


def _scan_texts(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return a ledger entry for each match in ``texts``.

    Spark returns regex matches and the gaps between them, but not their offsets. Offsets are
    computed as the cumulative sum of gap and match lengths per text and rule.
    """

    def extract_matches(rule: Rule) -> Column:
        pattern = lit(rule.pattern)
        gaps = transform(split("text", pattern), length)
        lengths = transform(regexp_extract_all("text", pattern, 0), length)
        secrets = regexp_extract_all("text", pattern, rule.group)
        is_valid = transform(secrets, lambda secret: length(secret) >= rule.min_length)
        matches = arrays_zip(
            gaps.alias("gap"), lengths.alias("length"), is_valid.alias("passes")
        )
        applies = array_contains("rules", rule.version) & regexp_like("text", pattern)
        return struct(
            lit(rule.version).alias("rule"), when(applies, matches).alias("steps")
        )

    by_rule = texts.select("blob", inline(array(*map(extract_matches, rules))))
    matches = by_rule.select(
        "blob", "rule", posexplode("steps").alias("number", "step")
    )
    window = Window.partitionBy("blob", "rule").orderBy("number")
    end = F.sum(col("step.gap") + col("step.length")).over(window).cast("int")
    spans = matches.withColumn("end", end).where("step.passes")
    return spans.select(
        "blob", "rule", (col("end") - col("step.length")).alias("start"), "end"
    )
