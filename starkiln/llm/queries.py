"""Queries that run each corpus operator over a full table, given (spark, data_dir).

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Results contain SHA-256 digests in place of full texts.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from starkiln.llm.decontamination import find_leaks
from starkiln.llm.hyperminhash import HyperMinHash
from starkiln.llm.line_dedup import dedup_lines
from starkiln.llm.mixing import plan_mix
from starkiln.llm.near_dedup import near_duplicate_groups
from starkiln.llm.neighbours import PermutationIndex
from starkiln.llm.personal_data import DETECTORS, detect_personal_data
from starkiln.llm.quality import fit_quality, rank_quality
from starkiln.llm.secret_scan import BASE_RULES, BlobLedger
from starkiln.llm.toxicity import ToxicityModel, fit_toxicity
from starkiln.llm.training import in_fold
from starkiln.llm.url_filter import ALLOW, BLOCK, filter_urls
from starkiln.sources.folders import create_scratch_folder

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

# (number of folds, fold held out from training)
QUALITY_HOLDOUT_FOLD = (4, 2)
TOXICITY_HOLDOUT_FOLD = (5, 0)

QUERY_ID_MODULUS = 100


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, excluding labels in the holdout fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.where(~in_fold("doc_id", *TOXICITY_HOLDOUT_FOLD)))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match counts and digest, plus the spans from all rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = BlobLedger(spark, create_scratch_folder(spark)).scan(docs)
    kinds = [rule.kind for rule in BASE_RULES]
    base_spans = F.filter("findings", lambda span: span.kind.isin(kinds))
    return _summarize_spans(scanned.withColumn("base", base_spans), kinds)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a 150% corpus mix with source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction (score >= 0.7), with a 25% holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", *QUALITY_HOLDOUT_FOLD)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = col("kept").cast("int").alias("predicted")
    ranked = rank_quality(docs, model)
    return ranked.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "quantile"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction (score >= 0.5), with a 20% holdout."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, data_dir).score("text").alias("score")
    scored = docs.select(
        "doc_id", in_fold("doc_id", *TOXICITY_HOLDOUT_FOLD).alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    cleaned = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents),
lines AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) + bool_or(doc_id IS NULL)::int >= 5),
judged AS (
    SELECT *, coalesce(doc_id < keeper, keeper IS NOT NULL) AS goes
    FROM keyed LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to trees trained on the rule verdicts."""
    classified = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.where(vectors.vec_id % QUERY_ID_MODULUS == 0)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, maximum similarity and item ids."""
    docs = read_table(spark, data_dir, "documents")
    return find_leaks(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        zeroifnull(array_max("leaks.similarity")).alias("similarity"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, HyperMinHash(shingle_size=4))


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plain PII counts and digest, plus all spans, obfuscated or not."""
    docs = read_table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", detect_personal_data("text").alias("findings"))
    base_spans = F.filter("findings", lambda span: ~span.disguised)
    return _summarize_spans(scanned.withColumn("base", base_spans), DETECTORS)


def _summarize_spans(df: DataFrame, kinds: Iterable[str]) -> DataFrame:
    """Return counts by kind and a digest of the ``base`` spans, plus all ``findings`` as text."""

    def format_spans(spans_col: str) -> Column:
        formatted = transform(
            spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    return df.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("findings").alias("spans"),
    )
