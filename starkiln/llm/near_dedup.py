"""Near-duplicate detection with HyperMinHash.

Texts whose sketches match in an LSH band share a *bucket* and become candidates. The similarity of
a candidate pair is estimated from the registers, then verified on the full shingle sets. Pairs are
never materialised as rows: texts are compared in bounded *blocks*, and each task emits only the
edges needed to connect its matches.

1. Texts with identical shingle sets are deduplicated, so exact duplicates add no comparisons.
2. Texts are assigned to blocks with most of their candidates, and each block is clustered
   independently. This connects nearly all of a large near-duplicate cluster at linear cost.
3. A text that still shares a bucket with another component is replicated to that component's
   blocks. Only the smaller component is replicated, so large clusters do not move. Texts that
   provably share too few shingles with other components, such as those that only share a template,
   are pruned. Every other candidate is checked.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from starkiln.llm.columns import packed, unpack_columns
from starkiln.llm.hyperminhash import HyperMinHash
from starkiln.llm.words import decode_texts, batch_texts, text_udf
from starkiln.operators.components import connected_components
from starkiln.operators.joins import Lookup, broadcast_if_small, filter_by_keys
from starkiln.sources.folders import truncate_lineage

BLOCK_SIZE = 1000

# Each text takes one slot in a block, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 1000


def near_duplicate_groups(
    docs: DataFrame, scheme: HyperMinHash = HyperMinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. A task compares up to about twice ``block_size`` texts at a time, or fewer if
    they are long; the block size does not affect the result.

    Null, empty and blank texts have no shingles and never match; long texts are not truncated.
    Rows that share an id are treated as one document with the union of their edges. A row with a
    null id never matches, has a null ``component_id`` and is kept. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = truncate_lineage(sketch(texts, scheme))
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    texts = _drop_duplicate_rows(texts, eligible)
    canonical = _with_canonical_ids(eligible)
    members = truncate_lineage(
        _bucket_members(canonical.where("doc_id = original"), scheme)
    )
    assignments = truncate_lineage(_assign_blocks(members, block_size))

    local_cells = assignments.selectExpr(
        "doc_id",
        "doc_id AS component",
        "explode(blocks) AS cell",
        "true AS asks",
        "true AS hosts",
    )
    edges = _confirmed_links(local_cells, texts, scheme).union(
        canonical.select("doc_id", "original")
    )
    local_roots = _build_root_lookup(edges)

    ranked = _rank_components(_relabel_components(assignments, "doc_id", local_roots))
    unresolved = _find_unresolved_members(members, ranked)
    cross_block_cells = _build_cross_block_cells(
        _find_link_candidates(unresolved, texts, scheme), unresolved, ranked, block_size
    )
    global_roots = _build_root_lookup(
        _confirmed_links(cross_block_cells, texts, scheme)
    )

    labelled = _relabel_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", local_roots
    )
    return _relabel_components(labelled, "component", global_roots).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: HyperMinHash = HyperMinHash()
) -> DataFrame:
    """Return the rows of the documents kept by ``near_duplicate_groups``, with all columns."""
    duplicate_ids = truncate_lineage(
        near_duplicate_groups(docs, scheme).where("NOT kept").select("doc_id")
    )
    packed_docs = packed(docs, doc_id=col("doc_id"))
    return unpack_columns(
        packed_docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
    )


def sketch(texts: DataFrame, scheme: HyperMinHash) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the shingle set's ``digest`` and 16-bit ``registers``."""

    def sketch_batch(batch: list[str]) -> list[tuple]:
        shingle_sets = scheme.shingle_sets(batch)
        return [
            (
                len(shingles),
                blake2b(shingles, digest_size=16).hexdigest(),
                registers.tobytes(),
            )
            for shingles, registers in zip(shingle_sets, scheme.registers(shingle_sets))
        ]

    sketch_udf = text_udf(
        sketch_batch, "n_shingles bigint, digest string, registers binary"
    )
    return texts.select("doc_id", sketch_udf("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _drop_duplicate_rows(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Deduplicate rows so that joining texts by id cannot grow a cell without bound.

    Only texts whose id occurs more than once are shuffled.
    """
    counts = sketches.groupBy("doc_id").count()
    duplicate_ids = truncate_lineage(counts.where("count > 1").select("doc_id"))
    if duplicate_ids.isEmpty():
        return texts
    deduplicated = truncate_lineage(
        filter_by_keys(texts, duplicate_ids, "doc_id", "left_semi").distinct()
    )
    return filter_by_keys(texts, duplicate_ids, "doc_id", "left_anti").unionByName(
        deduplicated
    )


def _with_group_min_id(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` with the minimum id per ``key``, or null if the key is unique."""
    groups = rows.groupBy(key).agg(
        F.min("doc_id").alias(name), count("*").alias("peers")
    )
    return Lookup(
        truncate_lineage(groups.where("peers > 1").drop("peers")), key
    ).attach(rows)


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    with_min_id = _with_group_min_id(sketches, "digest", "original")
    return with_min_id.withColumn("original", coalesce("original", "doc_id"))


def _bucket_members(sketches: DataFrame, scheme: HyperMinHash) -> DataFrame:
    """Return one row per text and non-singleton LSH bucket, with the bucket's minimum id."""
    band_bytes = 2 * scheme.band_width
    bands = sketches.withColumn(
        "band", explode(sequence(lit(0), lit(scheme.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("registers", col("band") * band_bytes + 1, band_bytes)
    )
    members = bands.select(bucket.alias("bucket"), "doc_id", "n_shingles")
    return _with_group_min_id(members, "bucket", "leader").where(isnotnull("leader"))


def _partition_count_lookup(rows: DataFrame, group: str, block_size: int) -> Lookup:
    """Return the number of block-sized partitions (``parts``) needed for each ``group``."""
    n_partitions = ceil(
        (count("*") + F.sum("n_shingles") / _SHINGLES_PER_SLOT) / block_size
    )
    return Lookup(
        truncate_lineage(rows.groupBy(group).agg(n_partitions.alias("parts"))), group
    )


def _hash_partition(seed: int) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), "parts")


def _assign_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each text to ``blocks``, using its smallest candidate id as the blocking key.

    Oversized groups are partitioned, with each text hashed twice so that the partitions overlap
    and stay connected.
    """
    blocking_keys = members.groupBy("doc_id").agg(
        F.min("leader").alias("home"), F.min("n_shingles").alias("n_shingles")
    )
    blocks = array_distinct(
        array(*(xxhash64("home", _hash_partition(seed)) for seed in (1, 2)))
    )
    with_counts = _partition_count_lookup(blocking_keys, "home", block_size).attach(
        blocking_keys
    )
    return with_counts.select("doc_id", "n_shingles", blocks.alias("blocks"))


def _rank_components(assignments: DataFrame) -> DataFrame:
    """Return each text's first ``block`` and a ``rank`` that orders components by size."""
    sizes = Lookup(
        truncate_lineage(assignments.groupBy("component").count()), "component"
    )
    rank = struct("count", "component").alias("rank")
    block = col("blocks")[0].alias("block")
    return truncate_lineage(
        sizes.attach(assignments).select("doc_id", "n_shingles", block, rank)
    )


def _find_unresolved_members(members: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components and multiple blocks."""
    members = Lookup(ranked, "doc_id").attach(members.select("bucket", "doc_id"))
    buckets = members.groupBy("bucket").agg(
        F.max("rank").alias("highest"),
        F.min("n_shingles").alias("fewest_shingles"),
        expr("min(rank) < max(rank) AND min(block) < max(block) AS is_mixed"),
    )
    mixed_buckets = Lookup(truncate_lineage(buckets.where("is_mixed")), "bucket")
    return truncate_lineage(mixed_buckets.attach(members).where("is_mixed"))


def _find_link_candidates(
    unresolved: DataFrame, texts: DataFrame, scheme: HyperMinHash
) -> DataFrame:
    """Return the members that could still match a higher-ranked component in their bucket.

    A text's overlap with any match is bounded by the number of its shingles that occur in other
    components. It is pruned if that bound is too low even for the bucket's smallest text.
    """
    shingle_udf = text_udf(
        lambda batch: [hashes.view(np.int64) for hashes in scheme.shingle_sets(batch)],
        "array<bigint>",
    )
    unresolved_docs = unresolved.groupBy("doc_id", "rank.component").agg(
        expr("bool_or(rank < highest) AS is_lower")
    )
    shingle_sets = texts.join(broadcast_if_small(unresolved_docs), "doc_id").withColumn(
        "shingle", shingle_udf("text")
    )
    shingles = truncate_lineage(shingle_sets.drop("text")).withColumn(
        "shingle", explode("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(component) < max(component) AS is_shared")
    )
    shared = Lookup(truncate_lineage(shingle_flags.where("is_shared")), "shingle")
    counts = (
        shared.attach(shingles.where("is_lower"))
        .where("is_shared")
        .groupBy("doc_id")
        .count()
    )
    lower_ranked = Lookup(truncate_lineage(counts), "doc_id").attach(
        unresolved.where("rank < highest")
    )
    return lower_ranked.where(
        scheme.suffices(col("count"), expr("n_shingles + fewest_shingles"))
    )


def _build_cross_block_cells(
    candidates: DataFrame, unresolved: DataFrame, ranked: DataFrame, block_size: int
) -> DataFrame:
    """Build cells that co-locate each candidate with higher-ranked components in other blocks."""
    targets = unresolved.groupBy("bucket", col("block").alias("host"))
    targets = truncate_lineage(targets.agg(F.max("rank").alias("best")))
    with_targets = Lookup(targets, "bucket").attach(candidates)
    routed = with_targets.where("host <> block AND rank < best").withColumn(
        "block", col("host")
    )
    probes = truncate_lineage(routed.select(ranked.columns).distinct())

    salt_counts = _partition_count_lookup(probes, "block", block_size)
    salted_probes = salt_counts.attach(probes).withColumns(
        {"shift": _hash_partition(3), "asks": lit(True)}
    )
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    replicated_targets = salt_counts.attach(ranked).withColumns(
        {"shift": all_salts, "asks": lit(False)}
    )
    cells = salted_probes.unionByName(replicated_targets).selectExpr(
        "doc_id",
        "rank.component",
        "xxhash64(block, shift) AS cell",
        "asks",
        "NOT asks AS hosts",
    )
    return truncate_lineage(cells)


def _confirmed_links(
    cells: DataFrame, texts: DataFrame, scheme: HyperMinHash
) -> DataFrame:
    """Return edges (``component``, ``linked``) spanning each cell's near-duplicate clusters."""

    def find_edges(cell: pa.Table) -> pa.Table:
        before = cell["component"].to_numpy()
        after = (
            _merge_components(cell, scheme) if before.min() < before.max() else before
        )
        return pa.table({"component": before, "linked": after}).filter(before != after)

    cell_texts = texts.join(broadcast_if_small(cells), "doc_id").drop("doc_id")
    return cell_texts.groupBy("cell").applyInArrow(
        find_edges, "component bigint, linked bigint"
    )


def _merge_components(cell: pa.Table, scheme: HyperMinHash) -> np.ndarray:
    """Return the cell's component labels after merging near duplicates.

    Each probe (``asks``) is compared with targets (``hosts``) in other components that share a band.
    """
    set_batches = [
        scheme.shingle_sets(batch) for batch in batch_texts(decode_texts(cell["text"]))
    ]
    registers = np.concatenate(
        [scheme.registers(set_batch) for set_batch in set_batches]
    )
    shingle_sets = [shingles for set_batch in set_batches for shingles in set_batch]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bands = scheme.band_hashes(registers)
    labels = cell["component"].to_numpy().copy()
    is_target = cell["hosts"].to_numpy() & (sizes > 0)

    for probe in np.flatnonzero(cell["asks"].to_numpy()):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (labels != labels[probe]))
        targets = targets[(bands[targets] == bands[probe]).any(axis=1)]
        estimates = scheme.estimates(
            registers[probe], sizes[probe], registers[targets], sizes[targets]
        )
        top_indices = np.argsort(-estimates)[
            : np.count_nonzero(estimates >= scheme.least_estimate)
        ]
        for target in targets[top_indices]:
            pair = labels[probe], labels[target]
            if pair[0] != pair[1] and scheme.are_similar(
                shingle_sets[probe], shingle_sets[target]
            ):
                labels[labels == max(pair)] = min(pair)
    return labels


def _build_root_lookup(edges: DataFrame) -> Lookup:
    return Lookup(connected_components(edges, *edges.columns), "node")


def _relabel_components(rows: DataFrame, node_col: str, roots: Lookup) -> DataFrame:
    """Set ``component`` to the root of the node in ``node_col``."""
    with_roots = roots.attach(rows.withColumn("node", col(node_col)))
    return with_roots.withColumn("component", coalesce("root", "node")).drop(
        "node", "root"
    )
