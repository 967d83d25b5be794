"""Approximate nearest neighbour search with a permutation index (Amato and Savino, 2008).

Nearby vectors rank a fixed set of pivots in a similar order by distance. Each vector is therefore
represented by an ordered list of its nearest pivots, and added to each pivot's inverted file with
that pivot's position. A query reads the inverted files of its own nearest pivots, ranks vectors by
Spearman's footrule distance between the permutations, and reranks the top ones by exact distance.

The index is sharded by id rather than by pivot, so hot pivots and heavily duplicated vectors do not
cause skew. Queries are batched into blocks, and a task searches one shard for one block at a time.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starkiln.llm.words import concat_ranges
from starkiln.operators.ordering import top_n_per_group
from starkiln.sources.folders import truncate_lineage

Arrays = dict[str, np.ndarray]

MIN_CANDIDATES_PER_NEIGHBOUR = 20

_SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, reach double"


@dataclass(frozen=True, eq=False)
class Pivots:
    """Pivot vectors and the number of pivots (``depth``) used to represent each vector."""

    points: np.ndarray
    depth: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's ``depth`` nearest pivots, nearest first."""
        distances = -2 * vectors.astype(float) @ self.points.T
        distances += (self.points**2).sum(axis=1)
        return np.argsort(distances, axis=1)[:, : self.depth].astype(np.uint16)


@dataclass(frozen=True)
class PermutationIndex:
    """An index over the valid rows of a table with ``vec_id`` and ``embedding`` columns.

    A row is excluded from both indexing and querying if its id is null, if its vector is null,
    empty, zero or contains a null or non-finite value, or if its dimension differs from the
    index's, which is the most common one. For duplicate ids, the smallest vector is used. Other
    columns are ignored, and an empty index returns no results.
    """

    vectors: DataFrame
    pivots: Pivots
    shards: DataFrame
    n_shards: int
    block_size: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_pivots: int = 1024,
        depth: int = 128,
        block_size: int = 4096,
    ) -> "PermutationIndex":
        """Sample ``n_pivots`` pivots and index each vector by its ``depth`` nearest ones."""
        if not (0 < n_pivots <= 2**16 and 0 < depth < 2**8):
            raise ValueError(
                "n_pivots must be from 1 to 65,536 and depth from 1 to 255"
            )
        valid_rows = truncate_lineage(_clean_embeddings(df))
        dim_counts = valid_rows.groupBy(size("embedding").alias("length")).count()
        dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
        vectors = valid_rows.where(size("embedding") == dim)

        sample = vectors.orderBy(xxhash64("vec_id"), "vec_id").take(n_pivots)
        points = np.array(sorted({tuple(row.embedding) for row in sample}), float)
        pivots = Pivots(points.reshape(len(points), dim), min(depth, len(points)))
        n_shards = max(math.ceil(n_vectors / block_size), 1)
        shards = _pack_blocks(
            vectors, n_shards, lambda block: build_inverted_files(block, pivots)
        )
        stored_shards = truncate_lineage(shards.toDF("shard", "files"))
        return cls(vectors, pivots, stored_shards, n_shards, block_size)

    def search(
        self, queries: DataFrame, k: int = 10, share: float | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``score`` is the Euclidean distance in double precision, with ties broken by smallest id. A
        query never matches its own id. ``share`` is the fraction of each shard to rerank, taken in
        footrule order; it defaults to the estimate from ``share_for``.
        """
        share = self.share_for(k=k) if share is None else share
        return self._nearest(queries, k, share).select(
            "query_id", "rank", "vec_id", "score"
        )

    def share_for(
        self, recall: float = 0.98, k: int = 10, sample_size: int = 100
    ) -> float:
        """Estimate the rerank fraction for ``recall`` by exact search on sampled index vectors."""
        sample = self.vectors.orderBy(xxhash64("vec_id").desc(), "vec_id").limit(
            sample_size
        )
        fractions = [
            row.reach for row in self._nearest(sample, k, 1.0).select("reach").collect()
        ]
        return (
            float(np.quantile(fractions, recall, method="higher")) if fractions else 1.0
        )

    def _nearest(self, queries: DataFrame, k: int, share: float) -> DataFrame:
        """Return the top ``k`` neighbours and the rerank fraction (``reach``) each one required."""
        pivots = self.pivots
        dim = self.pivots.points.shape[1]
        queries = truncate_lineage(
            _clean_embeddings(queries).where(size("embedding") == dim)
        )
        n_blocks = max(math.ceil(queries.count() / self.block_size), 1)
        blocks = _pack_blocks(
            queries, n_blocks, lambda block: {"orders": pivots.nearest(block)}
        )

        def explode_range(count: int) -> Column:
            return explode(sequence(lit(0).cast("long"), lit(count - 1)))

        def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, block in zip(batch["files"], batch["queries"]):
                    yield _search_shard(
                        _unpack_arrays(shard), _unpack_arrays(block), k, share
                    )

        blocks = blocks.toDF("block", "queries").withColumn(
            "shard", explode_range(self.n_shards)
        )
        pairs = self.shards.withColumn("block", explode_range(n_blocks))
        pairs = pairs.join(blocks.hint("merge"), ["shard", "block"])
        shard_results = pairs.mapInArrow(search_pairs, _SEARCH_RESULT_SCHEMA)
        return top_n_per_group(
            shard_results, "query_id", ["score", "vec_id"], k, "rank"
        )


def _clean_embeddings(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = df.where(isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _pack_blocks(
    vectors: DataFrame, n_blocks: int, encode: Callable[..., Arrays]
) -> DataFrame:
    """Serialise each block to one row holding its sorted ids, vectors and ``encode`` output."""

    def pack(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        points = (
            block["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), -1)
        )
        buffer = io.BytesIO()
        np.savez(
            buffer, ids=block["vec_id"].to_numpy(), vectors=points, **encode(points)
        )
        return pa.table({"number": block["number"][:1], "arrays": [buffer.getvalue()]})

    with_block_id = vectors.withColumn(
        "number", pmod(xxhash64("vec_id", lit(1)), n_blocks)
    )
    return with_block_id.groupBy("number").applyInArrow(
        pack, "number bigint, arrays binary"
    )


def _unpack_arrays(payload: pa.BinaryScalar) -> Arrays:
    return dict(np.load(io.BytesIO(payload.as_py())))


def build_inverted_files(vectors: np.ndarray, pivots: Pivots) -> Arrays:
    """Return (row, position) postings sorted by pivot, and the posting list ``lengths``."""
    pivot_ids = pivots.nearest(vectors).ravel()
    rows, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), pivots.depth)
    return {
        "lengths": np.bincount(pivot_ids, minlength=len(pivots.points)),
        "rows": rows.astype(np.min_scalar_type(len(vectors))),
        "positions": positions.astype(np.uint8),
    }


def footrule_distances(
    index: Arrays, permutation: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the Spearman footrule distance from ``permutation`` to each of ``n_rows`` rows.

    The distance is the sum of absolute differences in pivot position, with a missing pivot placed
    just past the end. Permutations with no common pivot are therefore depth * (depth + 1) apart,
    and each common pivot subtracts twice the distance from its later position to the end.
    """
    depth = len(permutation)
    lengths = index["lengths"][permutation]
    postings = concat_ranges(
        lengths, np.cumsum(index["lengths"])[permutation] - lengths
    )
    query_positions = np.repeat(np.arange(depth, dtype=np.uint8), lengths)
    max_positions = np.maximum(index["positions"].take(postings), query_positions)
    overlap_scores = np.bincount(
        index["rows"].take(postings), depth - max_positions, n_rows
    )
    return (depth * (depth + 1) - 2 * overlap_scores).astype(np.uint16)


def _search_shard(
    shard: Arrays, queries: Arrays, k: int, share: float
) -> pa.RecordBatch:
    ids = shard["ids"]
    vectors = shard["vectors"].astype(float)
    results = []
    n_candidates = max(math.ceil(share * len(ids)), MIN_CANDIDATES_PER_NEIGHBOUR * k)
    for query_id, query, permutation in zip(
        queries["ids"], queries["vectors"], queries["orders"]
    ):
        ranked = np.argsort(
            footrule_distances(shard, permutation, len(ids)), kind="stable"
        )
        candidates = ranked[ids[ranked] != query_id][:n_candidates]
        scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
        top_k = np.lexsort((candidates, scores))[:k]
        fractions = (top_k + 1) / len(ids)
        results.append(
            (
                np.full(len(top_k), query_id),
                ids[candidates[top_k]],
                scores[top_k],
                fractions,
            )
        )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score", "reach"])
