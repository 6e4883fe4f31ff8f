"""Exact top-k search by inner product over KD-trees, one per shard.

Each shard's vectors are split at medians into leaves with tight bounding
boxes. A box bounds the product that any vector in it can reach with a query;
leaves are visited from the best bound down until it falls below the k-th
product found. Each query first searches its own shard, and carries that k-th
product to all others, which then return only what can still enter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinegrid.llm.words import saved

SCALE = 1024
SHARD_ROWS = 8192
QUERY_BLOCK = 1024
LEAF_ROWS = 256

TREE_SCHEMA = "shard int, width int, ids binary, vectors binary, queries binary, sizes binary, low binary, high binary"


def build_leaves(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each leaf: the widest side is cut at its median until a
    leaf is small enough."""
    leaves, open_nodes = [], [np.arange(len(vectors))]
    while open_nodes:
        rows = open_nodes.pop()
        if len(rows) <= leaf_rows:
            leaves.append(rows)
            continue
        own = vectors[rows]
        side = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
        order = np.argpartition(own[:, side], len(rows) // 2)
        open_nodes += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _tree(key: tuple, table: pa.Table) -> pa.Table:
    """Turn the rows of one shard into one row that holds its tree."""
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks()
    width = len(values.flatten()) // len(ids)
    vectors = np.floor(values.flatten().to_numpy(zero_copy_only=False) * SCALE).reshape(-1, width)
    asked = table.column("query").to_numpy()
    if len(np.unique(ids)) < len(ids):
        # All rows with one id are in this shard; the smallest vector stands for them.
        order = np.lexsort((*vectors.T[::-1], ids))
        first = np.flatnonzero(np.append(True, np.diff(ids[order]) != 0))
        asked = np.logical_or.reduceat(asked[order], first)
        ids, vectors = ids[order[first]], vectors[order[first]]
    leaves = build_leaves(vectors)
    order = np.concatenate(leaves)
    arrays = [
        ids[order],
        vectors[order],
        asked[order],
        np.array([len(leaf) for leaf in leaves]),
        np.array([vectors[leaf].min(axis=0) for leaf in leaves]),
        np.array([vectors[leaf].max(axis=0) for leaf in leaves]),
    ]
    row = {"shard": key[0].as_py(), "width": width} | dict(zip(["ids", "vectors", "queries", "sizes", "low", "high"], (a.tobytes() for a in arrays), strict=True))
    return pa.table({k: pa.array([v], {"shard": pa.int32(), "width": pa.int32()}.get(k, pa.binary())) for k, v in row.items()})


class Tree:
    """A shard's vectors in leaf order, and the box of each leaf."""

    def __init__(self, row: dict):
        self.width = row["width"]
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(-1, self.width)
        self.queries = np.flatnonzero(np.frombuffer(row["queries"], bool))
        self.ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
        self.low = np.frombuffer(row["low"]).reshape(-1, self.width)
        self.high = np.frombuffer(row["high"]).reshape(-1, self.width)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per query: its number, and the ids and products of its best ``k``
        vectors here whose product is ``least`` or more."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        best_first = np.argsort(-bounds, axis=1)
        for number, query in enumerate(queries):
            floor = least[number]
            ids, scores = np.empty(0, np.int64), np.empty(0)
            for leaf in best_first[number]:
                if bounds[number, leaf] < floor:
                    break
                start = self.ends[leaf - 1] if leaf else 0
                found = self.vectors[start : self.ends[leaf]] @ query
                own = self.ids[start : self.ends[leaf]]
                near = np.flatnonzero((found >= floor) & (own != query_ids[number]))
                if len(near):
                    ids, scores = np.append(ids, own[near]), np.append(scores, found[near])
                    top = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[top], scores[top]
                    if len(ids) == k:
                        floor = max(floor, scores[-1])
            yield number, ids, scores


def top_products(spark: SparkSession, vectors: DataFrame, vec_id: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Components are scaled by 1024 and floored first, so products are whole
    numbers; they are exact below 2**53. Every row but the query's own is a
    candidate; ties go to the smaller id. Rows with a null id, a null vector, or
    a null or non-finite component take no part, and vectors of different
    lengths are not compared. Rows with the same id count as one, with the
    smallest of their vectors. An empty table has no results.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & sound)
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), values.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    trees = rows.groupBy(shard.alias("shard"), F.size("vector").alias("size")).applyInArrow(_tree, TREE_SCHEMA)
    trees = saved(spark, trees, "exact-search-trees")

    def search_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = Tree(row)
                own_ids, own = tree.ids[tree.queries], tree.vectors[tree.queries]
                least = np.full(len(own), -np.inf)
                for number, _, scores in tree.search(own_ids, own, least, k):
                    if len(scores) == k:
                        least[number] = scores[-1]
                yield pa.RecordBatch.from_pydict(
                    {"query_id": own_ids, "width": pa.array([tree.width] * len(own), pa.int32()), "query": pa.array([q.tobytes() for q in own], pa.binary()), "least": least}
                )

    queries = saved(spark, trees.mapInArrow(search_own, "query_id long, width int, query binary, least double"), "exact-search-queries")
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks))
    blocks = queries.groupBy(block.alias("block"), "width").agg(F.collect_list(F.struct("query_id", "query", "least")).alias("block_queries"))
    pairs = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(trees, ["shard", "width"])

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                tree, asked = Tree(row), row["block_queries"]
                ids = np.array([q["query_id"] for q in asked])
                matrix = np.frombuffer(b"".join(q["query"] for q in asked)).reshape(-1, tree.width)
                found = [(np.full(len(i), ids[n]), i, s) for n, i, s in tree.search(ids, matrix, np.array([q["least"] for q in asked]), k)]
                query_id, vec, score = (np.concatenate(c) for c in zip(*found, strict=True))
                yield pa.RecordBatch.from_pydict({"query_id": query_id, "vec_id": vec, "score": score.astype(np.int64)})

    found = pairs.select(*trees.columns, "block_queries").mapInArrow(search_all, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
