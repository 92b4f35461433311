"""Nearest neighbours by cosine, found by comparing every query with every vector.

Queries go to all tasks in groups of bounded size. Each task multiplies them with its share of the vectors
and keeps the nearest. No vector is passed over, so the work grows with queries times vectors. Equal vectors
are compared once, as one node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import top_per_group
from .scratch import stored

#: Bytes of query vectors that all tasks get at a time.
GROUP_BYTES = 32 << 20
#: Vectors that a task compares at most, about, and the fewest tasks.
SHARE, TASKS = 32_768, 16
#: Queries and vectors of one matrix product, and pairs whose cosines are computed one by one at a time.
QUERIES, VECTORS, PAIRS = 2048, 2048, 1 << 16


def _rows(column: pd.Series | list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the vectors that take part: as float32 bytes, without null, zero or non-finite ones
    and those of another length than most."""
    v = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("v", lambda x: x != 0)
    v = v.filter(F.col("v").isNotNull()).filter(finite)
    lengths = v.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()

    @F.pandas_udf("binary")
    def packed(column: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(x, np.float32).tobytes() for x in column], dtype=object)
    return v.filter(F.size("v") == (lengths.n if lengths else 0)).select("id", packed("v").alias("vector"))


def _cosines(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Cosine of each row of x and the same row of y; a pair has one value wherever it stands."""
    return (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))


class _Nearest:
    """The ``n`` nearest nodes of each of some queries among all vectors seen; ties go to the smaller node."""

    def __init__(self, queries: np.ndarray, n: int) -> None:
        self.queries, self.unit, self.n = queries, _unit(queries), n
        self.query, self.node, self.score = np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0)
        self.bar = np.full(len(queries), -np.inf)  # score of the n-th nearest
        self.error = 4 * queries.shape[1] * np.finfo("f8").eps  # more than a matrix product's rounding

    def see(self, nodes: np.ndarray, x: np.ndarray, unit: np.ndarray) -> None:
        near = self.unit @ unit.T
        close = near >= self.bar[:, None] - self.error
        if close.sum() > 4 * self.n * len(near) and len(nodes) > self.n:
            bar = np.maximum(self.bar, np.partition(near, -self.n, 1)[:, -self.n] - self.error)
            close = near >= bar[:, None] - self.error
        q, v = np.nonzero(close)
        scores = [_cosines(self.queries[q[at:at + PAIRS]], x[v[at:at + PAIRS]]) for at in range(0, len(q), PAIRS)]
        query, node, score = np.append(self.query, q), np.append(self.node, nodes[v]), np.concatenate([self.score, *scores])
        order = np.lexsort((node, -score, query))
        query = query[order]
        first = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
        kept = rank < self.n
        self.query, self.node, self.score = query[kept], node[order][kept], score[order][kept]
        last = rank[kept] == self.n - 1
        self.bar[self.query[last]] = self.score[last]


def _comparison(queries: pa.Table, n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives (start, node, score) of the ``n`` nodes of a task that are nearest to each query."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries.num_rows:
            return
        starts, asked = queries["node"].to_numpy(), _rows(queries["vector"].to_pylist(), "f4").astype("f8")
        groups = [_Nearest(asked[at:at + QUERIES], n) for at in range(0, len(asked), QUERIES)]
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS):
                part = batch.slice(at, VECTORS)
                nodes, x = part.column("node").to_numpy(), _rows(part.column("vector").to_pylist(), "f4").astype("f8")
                unit = _unit(x)
                for group in groups:
                    group.see(nodes, x, unit)
        for k, group in enumerate(groups):
            yield pa.RecordBatch.from_arrays([pa.array(starts[group.query + k * QUERIES]), pa.array(group.node), pa.array(group.score)], ["start", "node", "score"])
    return compare


def nearest_nodes(spark: SparkSession, nodes: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """(start, node, score, rank): the ``n`` nearest of all ``nodes`` to each of ``queries``, both (node,
    vector) with different vectors of float32 bytes. A query that is a node is among its own nearest."""
    size = queries.agg(F.sum(F.length("vector"))).first()[0] or 0
    groups, tasks = size // GROUP_BYTES + 1, max(TASKS, nodes.count() // SHARE + 1)
    found = []
    for k in range(groups):
        group = queries.filter(F.pmod(F.xxhash64("node"), F.lit(groups)) == k).select("node", "vector").toArrow()
        compared = nodes.select("node", "vector").repartition(tasks).mapInArrow(_comparison(group, n), "start long, node long, score double")
        found.append(stored(spark, compared, "found"))
    return top_per_group(reduce(DataFrame.union, found), ["start"], [F.desc("score"), F.col("node")], n)


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: Column, n: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``n`` nearest other rows for each row that ``queries`` selects: query_id, rank from 1, the id and
    score, the cosine in double precision. Ties go to the smaller id.

    Null, zero and non-finite vectors take no part, nor do null ids. Rows of one id count once, by any one
    of their vectors. Fewer other rows than ``n`` are all returned; an empty table gives none."""
    rows = stored(spark, usable(vectors.filter(F.col(id_col).isNotNull()), id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    # A node stands for all its copies; of these, only the first few can be among the nearest.
    members = top_per_group(rows, ["vector"], [F.col("id")], n + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    nodes = stored(spark, members.select(F.col("ids")[0].alias("node"), "vector", "ids"), "nodes")
    asked = rows.withColumnRenamed("id", id_col).filter(queries).select(F.col(id_col).alias("query"), "vector")
    asked = stored(spark, asked.join(nodes.select("vector", "node"), "vector"), "queries")
    # One more than asked for, as a query is its own nearest.
    found = nearest_nodes(spark, nodes, asked.select("node", "vector").distinct(), n + 1)
    each = found.drop("rank").join(nodes.select("node", "ids"), "node").select("start", "score", F.explode("ids").alias("id"))
    best = top_per_group(each, ["start"], [F.desc("score"), F.col("id")], n + 1).drop("rank")
    others = best.join(asked.select("query", F.col("node").alias("start")), "start").filter("query <> id")
    ranked = top_per_group(others, ["query"], [F.desc("score"), F.col("id")], n)
    return ranked.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
