"""Approximate nearest neighbours by inner product, scanning vectors a few dimensions at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgauge.llm.lineage import cut
from cellgauge.sources.tables import read_table

NEIGHBOURS = 20
# The index is fitted on so many vectors and has so many lists; a query scans PROBED of them.  Vectors
# spread evenly in all directions need many: their lists tell little about nearness.
SAMPLE, LISTS, PROBED = 8_192, 32, 24
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 2_048
COLUMNS = 16
# How far a partial distance may exceed what is likely for a neighbour before it is given up, in
# standard errors; larger values lose fewer neighbours.
CAUTION = 2.1


class _Index:
    """A rotation after which partial distances are even, and the centres of the lists.

    Vectors get one more component that makes their lengths equal, so that the largest inner product
    is the smallest distance.
    """

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        random = np.random.default_rng(11)
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        points = self.rotate(sample, query=False)
        self.centres = points[random.permutation(len(points))[:LISTS]]
        for _ in range(10):
            nearest = self.order(points)[:, 0]
            for i in np.unique(nearest):
                self.centres[i] = points[nearest == i].mean(axis=0)

    def rotate(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        rest = self.longest**2 - (vectors**2).sum(axis=1)
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(rest, 0))
        return np.column_stack([vectors, last]) @ self.rotation

    def order(self, points: np.ndarray) -> np.ndarray:
        """Numbers of the lists for each point, the nearest centre first."""
        away = (self.centres**2).sum(axis=1) - 2 * points @ self.centres.T
        return np.argsort(away, axis=1, kind="stable")


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _scan(index: _Index, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
          vectors: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best vectors of a block for each query: query numbers, vector numbers and inner products."""
    points, targets = index.rotate(vectors, query=False), index.rotate(queries, query=True)
    size, near = points.shape[1], np.full(len(queries), np.inf)
    top_scores = np.full((len(queries), 0), -np.inf)
    top = np.zeros((len(queries), 0), dtype=np.int64)
    for begin in range(0, len(ids), 512):
        part = slice(begin, begin + 512)
        query, vector = np.nonzero(query_ids[:, None] != ids[part][None, :])
        done, partial = 0, np.zeros(len(query))
        while done < size and len(query):
            upto = min(done + COLUMNS, size)
            a, b = targets[:, done:upto], points[part, done:upto]
            if len(query) * 4 > len(a) * len(b):  # most are still there: one matrix product
                away = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
                partial += away[query, vector]
            else:
                partial += ((a[query] - b[vector])**2).sum(axis=1)
            done = upto
            # For a vector at distance d, the part has about done / size of its square.
            likely = near[query] * done / size * (1 + CAUTION / np.sqrt(done) * (done < size))**2
            stay = partial <= likely * (1 + 1e-9) + 1e-9
            query, vector, partial = query[stay], vector[stay], partial[stay]
        scores = np.full((len(queries), len(ids[part])), -np.inf)
        scores[query, vector] = np.einsum("ij,ij->i", queries[query], vectors[part][vector])
        top_scores = np.concatenate([top_scores, scores], axis=1)
        top = np.concatenate([top, np.broadcast_to(np.arange(len(ids))[part], scores.shape)], axis=1)
        best = np.lexsort((ids[top], -top_scores), axis=1)[:, :keep]
        top, top_scores = np.take_along_axis(top, best, axis=1), np.take_along_axis(top_scores, best, axis=1)
        if top.shape[1] == keep:
            worst = top_scores[:, -1]
            near = np.where(np.isfinite(worst), (queries**2).sum(axis=1) + index.longest**2 - 2 * worst, np.inf)
    query, place = np.nonzero(np.isfinite(top_scores))
    return query, top[query, place], top_scores[query, place]


def nearest_vectors(vectors: DataFrame, is_query: Column, id_column: str = "vec_id",
                    vector_column: str = "embedding", neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each row that ``is_query`` marks, the other rows with the largest inner products.

    Returns query_id, rank (from 1), the neighbour's id and score, the inner product in double
    precision.  Equal scores are ranked by id.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id and vectors of another length than
    most; of rows that share an id, one takes part.  Queries get fewer neighbours only where there
    are not enough other vectors in the lists that they scan.

    The vectors are dealt to lists by the nearest of LISTS centres, and each list in blocks of bounded
    size to tasks, however many vectors are alike.  In each of the PROBED lists nearest to it, a query
    is compared over a few rotated dimensions at a time; a vector is given up as soon as its partial
    distance shows that it is hardly among the neighbours.  Those that stay are scored exactly.
    """
    vector = F.col("vector")
    usable = (F.col("id").isNotNull() & (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0)
              & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    rows = cut(vectors.select(F.col(id_column).cast("long").alias("id"), is_query.alias("is_query"),
                              F.col(vector_column).cast("array<double>").alias("vector"))
               .where(usable).dropDuplicates(["id"]))
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = f"query_id long, rank int, {id_column} long, score double"
    if size is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == size["size"])
    longest = rows.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()[0] ** 0.5
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    index = _Index(_matrix(sample["vector"]), longest)

    def lists(batches):
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch.column("vector"))
                own = index.order(index.rotate(values, query=False))[:, 0]
                probed = index.order(index.rotate(values, query=True))[:, :PROBED]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own, pa.int32()), pa.array(list(probed.astype(np.int32)))],
                    [*batch.schema.names, "list", "probed"])

    dealt = cut(rows.mapInArrow(lists, "id long, is_query boolean, vector array<double>, list int, probed array<int>"))
    # One row for each list: how many blocks its vectors fill.
    blocks = dealt.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    query_blocks = max(1, -(-dealt.where("is_query").count() // BLOCK_QUERIES))
    query_block = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(query_blocks)).cast("int")
    stored = dealt.join(F.broadcast(blocks), "list").select(
        "list", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), "id", "vector")
    asked = (dealt.where("is_query").select(
        F.col("id").alias("query_id"), F.col("vector").alias("query"), F.explode("probed").alias("list"))
             .join(F.broadcast(blocks), "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                     query_block.alias("part"), "query_id", "query"))

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, ids = queries["query_id"].to_numpy(), block["id"].to_numpy()
        if not len(query_ids) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        query, found, scores = _scan(index, query_ids, _matrix(queries["query"]), ids, _matrix(block["vector"]),
                                     neighbours)
        return pa.table({"query_id": query_ids[query], "id": ids[found], "score": scores})

    keys = ["list", "block", "part"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(
        search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("id").alias(id_column), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
