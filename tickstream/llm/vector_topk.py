"""Exact nearest vectors by inner product, in three phases with a uniform threshold.

Vectors are split into two halves, and an inner product is the sum of two partial scores.

1. Each block of vectors gives, per query and half, the entries with the highest partial
   scores.  The k-th best whole score among them is a safe cutoff: k vectors reach it.
2. The cutoff goes to all blocks with the queries.  A vector whose whole score reaches it has
   a partial score of at least half of it, so only such entries are collected.
3. The collected entries' scores are completed from the other half; those that reach the
   cutoff compete for the final places.

Queries and vectors meet block by block, and every block passes on at most k entries per
query, so neither many equal vectors nor many queries gather in one task.

Defined cases: components are whole numbers (see `scaled`); vectors that are null or hold null
or non-finite components take no part, nor do rows without an id; a shorter vector counts as
filled up with zeros; an empty table gives no rows.  A query never finds rows of its own id;
other rows that repeat an id are separate candidates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickstream.llm.tables import read_table, written

#: Vectors in a block, on average; a query block holds an eighth.
BLOCK = 16_384
#: Pairs of a query and a vector whose scores a task holds at a time.
PAIRS = 1 << 21
#: Whole numbers up to which doubles add and multiply exactly; a score that no pair has.
EXACT = 2.0 ** 53
LOWEST = -2 ** 62

FOUND = "query_id long, vec_id long, score long"


def scaled(vector, factor: int = 1024) -> F.Column:
    """Every component times `factor`, rounded down; null if the vector takes no part."""
    usable = vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packs vectors (vec_id, components, and perhaps cutoff) into rows of about `size` vectors."""
    count = max(1, -(-vectors.count() // size))

    def packed(key, frame):
        width = int(frame["components"].map(len).max())
        matrix = np.zeros((len(frame), width), dtype=np.int64)
        for row, values in enumerate(frame["components"]):
            matrix[row, :len(values)] = values
        cutoffs = frame["cutoff"].to_numpy() if "cutoff" in frame else np.full(len(frame), LOWEST)
        return pd.DataFrame({
            "block": [key[0]], "width": [width], "ids": [frame["vec_id"].to_numpy().tobytes()],
            "matrix": [matrix.tobytes()], "cutoffs": [cutoffs.astype(np.int64).tobytes()],
        })

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    return vectors.withColumn("block", block).groupBy("block").applyInPandas(
        packed, "block int, width int, ids binary, matrix binary, cutoffs binary"
    )


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two whole-number matrices, without rounding."""
    if not a.shape[1]:
        return np.zeros((len(a), len(b)), dtype=np.int64)
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def halves(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Partial scores of all pairs of rows, by the first and the second half of the components."""
    width = min(a.shape[1], b.shape[1])
    middle = width // 2
    return product(a[:, :middle], b[:, :middle]), product(a[:, middle:width], b[:, middle:width])


def highest(query: np.ndarray, vector: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to the smaller vector id."""
    order = np.lexsort((vector, -score, query))
    ordered = query[order]
    first = np.searchsorted(ordered, ordered)
    return order[np.arange(len(order)) - first < k]


def local_lists(first: np.ndarray, second: np.ndarray, k: int) -> np.ndarray:
    """Marks, per query, the entries with the k highest partial scores of either half."""
    chosen = np.zeros(first.shape, dtype=bool)
    for part in (first, second):
        if part.shape[1] <= k:
            chosen[:] = True
        else:
            top = np.argpartition(part, part.shape[1] - k, axis=1)[:, -k:]
            np.put_along_axis(chosen, top, True, axis=1)
    return chosen


def block_scores(queries: DataFrame, vectors: DataFrame, k: int, with_cutoff: bool) -> DataFrame:
    """Entries that each vector block gives to each query block: the local lists, or with a
    cutoff all that reach it, k per query at most."""

    pairs = PAIRS

    def entries(query_ids, queries, cutoff, vector_ids, vectors):
        first, second = halves(queries, vectors)
        if with_cutoff:
            enough = -(-cutoff // 2)
            chosen = (first >= enough) | (second >= enough)
        else:
            chosen = local_lists(first, second, k + 1)
        chosen &= query_ids[:, None] != vector_ids[None, :]
        query, vector = np.nonzero(chosen)
        score = first[query, vector] + second[query, vector]
        reached = score >= cutoff[query, 0]
        query, vector, score = query[reached], vector[reached], score[reached]
        best = highest(query, vector_ids[vector], score, k)
        return pd.DataFrame({
            "query_id": query_ids[query[best]], "vec_id": vector_ids[vector[best]], "score": score[best]
        })

    def scored(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                matrix = lambda data, width, ids: np.frombuffer(data, np.int64).reshape(len(ids), width)
                query_ids, vector_ids = np.frombuffer(row.q_ids, np.int64), np.frombuffer(row.ids, np.int64)
                queries, vectors = matrix(row.q_matrix, row.q_width, query_ids), matrix(row.matrix, row.width, vector_ids)
                cutoff = np.frombuffer(row.q_cutoffs, np.int64)[:, None]
                step = max(1, pairs // len(vector_ids))
                for at in range(0, len(query_ids), step):
                    some = slice(at, at + step)
                    yield entries(query_ids[some], queries[some], cutoff[some], vector_ids, vectors)

    count = vectors.agg(F.max("block")).first()[0]
    if count is None:
        return queries.sparkSession.createDataFrame([], FOUND)
    asking = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(count))).alias("block"),
        *(F.col(c).alias(f"q_{c}") for c in ("width", "ids", "matrix", "cutoffs")),
    )
    return asking.join(vectors.drop("cutoffs"), "block").drop("block").mapInPandas(scored, FOUND)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k best entries of each query with their rank."""
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k vectors with the highest inner product.

    Both tables have vec_id and components (whole numbers); query ids are distinct.  Returns
    query_id, rank (from 1), vec_id and score; fewer than k rows where there are fewer vectors.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("long"), "components").dropna()
    queries, vectors = usable(queries), written(blocks(usable(vectors), BLOCK), "vector-blocks")
    local = block_scores(blocks(queries, BLOCK // 8), vectors, k, with_cutoff=False)
    cutoffs = ranked(local, k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("cutoff"))
    asking = queries.join(cutoffs, "vec_id", "left").fillna(LOWEST, "cutoff")
    asking = written(blocks(written(asking, "queries-with-cutoff"), BLOCK // 8), "query-blocks")
    return ranked(block_scores(asking, vectors, k, with_cutoff=True), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("components"))
    return nearest(vectors.where(F.col("vec_id") % 100 == 0), vectors)
