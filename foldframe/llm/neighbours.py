"""Approximate nearest neighbours by cosine with a forest of hash-prefix trees.

Each tree gives a vector a long string of bits, the sides of random planes on which it lies, and
keeps the strings sorted. A query goes down each tree to its longest matching prefix. Then all
trees go up together, bit by bit, and vectors that share the shorter prefix become candidates. The
ascent ends when a vector as close as the last neighbour found would have been met with the wanted
probability, so well-grouped vectors are found early and scattered ones take a longer search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldframe.llm.tables import saved

TREES = 48
BITS = 32
#: Largest chance to miss a neighbour.
MISS = 0.04
#: Vectors in one forest, and queries that are searched in it together.
BLOCK_ROWS = 50_000
LEAST_BLOCKS = 12


class Forest:
    """Hash strings of distinct unit vectors, sorted tree by tree.

    A string is kept as one number, with the tree's number above its ``BITS`` bits, so the sorted
    arrays of all trees follow one another in one array.
    """

    def __init__(self, units: np.ndarray, seed: int = 1):
        self.units = units
        self.planes = np.random.default_rng(seed).standard_normal((units.shape[1], TREES * BITS), dtype=np.float32)
        strings = self.strings(units)
        order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, order, axis=0).T.ravel()
        self.places = order.T.ravel()

    def strings(self, units: np.ndarray) -> np.ndarray:
        """One number per vector and tree."""
        out = np.empty((len(units), TREES), np.int64)
        for at in range(0, len(units), 2000):
            sides = np.packbits(units[at : at + 2000].astype(np.float32) @ self.planes > 0, axis=1)
            out[at : at + 2000] = sides.view(">u4")
        return out + (np.arange(TREES) << BITS)

    def longest_matches(self, strings: np.ndarray) -> np.ndarray:
        """Bits of the longest prefix that a query shares with any vector, per tree, longest first."""
        at = np.searchsorted(self.sorted, strings)
        matches = np.zeros(strings.shape, np.int64)
        for side in (at - 1, at):
            differ = self.sorted[np.clip(side, 0, len(self.sorted) - 1)] ^ strings
            matches = np.maximum(matches, BITS - np.frexp(differ.astype(np.float64))[1])
        return -np.sort(-matches, axis=1)

    def sharing(self, string: np.ndarray, bits: int) -> np.ndarray:
        """Vectors that share the first ``bits`` bits with a query in some tree."""
        if bits <= 0:
            return np.arange(len(self.units))
        low = string >> (BITS - bits) << (BITS - bits)
        ranges = np.searchsorted(self.sorted, np.stack([low, low + (1 << (BITS - bits))])).T
        met = np.zeros(len(self.units), bool)
        met[np.concatenate([self.places[a:b] for a, b in ranges.tolist()])] = True
        return np.flatnonzero(met)

    def search(self, unit: np.ndarray, string: np.ndarray, matches: np.ndarray, k: int, judge: int) -> np.ndarray:
        """Places of about ``2 * k`` of the closest vectors; the ``judge``-th closest ends the ascent."""
        bits = int(matches[min(k, TREES) - 1])
        while True:
            found = self.sharing(string, bits)
            close = self.units[found] @ unit
            wanted = 0.0
            if len(found) >= judge:
                last = float(np.partition(close, len(close) - judge)[len(close) - judge])
                same_side = 1 - math.acos(min(1.0, max(-1.0, last))) / math.pi
                wanted = math.log(1 - MISS ** (1 / TREES)) / math.log(same_side) if 0 < same_side < 1 else BITS * same_side
            if bits <= max(wanted, 0):
                return found[np.argsort(-close, kind="stable")[: 2 * k]]
            bits = min(bits - 1, math.floor(wanted)) if len(found) >= judge else bits - 1


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places of distinct rows, and for each row the number of its distinct one."""
    whole = np.ascontiguousarray(rows + 0.0).view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel()
    _, first, number = np.unique(whole, return_index=True, return_inverse=True)
    return first, number


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, k: int, blocks: int) -> pd.DataFrame:
    """The ``k`` nearest of ``rows``, one of ``blocks`` equal parts, for each query, without its own row.

    As a block holds few of the nearest of all rows, fewer of its own decide when a search ends.
    """
    names = ["query_id", "vec_id", "score"]
    if not len(rows) or not len(queries):
        return pd.DataFrame({n: [] for n in names})
    rows = rows.sort_values("vec_id")
    vectors, ids = np.stack(rows["vector"]).astype(np.float64), rows["vec_id"].to_numpy()
    first, number = distinct_rows(vectors)
    by_number = np.argsort(number, kind="stable")
    starts = np.searchsorted(number[by_number], np.arange(len(first) + 1))
    vectors = vectors[first]
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    forest = Forest(vectors / lengths[:, None])
    asked, own = np.stack(queries["vector"]).astype(np.float64), queries["vec_id"].to_numpy()
    first_asked, asked_number = distinct_rows(asked)
    asked = asked[first_asked]
    asked_lengths = np.sqrt((asked * asked).sum(axis=1))
    strings = forest.strings(asked / asked_lengths[:, None])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    members = np.split(own[np.argsort(asked_number, kind="stable")], np.cumsum(np.bincount(asked_number))[:-1])
    matches = forest.longest_matches(strings)
    judge = min(len(vectors), 1 + math.ceil(k / blocks))
    for vector, length, string, matched, ids_asking in zip(asked, asked_lengths, strings, matches, members):
        found = forest.search(vector / length, string, matched, k + 1, judge)
        scores = (vectors[found] * vector).sum(axis=1) / (lengths[found] * length)
        # Of equal vectors only the k + 1 with the smallest ids can be among the nearest.
        groups = [ids[by_number[starts[f] : min(starts[f] + k + 1, starts[f + 1])]] for f in found]
        near = np.concatenate(groups)
        score = np.repeat(scores, [len(g) for g in groups])
        best = np.lexsort((near, -score))[: k + 1]
        near, score = near[best], score[best]
        for query in ids_asking:
            other = np.flatnonzero(near != query)[:k]
            out.append((np.full(len(other), query), near[other], score[other]))
    return pd.DataFrame({n: np.concatenate(column) for n, column in zip(names, zip(*out))})


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``, other than the row of its own id.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine in double
    precision; ties go to the smaller id. Vectors that are null or zero or hold null or non-finite
    numbers take no part, nor do rows without an id. Only vectors of one length are compared.

    The rows are dealt evenly into blocks, each with a forest of its own; the queries, in blocks
    too, visit all of them. So no task holds more than two blocks, whatever the vectors look like.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(F.col("vec_id").isNotNull() & usable).withColumn("width", F.size("vector"))

    rows, asked = saved(clean(vectors), "vectors"), saved(clean(queries), "queries")
    blocks = max(LEAST_BLOCKS, math.ceil(rows.count() / block_rows))
    rounds = max(1, math.ceil(asked.count() / block_rows))

    def block(count: int, seed: int):
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    key = ["width", "block", "round"]
    held = rows.withColumn("block", block(blocks, 1)).withColumn("round", every(rounds))
    visiting = asked.withColumn("round", block(rounds, 2)).withColumn("block", every(blocks))
    found = (
        held.groupBy(key)
        .cogroup(visiting.groupBy(key))
        .applyInPandas(lambda a, b: search_block(a, b, k, blocks), "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 5 nearest rows of ``embeddings`` for every fiftieth id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
