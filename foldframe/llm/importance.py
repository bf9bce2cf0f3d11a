"""Selecting text like a target by importance resampling.

Two models give the probability of each hashed word and word pair: one of the target text, one of
all text. A document's weight is the ratio of its probabilities under both, as a logarithm. Adding
seeded Gumbel noise and taking the k highest draws k documents without replacement, in proportion
to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.llm.tables import in_order, running_totals, saved

BUCKETS = 1 << 16
#: Labelled target rows that the target model learns from, at most.
TARGET_ROWS = 20_000


def features(text: str | None, buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of the words and of the pairs of neighbouring words, repeats included."""
    import xxhash

    words = (text or "").lower().encode().split()
    one = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), np.uint64, len(words))
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    return (np.concatenate([one, two ^ (two >> np.uint64(31))]) % np.uint64(buckets)).astype(np.int64)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Feature counts of all ``text`` and of that where ``is_target``; one row per bucket is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, buckets), np.int64)
        for rows in batches:
            for text, is_target in zip(rows["text"], rows["is_target"]):
                at, times = np.unique(features(text.as_py(), buckets), return_counts=True)
                total[0, at] += times
                if is_target.as_py():
                    total[1, at] += times
        seen = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["bucket", "every", "target"])

    sums = docs.select("text", "is_target").mapInArrow(count, "bucket long, every long, target long").groupBy("bucket")
    every, target = np.zeros(buckets), np.zeros(buckets)
    for row in sums.agg(F.sum("every").alias("every"), F.sum("target").alias("target")).collect():
        every[row.bucket], target[row.bucket] = row.every, row.target
    return every, target


def log_ratios(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's probability in the target and in all text, less its mean over the target.

    The target's counts are smoothed with one count in proportion to all text, so a bucket that the
    target lacks stays finite. Without the mean, long texts would gain or lose by length alone.
    """
    every = (every + 1) / (every + 1).sum()
    target = (target + every * len(every)) / (target + every * len(every)).sum()
    ratios = np.log(target / every)
    return ratios - target @ ratios


def weigh(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(ratios[features(t.as_py(), len(ratios))].sum()) for t in texts], pa.float64())

    return docs.select("doc_id", F.arrow_udf(score, "double")("text").alias("log_weight"))


def resample(
    docs: DataFrame,
    targets: DataFrame,
    share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_rows: int = TARGET_ROWS,
    seed: int = 1,
) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` by importance: ``doc_id`` and ``log_weight`` of those drawn.

    ``targets`` has the ids (``doc_id``) of documents that show what is wanted; the target model
    learns from at most ``target_rows`` of them, the other model from all documents. Null and empty
    texts have weight 0. Rows with equal ids and texts have equal weights and noise; all or only
    some are drawn if they lie at the border. Without targets, or in an empty table, the draw is
    even or empty.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chosen = targets.select(F.col("doc_id").alias("target_id")).dropna().distinct().orderBy(F.xxhash64(F.lit(seed), "target_id")).limit(target_rows)
    chosen = saved(chosen.withColumn("is_target", F.lit(True)), "targets")
    known = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("target_id"), "left")  # bounded by target_rows
    ratios = log_ratios(*feature_counts(known))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / float(1 << 52)
    drawn = saved(weigh(rows, ratios).withColumn("key", F.col("log_weight") - F.log(-F.log(chance))), "weights")
    placed = running_totals(in_order(drawn.withColumn("one", F.lit(1)), [F.desc("key"), F.col("doc_id")], "by_weight"), "one")
    return placed.where(F.col("row_before") < round(share * drawn.count())).select("doc_id", "log_weight")


def good_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A draw from ``documents`` that resembles those labelled good and not toxic.

    The share that is drawn is the share of labelled rows that are good and not toxic.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    clean = F.coalesce((F.col("quality") == 1) & (F.col("toxic") == 0), F.lit(False))
    share = labels.agg(F.avg(clean.cast("int"))).first()[0] or 0.0
    return resample(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels.where(clean), share)
