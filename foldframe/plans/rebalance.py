"""Rebalancing and splitting of labelled applicants, exactly sized and repeatable.

The labelled table keeps every positive and exactly floor(1.2 x positives) negatives, the
negatives being the ones with the smallest seeded hash; the rebalanced rows are then split so that
exactly ceil(0.3 x rows) form the hold-out part, using a second, independent hash. Sizes use
integer arithmetic, so they never drift with floating-point rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.operators.sampling import SEED, smallest_by_hash
from foldframe.plans.applicants import KEY, LABEL
from foldframe.sources.tables import read_table

NEGATIVES_PER_POSITIVE = (6, 5)  # 1.2 as an exact fraction
TEST_SHARE = (3, 10)  # 0.3 as an exact fraction
NEGATIVE_SALT = "negatives"
SPLIT_SALT = "split"


def negatives_wanted(positives: int) -> int:
    num, den = NEGATIVES_PER_POSITIVE
    return positives * num // den


def holdout_size(rows: int) -> int:
    num, den = TEST_SHARE
    return -(-rows * num // den)


def count_classes(labelled: DataFrame, label: str = LABEL) -> tuple[int, int]:
    row = labelled.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n")).collect()[0]
    return int(row["p"]), int(row["n"])


def undersample(labelled: DataFrame, key: str = KEY, label: str = LABEL, seed: int = SEED) -> DataFrame:
    """Every positive plus exactly floor(1.2 x positives) negatives; too few negatives is an error."""
    positives, negatives = count_classes(labelled, label)
    wanted = negatives_wanted(positives)
    if negatives < wanted:
        raise ValueError(f"{wanted} negatives are needed for {positives} positives, only {negatives} exist")
    negative_rows = labelled.where(F.col(label) == 0)
    chosen = smallest_by_hash(negative_rows, key, wanted, seed, NEGATIVE_SALT)
    return labelled.where((F.col(label) == 1) | ((F.col(label) == 0) & chosen))


def split_test(rebalanced: DataFrame, key: str = KEY, seed: int = SEED, rows: int | None = None) -> DataFrame:
    """Add ``is_test``: exactly ceil(0.3 x rows) rows, chosen by a hash independent of the sample."""
    rows = rebalanced.count() if rows is None else rows
    chosen = smallest_by_hash(rebalanced, key, holdout_size(rows), seed, SPLIT_SALT)
    return rebalanced.withColumn("is_test", chosen)


def sample_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Exactly floor(1.2 x positives) distinct negatives, seed 42."""
    train = read_table(spark, root, "application_train").select(KEY, LABEL)
    return undersample(train).where(F.col(LABEL) == 0).select(KEY)


def undersample_majority(spark: SparkSession, root: str) -> DataFrame:
    train = read_table(spark, root, "application_train").select(KEY, LABEL)
    return undersample(train)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    train = read_table(spark, root, "application_train").select(KEY, LABEL)
    return split_test(undersample(train))
