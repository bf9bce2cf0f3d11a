"""Exact, repeatable sampling and splitting by seeded hash."""

import pytest
from pyspark.sql import functions as F

from foldframe.operators import sampling
from foldframe.operators.sampling import row_hash, sample_exact
from foldframe.plans.rebalance import negatives_wanted, split_test, holdout_size, undersample
from foldframe.sources.tables import read_table
from tests.conftest import data_dir


def test_sample_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(0, 20_000).withColumnRenamed("id", "k")
    first = {r.k for r in sample_exact(df, "k", 1234, salt="a").collect()}
    again = {r.k for r in sample_exact(df.repartition(13), "k", 1234, salt="a").collect()}
    other = {r.k for r in sample_exact(df, "k", 1234, salt="b").collect()}
    assert len(first) == 1234 and first == again
    assert first != other
    with pytest.raises(ValueError):
        sample_exact(df.limit(10), "k", 11)


def test_few_counts_reach_the_driver(spark, monkeypatch):
    collected, count = [], sampling._bucket_counts
    monkeypatch.setattr(sampling, "_bucket_counts", lambda *a: collected.append(count(*a)) or collected[-1])
    df = spark.range(0, 20_000).withColumnRenamed("id", "k")
    found = {r.k for r in sample_exact(df, "k", 7_777, salt="a").collect()}
    hashes = df.select(row_hash("k", salt="a").alias("h"), "k").collect()
    assert found == {k for _, k in sorted(map(tuple, hashes))[:7_777]}
    assert max(map(len, collected)) <= 2048


def test_rebalance_sizes_from_hand_worked_case(spark):
    rows = [(i, 1) for i in range(9)] + [(100 + i, 0) for i in range(50)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET bigint")
    kept = undersample(df)
    counts = {r.TARGET: r["count"] for r in kept.groupBy("TARGET").count().collect()}
    assert counts == {1: 9, 0: 10}
    split = split_test(kept)
    assert split.where("is_test").count() == 6 and split.where("NOT is_test").count() == 13
    too_few = spark.createDataFrame([(i, 1) for i in range(10)] + [(100 + i, 0) for i in range(11)],
                                    "SK_ID_CURR bigint, TARGET bigint")
    with pytest.raises(ValueError):
        undersample(too_few)


def test_sizes_on_the_tables(spark):
    train = read_table(spark, data_dir("sf0.01"), "application_train").select("SK_ID_CURR", "TARGET")
    positives = train.where("TARGET = 1").count()
    kept = undersample(train)
    assert kept.where("TARGET = 0").count() == negatives_wanted(positives) == positives * 6 // 5
    assert kept.where("TARGET = 1").count() == positives
    split = split_test(kept)
    n = kept.count()
    assert split.where("is_test").count() == holdout_size(n)
    # The split does not reuse the sample's hash: test negatives are not just the smallest-hash ones.
    test_share_neg = split.where("is_test AND TARGET = 0").count() / max(1, kept.where("TARGET = 0").count())
    assert 0.05 < test_share_neg < 0.7
    assert split.select(F.countDistinct("SK_ID_CURR")).first()[0] == n
