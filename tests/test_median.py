"""Exact medians agree with numpy and Spark, also where a group covers many partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldframe.operators.aggregate import aggregate_by_spec
from foldframe.operators.frame import Frame
from foldframe.operators.median import aggregate_with_medians
from foldframe.sources.tables import read_table
from tests.conftest import data_dir


def test_medians_match_numpy_on_odd_groups(spark):
    rng = random.Random(7)
    rows = []
    # Group 1: large with many ties; group 2: even count; group 3: a single value; group 4: all NULL.
    rows += [(1, float(rng.choice([1, 2, 2, 3, 3, 3, 10_000]))) for _ in range(5001)]
    rows += [(2, float(v)) for v in [5, 1, 9, 3]]
    rows += [(3, 42.0)]
    rows += [(4, None), (4, None)]
    # Group 5 holds most of the distinct values, so it covers several partitions; its count is even.
    rows += [(5, rng.uniform(-1e6, 1e6)) for _ in range(20_000)]
    rows += [(6, float("-inf")), (6, 1.0), (6, float("inf"))]
    df = spark.createDataFrame(rows, "k bigint, v double").repartition(7)
    with_uncoalesced = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in with_uncoalesced.items():
        spark.conf.set(name, value)
    try:
        out = aggregate_with_medians(df, "k", ["count(1) AS n"], [("m", "v"), ("twice", "2 * v")])
        got = {r["k"]: r for r in out.collect()}
    finally:
        for name in with_uncoalesced:
            spark.conf.unset(name)
    assert got.keys() == {1, 2, 3, 4, 5, 6}
    for k in got:
        values = [v for kk, v in rows if kk == k and v is not None]
        assert got[k]["n"] == sum(kk == k for kk, _ in rows)
        assert got[k]["m"] == (float(np.median(values)) if values else None), k
        assert got[k]["twice"] == (2 * got[k]["m"] if values else None), k


def test_medians_of_flags_come_from_counts(spark):
    rows = [(1, True), (1, False), (2, True), (2, True), (2, False), (3, False), (3, None), (4, None)]
    frame = Frame.of(spark.createDataFrame(rows, "k bigint, b boolean"), "k")
    got = aggregate_by_spec(frame, "k", {"b": ["median"]}).to_df()
    assert {r.k: r.b_MEDIAN for r in got.collect()} == {1: 0.5, 2: 1.0, 3: 0.0, 4: None}


def test_medians_agree_with_spark_on_real_tables(spark):
    prev = read_table(spark, data_dir("odd"), "previous_application").where("SK_ID_CURR IS NOT NULL")
    cols = ["AMT_CREDIT", "AMT_ANNUITY", "CNT_PAYMENT"]
    ours = aggregate_with_medians(prev, "SK_ID_CURR", [], [(c, c) for c in cols])
    got = {r[0]: r for r in ours.select("SK_ID_CURR", *cols).collect()}
    want = {r[0]: r for r in prev.groupBy("SK_ID_CURR").agg(*[F.median(c).alias(c) for c in cols]).collect()}
    assert got.keys() == want.keys()
    for k, row in want.items():
        for c in cols:
            assert got[k][c] == (None if row[c] is None else pytest.approx(row[c])), (k, c)
