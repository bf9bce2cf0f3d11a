"""The feature table by value, and as its labelled and unlabelled part."""

import pytest
from pyspark.sql import functions as F

from foldframe.plans import bureau, features
from foldframe.sources.tables import read_table
from tests.conftest import data_dir


def test_model_tables_hold_joined_and_filled_features(spark):
    root = data_dir("odd")
    tables = features.model_tables(spark, root)
    train, test = (read_table(spark, root, n) for n in ("application_train", "application_test"))
    assert {r.model_table: r["count"] for r in tables.groupBy("model_table").count().collect()} == {
        "labelled": train.count(),
        "unlabelled": test.count(),
    }
    assert tables.where((F.col("model_table") == "labelled") != F.col("TARGET").isNotNull()).isEmpty()
    assert len({c.lower() for c in tables.columns}) == len(tables.columns)
    wanted = ["EXT_SOURCE_1", "AMT_CREDIT", "MONTHS_BALANCE_SIZE_SIZE", "AMT_CREDIT_SUM_SUM", "AMT_CREDIT_MEAN", "AMT_CREDIT_MEDIAN", "AMT_PAYMENT_SUM_SUM", "AMT_ANNUITY_MEAN_bureau"]
    assert {c: t for c, t in tables.dtypes if c in wanted} == {c: "double" for c in wanted}
    own = train.select("SK_ID_CURR", "EXT_SOURCE_1").union(test.select("SK_ID_CURR", "EXT_SOURCE_1"))
    sums = bureau.bureau_features(spark, root).select("SK_ID_CURR", "AMT_CREDIT_SUM_SUM").toPandas().set_index("SK_ID_CURR")["AMT_CREDIT_SUM_SUM"]
    scores = own.toPandas().set_index("SK_ID_CURR")["EXT_SOURCE_1"]
    known = sums.reindex(scores.index)
    for r in tables.select("SK_ID_CURR", "EXT_SOURCE_1", "AMT_CREDIT_SUM_SUM").collect():
        score, credit = scores[r.SK_ID_CURR], known[r.SK_ID_CURR]
        assert r.EXT_SOURCE_1 == pytest.approx(score if score == score else scores.mean())
        assert r.AMT_CREDIT_SUM_SUM == pytest.approx(credit if credit == credit else known.mean())
