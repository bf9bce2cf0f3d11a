"""Histories over many rows are dealt to tasks before they are added up."""

import re

import pytest

from foldframe.plans import timeline
from foldframe.sources.tables import TABLES, schema_of


@pytest.fixture
def root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_ROWS", 10)
    rows = {
        "bureau_balance": spark.range(25).selectExpr("id AS SK_ID_BUREAU", "-1L AS MONTHS_BALANCE", "'0' AS STATUS"),
        "installments_payments": spark.range(35).selectExpr(
            "id AS SK_ID_PREV", "id AS SK_ID_CURR", "1L AS NUM_INSTALMENT_VERSION", "1L AS NUM_INSTALMENT_NUMBER",
            "-9L AS DAYS_INSTALMENT", "-9L AS DAYS_ENTRY_PAYMENT", "1D AS AMT_INSTALMENT", "1D AS AMT_PAYMENT"),
    }
    for name in TABLES:
        rows.get(name, spark.createDataFrame([], schema_of(name))).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def dealt(df):
    return set(re.findall(r"hashpartitioning\((\w+)#\w+, (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().toString()))


def test_months_are_dealt_by_credit_and_loan(spark, root):
    assert dealt(timeline.monthly_history(spark, root)) == {("SK_ID_BUREAU", "3"), ("SK_ID_PREV", "4")}


def test_payments_are_dealt_by_loan(spark, root):
    assert dealt(timeline.history_at_decision(spark, root)) == {("SK_ID_PREV", "4")}
