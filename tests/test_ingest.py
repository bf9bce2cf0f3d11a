"""Ingestion writes every table whole and reports counts that match the raw files."""

import pytest
from pyspark.errors import AnalysisException

from foldframe.sources.ingest import ingest_raw_tables
from foldframe.sources.tables import TABLES
from tests.compare import duck
from tests.conftest import data_dir


def test_ingest_counts_and_rerun(spark, tmp_path):
    root = data_dir("odd")
    out = str(tmp_path / "tables")
    first = {r.table_name: r for r in ingest_raw_tables(spark, root, out).collect()}
    again = ingest_raw_tables(spark, root)
    ingest_raw_tables(spark, data_dir("sf0.001"))
    assert first == {r.table_name: r for r in again.collect()} and set(first) == set(TABLES)
    with pytest.raises(AnalysisException):  # existing tables stay
        ingest_raw_tables(spark, root, out)
    for name in TABLES:
        want = duck(root, f"SELECT count(*) AS n, count(DISTINCT {name}) AS d FROM {name}").iloc[0]
        assert first[name].rows_read == want["n"]
        assert first[name].duplicate_rows == want["n"] - want["d"]
        assert spark.read.parquet(f"{out}/{name}").count() == want["n"]
