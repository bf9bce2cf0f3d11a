"""CSV delivery and SQL views read exactly what the typed Parquet reader reads."""

import csv

import pytest

from foldframe.sources.delivery import control_totals
from foldframe.sources.ingest import ingest_raw_tables
from foldframe.sources.tables import TABLES, csv_path, read_csv_table, read_raw, read_table, schema_of
from foldframe.sources.views import sql_source
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _write_csv(spark, root, folder, names):
    for name in names:
        (read_raw(spark, root, name).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(csv_path(folder, name)))


def test_csv_round_trip_is_exact(spark, tmp_path):
    root = data_dir("odd")
    folder = str(tmp_path)
    _write_csv(spark, root, folder, TABLES)
    for name in TABLES:
        want = read_table(spark, root, name)
        got = read_csv_table(spark, folder, name)
        assert got.schema == want.schema, name
        assert_same_rows(got.toPandas(), want.toPandas(), rel=0.0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_standard_csv_comes_back_exactly(spark, tmp_path, line_end):
    """Files as Python's csv module writes them; the texts are made up to hold every special character."""
    texts = ['say "x"', "a,b", "one\ntwo", "back\\slash", "ends in \\", '\\"', " spaces ", '"', "#hash", "Żółć 東京", "NULL", "nan", "'", "\t", None]
    texts += ["one\r\ntwo"] if line_end == "\n" else []
    folder = tmp_path / "bureau_balance.csv"
    folder.mkdir()
    for part in range(2):
        with open(folder / f"part-{part}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerow(schema_of("bureau_balance").names)
            writer.writerows((i, -part, text) for i, text in enumerate(texts))
    rows = read_csv_table(spark, str(tmp_path), "bureau_balance").orderBy("MONTHS_BALANCE", "SK_ID_BUREAU").collect()
    assert [tuple(r) for r in rows] == [(i, -part, text) for part in (1, 0) for i, text in enumerate(texts)]


def test_control_totals(spark):
    """Made-up rows with repeated, missing and non-ASCII values."""
    table = spark.createDataFrame([(1, 0.0, "é"), (1, -0.0, "é"), (None, 2.5, None), (2**60, None, "x")], "a long, b double, c string")
    got = {r.column_name: tuple(r)[2:] for r in control_totals(table, "t").collect()}
    assert got == {"a": (4, 3, 2, float(2**60 + 2)), "b": (4, 3, 2, 2.5), "c": (4, 3, 2, 5.0)}
    assert {tuple(r)[2:] for r in control_totals(table.limit(0), "t").collect()} == {(0, 0, 0, 0.0)}


def test_csv_ingestion_reports_like_parquet(spark, tmp_path):
    root = data_dir("sf0.001")
    _write_csv(spark, root, str(tmp_path / "csv"), TABLES)
    from_csv = ingest_raw_tables(spark, str(tmp_path / "csv"), str(tmp_path / "out_csv"), source_format="csv")
    from_parquet = ingest_raw_tables(spark, root, str(tmp_path / "out_parquet"))
    # NaN written to CSV reads back as NaN, so the counts agree too.
    assert_same_rows(from_csv.toPandas(), from_parquet.toPandas())


def test_csv_with_wrong_header_is_refused(spark, tmp_path):
    rows = spark.createDataFrame([(1, -1, "0")], "SK_ID_BUREAU bigint, MONTH bigint, STATUS string")
    rows.write.option("header", True).csv(csv_path(str(tmp_path), "bureau_balance"))
    with pytest.raises(Exception):
        read_csv_table(spark, str(tmp_path), "bureau_balance").collect()


def test_sql_over_registered_tables(spark):
    root = data_dir("odd")
    got = sql_source(spark, root, "SELECT SK_ID_CURR, count(*) AS credits FROM bureau "
                                  "WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR")
    want = read_table(spark, root, "bureau").where("SK_ID_CURR IS NOT NULL").groupBy("SK_ID_CURR").count()
    assert_same_rows(got.toPandas(), want.withColumnRenamed("count", "credits").toPandas())
