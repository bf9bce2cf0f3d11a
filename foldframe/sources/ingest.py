"""Ingestion of the raw credit tables into typed tables, with a per-table quality report.

Each table is read whole with its declared schema, NaN in double columns becomes NULL, nothing is
dropped, merged or trimmed, and the result is written under the table's own name. Existing tables
are never replaced. The report counts rows, NaN cells, fully repeated rows and rows with a NULL first
column. Counting repeated rows needs one shuffle of the whole table (a distinct over all columns);
everything else is a single map-side aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.session import work_path
from foldframe.sources.tables import TABLES, nan_to_null, read_csv_raw, read_raw, read_table


def scan_previous_application(spark: SparkSession, root: str) -> DataFrame:
    """The earlier-applications table, whole, with declared types and NaN turned into NULL."""
    return read_table(spark, root, "previous_application")


def _report(raw: DataFrame, written: DataFrame, name: str) -> DataFrame:
    fields = raw.schema.fields
    doubles = [f.name for f in fields if f.dataType.typeName() == "double"]
    nan_cells = " + ".join(f"count_if(isnan({ident(c)}))" for c in doubles) or "CAST(0 AS BIGINT)"
    counts = select_sql(raw, [
        f"{string_literal(name)} AS table_name",
        "count(1) AS rows_read",
        f"CAST({nan_cells} AS BIGINT) AS nan_values",
        f"count_if({ident(fields[0].name)} IS NULL) AS null_key_rows",
    ])
    distinct = select_sql(written.distinct(), [f"{string_literal(name)} AS table_name", "count(1) AS distinct_rows"])
    joined = counts.join(distinct, "table_name")
    return select_sql(joined, ["table_name", "rows_read", "nan_values",
                               "rows_read - distinct_rows AS duplicate_rows", "null_key_rows"])


READERS = {"parquet": read_raw, "csv": read_csv_raw}


def ingest_raw_tables(spark: SparkSession, root: str, out_dir: str | None = None,
                      source_format: str = "parquet") -> DataFrame:
    """Write the eight tables as typed Parquet tables under ``out_dir`` and report their counts.

    Without ``out_dir`` each call gets a new folder under the session's work folder.

    ``source_format`` is ``parquet`` (``<name>.parquet``) or ``csv`` (``<name>.csv`` with a header).
    """
    if source_format not in READERS:
        raise ValueError(f"unknown source format {source_format!r}; use one of {sorted(READERS)}")
    out_dir = (out_dir or work_path(spark, "tables", unique=True)).rstrip("/")
    reports = []
    for name in TABLES:
        raw = READERS[source_format](spark, root, name)
        path = f"{out_dir}/{name}"
        nan_to_null(raw).write.parquet(path)
        written = spark.read.parquet(path)
        reports.append(_report(raw, written, name))
    return reduce(DataFrame.unionAll, reports)
