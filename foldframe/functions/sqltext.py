"""SQL text for wide projections and aggregations.

Feature tables run to hundreds of columns. Building each expression as a PySpark ``Column`` costs
several round trips between Python and the JVM, which for a wide plan takes longer than running
it. Wide steps are therefore written as one SQL statement over a temporary view: a single round
trip, and the same logical plan for Catalyst to optimize.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

_views = itertools.count()


def ident(name: str) -> str:
    """A back-quoted identifier; any character is allowed in ``name``."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str) -> str:
    """A SQL string literal holding ``value`` exactly (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number_literal(value: float | int | None, kind: str = "double") -> str:
    if value is None:
        return f"CAST(NULL AS {kind.upper()})"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    return f"CAST({float(value)!r} AS DOUBLE)" if value == value and abs(value) != float("inf") else \
        f"CAST('{value}' AS DOUBLE)"


def select_sql(df: DataFrame, exprs: list[str], where: str | None = None, group_by: list[str] | None = None) -> DataFrame:
    """``SELECT exprs FROM df [WHERE where] [GROUP BY group_by]`` in one statement."""
    spark = df.sparkSession
    view = f"foldframe_v{next(_views)}"
    df.createOrReplaceTempView(view)
    text = f"SELECT {', '.join(exprs)} FROM {view}"
    if where:
        text += f" WHERE {where}"
    if group_by:
        text += f" GROUP BY {', '.join(group_by)}"
    try:
        return spark.sql(text)
    finally:
        spark.catalog.dropTempView(view)
