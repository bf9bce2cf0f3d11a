"""Aggregate functions named by string, with the missing-value rules of the feature pipeline.

Every function skips NULLs. Over a group whose values are all missing: ``sum`` gives 0, ``any``
gives false and ``nunique`` gives 0, while ``min``, ``max``, ``mean`` and ``median`` give NULL.
``size`` counts rows, missing values included. Booleans sum to the number of true values and
average to the share of true values.

``median`` is exact. That of a boolean follows from two counts; that of numbers is not built here but
by :mod:`foldframe.operators.median`, which keeps a hot group from landing whole in one task.
"""

from __future__ import annotations

# Kinds of feature values: 64-bit integers, doubles, booleans and text.
LONG, DOUBLE, BOOL, STRING = "long", "double", "bool", "string"

FUNCTIONS = ("min", "max", "size", "sum", "mean", "median", "nunique", "any")


def kind_of(data_type) -> str:
    name = data_type.typeName()
    if name in ("long", "integer", "short", "byte"):
        return LONG
    if name in ("double", "float", "decimal"):
        return DOUBLE
    if name == "boolean":
        return BOOL
    if name == "string":
        return STRING
    raise TypeError(f"unsupported feature type {data_type}")


def output_kind(fn: str, kind: str) -> str:
    if fn in ("min", "max"):
        return kind
    if fn in ("size", "nunique"):
        return LONG
    if fn == "sum":
        return DOUBLE if kind == DOUBLE else LONG
    if fn in ("mean", "median"):
        return DOUBLE
    if fn == "any":
        return BOOL
    raise ValueError(f"unknown aggregate {fn!r}")


def aggregate(fn: str, c: str, kind: str) -> str:
    """SQL for the aggregate ``fn`` over the SQL expression ``c`` of the given kind."""
    if fn == "min":
        return f"min({c})"
    if fn == "max":
        return f"max({c})"
    if fn == "size":
        return "count(1)"
    if fn == "sum":
        if kind == BOOL:
            return f"count_if({c})"
        zero = "CAST(0 AS DOUBLE)" if kind == DOUBLE else "CAST(0 AS BIGINT)"
        return f"coalesce(sum({c}), {zero})"
    if fn == "mean":
        return f"avg(CAST({c} AS DOUBLE))"
    if fn == "nunique":
        return f"count(DISTINCT {c})"
    if fn == "any":
        truth = c if kind == BOOL else f"({c} != 0)"
        return f"coalesce(bool_or({truth}), false)"
    if fn == "median" and kind == BOOL:
        return f"CASE WHEN count({c}) > 0 THEN (sign(2 * count_if({c}) - count({c})) + 1) / 2 END"
    raise ValueError(f"unknown aggregate {fn!r}")
