"""One-hot encoding with a vocabulary learned in one distributed job.

``fit_vocabulary`` unpivots a table's text columns, keeps the distinct (column, value) pairs and
brings only those to the driver, refusing clearly when a column has more levels than allowed.
``one_hot`` then replaces each text column by one boolean per learned value, plus a ``_nan``
indicator, in a single projection. Values are compared exactly: case, spaces and Unicode make
different levels. A value missing from the vocabulary is false in every dummy of its column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldframe.functions.aggregates import BOOL, STRING
from foldframe.functions.naming import dummy_names, internal_name
from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.operators.frame import Feature, Frame


@dataclass(frozen=True)
class Vocabulary:
    """Sorted distinct non-null values per text column."""

    levels: dict[str, list[str]]

    def columns(self) -> list[str]:
        return list(self.levels)


def fit_vocabulary(df: DataFrame, columns: list[str], max_levels: int | None = None) -> Vocabulary:
    """Learn every column's distinct values in one job.

    Every value becomes a column, so all of them come to the driver; a caller who wants to refuse
    columns with too many values says so with ``max_levels``.
    """
    if not columns:
        return Vocabulary({})
    pairs = ", ".join(f"{i}, {ident(c)}" for i, c in enumerate(columns))
    long = select_sql(df, [f"stack({len(columns)}, {pairs}) AS (i, level)"])
    distinct = long.where("level IS NOT NULL").distinct()
    rows = (distinct if max_levels is None else distinct.limit(max_levels * len(columns) + 1)).collect()
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in rows:
        levels[columns[int(row["i"])]].append(row["level"])
    for c, vals in levels.items():
        if max_levels is not None and len(vals) > max_levels:
            raise ValueError(f"column {c!r} has more than {max_levels} distinct values; pass a vocabulary")
        vals.sort()
    return Vocabulary(levels)


def string_features(frame: Frame) -> list[str]:
    return [f.name for f in frame.features if f.kind == STRING]


def dummy_expressions(c: str, name: str, levels: list[str], with_nan: bool) -> list[tuple[str, str]]:
    """(public name, SQL) for each dummy of the text expression ``c``."""
    return [(public, f"({c} IS NULL)" if level is None else f"({c} <=> {string_literal(level)})")
            for level, public in dummy_names(name, levels, with_nan).items()]


def one_hot(frame: Frame, vocab: Vocabulary | None = None, with_nan: bool = True,
            columns: list[str] | None = None) -> Frame:
    """Replace text features by boolean dummies; untouched features first, then dummies by column.

    With no vocabulary given, one is learned from the frame itself.
    """
    columns = string_features(frame) if columns is None else columns
    if vocab is None:
        vocab = fit_vocabulary(frame.df, [frame.feature(c).col for c in columns])
        vocab = Vocabulary({c: vocab.levels[frame.feature(c).col] for c in columns})
    encode = set(columns)
    kept = [f for f in frame.features if f.name not in encode]
    extra: dict[str, str] = {}
    feats = list(kept)
    for name in columns:
        src = frame.feature(name)
        for dname, sql in dummy_expressions(src.sql, name, vocab.levels.get(name, []), with_nan):
            feat = Feature(dname, internal_name(), BOOL, "dummy")
            feats.append(feat)
            extra[feat.col] = sql
    out = frame.project(kept, extra)
    return Frame(out.df, frame.keys, feats)


def unseen_count(frame: Frame, vocab: Vocabulary) -> str:
    """SQL: number of a row's text columns holding a value the vocabulary does not know."""
    terms = []
    for c in vocab.columns():
        col = frame.feature(c).sql
        known = ", ".join(string_literal(v) for v in vocab.levels[c])
        unseen = f"({col} IS NOT NULL AND NOT {col} IN ({known}))" if known else f"({col} IS NOT NULL)"
        terms.append(f"CAST({unseen} AS BIGINT)")
    return " + ".join(terms) if terms else "CAST(0 AS BIGINT)"
