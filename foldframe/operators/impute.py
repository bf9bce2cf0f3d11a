"""Imputation: fill numbers with column means, text with ``Missing``, and expand nullable flags.

``fit_imputer`` learns, in one aggregation job, every numeric feature's mean and which boolean
features hold a NULL (a flag a left join made nullable). The learned state is a small dictionary
that can be saved and reused on other data. ``apply_imputer`` is a single lazy projection:

* a numeric NULL becomes the column mean (a column with no values at all stays NULL);
* a nullable flag becomes four indicators ``_False``, ``_True``, ``_Missing`` and ``_nan``, so an
  applicant without history ("Missing") differs from one whose history never had the event
  ("False"); ``_nan`` is always false, as the NULL was first filled with ``Missing``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from foldframe.functions.aggregates import BOOL, DOUBLE, LONG
from foldframe.functions.naming import internal_name
from foldframe.functions.sqltext import number_literal, select_sql
from foldframe.operators.frame import Feature, Frame

FLAG_LEVELS = ("False", "True", "Missing", "nan")


@dataclass
class ImputerState:
    means: dict[str, float | None] = field(default_factory=dict)
    nullable_flags: list[str] = field(default_factory=list)


def fit_imputer(frame: Frame, numeric: list[str] | None = None, flags: list[str] | None = None,
                exclude: tuple[str, ...] = ()) -> ImputerState:
    """Means of numeric features and the boolean features holding a NULL, in one job."""
    if numeric is None:
        numeric = [f.name for f in frame.features if f.kind in (LONG, DOUBLE) and f.name not in exclude]
    if flags is None:
        flags = [f.name for f in frame.features if f.kind == BOOL and f.name not in exclude]
    exprs = [f"avg(CAST({frame.feature(n).sql} AS DOUBLE))" for n in numeric]
    exprs += [f"bool_or({frame.feature(n).sql} IS NULL)" for n in flags]
    if not exprs:
        return ImputerState()
    row = select_sql(frame.df, [f"{e} AS s{i}" for i, e in enumerate(exprs)]).collect()[0]
    means = {n: row[i] for i, n in enumerate(numeric)}
    nullable = [n for j, n in enumerate(flags) if row[len(numeric) + j]]
    return ImputerState(means, nullable)


def apply_imputer(frame: Frame, state: ImputerState) -> Frame:
    """One projection: means into numeric gaps, nullable flags expanded into four indicators."""
    kept: list[Feature] = []
    extra: dict[str, str] = {}
    feats: list[Feature] = []
    expanded: list[Feature] = []
    nullable = set(state.nullable_flags)
    for f in frame.features:
        if f.name in state.means:
            mean = state.means[f.name]
            out = Feature(f.name, internal_name(), DOUBLE, f.origin)
            value = f"CAST({f.sql} AS DOUBLE)"
            extra[out.col] = f"coalesce({value}, {number_literal(mean)})" if mean is not None else value
            feats.append(out)
        elif f.name in nullable:
            expanded.append(f)
        else:
            kept.append(f)
            feats.append(f)
    for f in expanded:
        c = f.sql
        indicators = {
            "False": f"coalesce(NOT {c}, false)",
            "True": f"coalesce({c}, false)",
            "Missing": f"({c} IS NULL)",
            "nan": "false",
        }
        for level, sql in indicators.items():
            out = Feature(f"{f.name}_{level}", internal_name(), BOOL, "flag")
            extra[out.col] = sql
            feats.append(out)
    projected = frame.project(kept, extra)
    return Frame(projected.df, frame.keys, feats)


def fill_with_means(frame: Frame, names: list[str]) -> Frame:
    return apply_imputer(frame, fit_imputer(frame, numeric=names, flags=[]))


def expand_nullable_flags(frame: Frame, names: list[str]) -> Frame:
    """Expand the named flags into False/True/Missing/nan indicators, whether or not they hold a NULL."""
    return apply_imputer(frame, ImputerState({}, list(names)))
