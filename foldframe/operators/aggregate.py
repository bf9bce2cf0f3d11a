"""Group aggregation driven by a column-to-functions specification or by ordered rules.

A specification maps feature names to aggregate names (``min``, ``max``, ``size``, ``sum``,
``mean``, ``median``, ``nunique``, ``any``). Outputs are named ``<feature>_<FUNCTION>``. Rules
choose functions from a feature's name, kind and origin; the first matching rule wins and a
feature no rule matches is dropped. The whole aggregation is one ``groupBy`` with partial
(map-side) aggregation, so a hot key costs no more than a cold one; exact medians go through
:func:`foldframe.operators.median.aggregate_with_medians`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import functions as F

from foldframe.functions.aggregates import BOOL, aggregate, output_kind
from foldframe.functions.naming import agg_name, internal_name
from foldframe.functions.sqltext import ident, select_sql
from foldframe.operators.frame import Feature, Frame
from foldframe.operators.median import aggregate_with_medians

Predicate = Callable[[Feature], bool]


def named(*names: str) -> Predicate:
    wanted = set(names)
    return lambda f: f.name in wanted


def contains(*parts: str) -> Predicate:
    """Name contains every part (case-sensitive)."""
    return lambda f: all(p in f.name for p in parts)


def contains_any(*parts: str) -> Predicate:
    return lambda f: any(p in f.name for p in parts)


def of_kind(*kinds: str) -> Predicate:
    return lambda f: f.kind in kinds


def from_origin(*origins: str) -> Predicate:
    return lambda f: f.origin in origins


def every() -> Predicate:
    return lambda f: True


def both(a: Predicate, b: Predicate) -> Predicate:
    return lambda f: a(f) and b(f)


@dataclass(frozen=True)
class Rule:
    when: Predicate
    fns: tuple[str, ...]


def spec_from_rules(features: list[Feature], rules: list[Rule]) -> list[tuple[Feature, tuple[str, ...]]]:
    """First-match rule resolution, in feature order; unmatched features are dropped."""
    spec = []
    for feat in features:
        for rule in rules:
            if rule.when(feat):
                if rule.fns:
                    spec.append((feat, rule.fns))
                break
    return spec


def group_aggregate(
    frame: Frame,
    key: str,
    spec: list[tuple[Feature, tuple[str, ...]]],
) -> Frame:
    """Aggregate ``frame`` per ``key`` (rows with a NULL key are dropped)."""
    aggs, medians, feats = [], [], []
    for feat, fns in spec:
        for fn in fns:
            out = Feature(agg_name(feat.name, fn), internal_name(), output_kind(fn, feat.kind), fn)
            feats.append(out)
            if fn == "median" and feat.kind != BOOL:
                medians.append((out.col, feat.sql))
            else:
                aggs.append(f"{aggregate(fn, feat.sql, feat.kind)} AS {out.sql}")
    used = select_sql(frame.df, [ident(key)] + [feat.sql for feat, _ in spec])
    df = aggregate_with_medians(used.where(F.col(key).isNotNull()), key, aggs, medians)
    return Frame(df, [key], feats)


def aggregate_by_rules(frame: Frame, key: str, rules: list[Rule]) -> Frame:
    return group_aggregate(frame, key, spec_from_rules(frame.features, rules))


def aggregate_by_spec(frame: Frame, key: str, spec: dict[str, list[str]]) -> Frame:
    return group_aggregate(frame, key, [(frame.feature(n), tuple(fns)) for n, fns in spec.items()])
