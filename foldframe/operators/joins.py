"""Left joins of a parent frame to per-key aggregates, with pandas-style clash suffixes.

Every right side here is an aggregate with one row per key, so a left join keeps the parent's
row count; unmatched rows get NULL in every attached column (counts and sums included, which is
how "no history" stays distinguishable from "zero"). A right column whose public name is already
present gets ``suffix``. No broadcast hint is given: aggregates grow with the data, and adaptive
execution switches to a broadcast join only when the measured size of a side is small.
"""

from __future__ import annotations

from dataclasses import replace

from foldframe.functions.naming import suffix_clashes
from foldframe.operators.frame import Frame


def left_join(left: Frame, right: Frame, key: str, suffix: str = "", origin: str | None = None) -> Frame:
    if right.keys != [key]:
        raise ValueError(f"right side must be keyed by {key!r}, not {right.keys}")
    names = suffix_clashes(left.names(), right.names(), suffix)
    if suffix == "" and len(set(names) & set(left.names())):
        raise ValueError("columns overlap but no suffix was given")
    attached = [replace(f, name=n, origin=origin or f.origin) for f, n in zip(right.features, names)]
    df = left.df.join(right.df, key, "left")
    return Frame(df, left.keys, left.features + attached)


def left_join_all(left: Frame, rights: list[tuple[Frame, str]], key: str, origin: str | None = None) -> Frame:
    """Attach several aggregates in order; clashes are judged against everything joined so far."""
    out = left
    for right, suffix in rights:
        out = left_join(out, right, key, suffix, origin)
    return out
