"""Column-name rules for generated features.

Generated names carry data values (``CREDIT_ACTIVE_Active`` beside ``CREDIT_ACTIVE_active``), so
two names may differ only in case, and may hold dots, spaces or non-ASCII letters. Spark resolves
names case-insensitively by default and reads a dot as field access, so the library never
resolves a generated name: work happens on internal positional names and public names are applied
at the end with ``toDF``.
"""

from __future__ import annotations

import itertools
import re

_counter = itertools.count()

_NOT_WORD = re.compile(r"[^A-Za-z0-9_]+")


def internal_name() -> str:
    """A fresh internal column name that cannot clash with a public one."""
    return f"__f{next(_counter)}"


def agg_name(column: str, fn: str) -> str:
    """Name of an aggregate: ``<column>_<FUNCTION>``; suffixes stack level by level."""
    return f"{column}_{fn.upper()}"


def dummy_names(column: str, levels: list[str], with_nan: bool = True) -> dict[str | None, str]:
    """Names of a column's one-hot columns: ``<column>_<value>``, and ``<column>_nan`` for NULL.

    Where the text ``nan`` is itself a value, its column is called ``<column>_nan_text``, with as many
    ``_text`` more as it takes to differ from the other values' names.
    """
    names: dict[str | None, str] = {level: f"{column}_{level}" for level in levels}
    if with_nan:
        if "nan" in names:
            while names["nan"] in {f"{column}_{level}" for level in levels}:
                names["nan"] += "_text"
        names[None] = f"{column}_nan"
    return names


def clean_name(name: str) -> str:
    """Delete every character that is not an ASCII letter, digit or underscore."""
    return _NOT_WORD.sub("", name)


def sanitize_names(names: list[str]) -> dict[str, str]:
    """Map each name to a clean, case-insensitively unique name.

    Names whose clean forms are equal ignoring case are taken in ascending code-point order: the
    first keeps its clean form, the next get ``_2``, ``_3``... skipping any name already in use.
    """
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(clean_name(name).lower(), []).append(name)
    used = set(groups)
    out: dict[str, str] = {}
    for _, members in sorted(groups.items()):
        members = sorted(set(members))
        out[members[0]] = clean_name(members[0])
        k = 2
        for name in members[1:]:
            base = clean_name(name)
            while f"{base}_{k}".lower() in used:
                k += 1
            candidate = f"{base}_{k}"
            used.add(candidate.lower())
            out[name] = candidate
            k += 1
    return out


def suffix_clashes(existing: list[str], incoming: list[str], suffix: str) -> list[str]:
    """Names for ``incoming`` columns joined onto ``existing`` ones: a clashing name gets ``suffix``."""
    taken = set(existing)
    return [f"{n}{suffix}" if n in taken else n for n in incoming]
