"""A DataFrame whose feature columns carry public names separately from their Spark names.

Feature names come from data values, so they can clash case-insensitively or contain characters
Spark treats specially. A :class:`Frame` keeps the key columns under their real names and every
feature under an internal name, with the public name, value kind and origin beside it. Its
DataFrame holds exactly the keys and the features. Operators read and write frames;
:meth:`Frame.to_df` applies the public names in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldframe.functions.aggregates import kind_of
from foldframe.functions.naming import internal_name
from foldframe.functions.sqltext import ident, select_sql


@dataclass(frozen=True)
class Feature:
    name: str  # public name
    col: str  # internal Spark column name
    kind: str  # long, double, bool or string
    origin: str = "own"  # own, dummy, joined, or the aggregate it came from

    def ref(self) -> Column:
        return F.col(self.col)

    @property
    def sql(self) -> str:
        return ident(self.col)


@dataclass
class Frame:
    df: DataFrame
    keys: list[str]
    features: list[Feature] = field(default_factory=list)

    @staticmethod
    def of(df: DataFrame, keys: list[str] | str, drop: list[str] | None = None) -> "Frame":
        """Wrap a DataFrame whose columns have unique names; ``drop`` lists columns to leave out."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        drop_set = set(drop or [])
        missing = [c for c in list(drop_set) + keys if c not in df.columns]
        if missing:
            raise KeyError(f"columns not found: {missing}")
        feats, exprs = [], [ident(k) for k in keys]
        for f in df.schema.fields:
            if f.name in keys or f.name in drop_set:
                continue
            feat = Feature(f.name, internal_name(), kind_of(f.dataType))
            feats.append(feat)
            exprs.append(f"{ident(f.name)} AS {feat.sql}")
        return Frame(select_sql(df, exprs), keys, feats)

    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def feature(self, name: str) -> Feature:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)

    def project(self, features: list[Feature], extra: dict[str, str] | None = None) -> "Frame":
        """Keep ``features`` (existing columns) and add ``extra`` internal columns from SQL text."""
        exprs = [ident(k) for k in self.keys] + [f.sql for f in features]
        exprs += [f"{sql} AS {ident(col)}" for col, sql in (extra or {}).items()]
        return Frame(select_sql(self.df, exprs), self.keys, features)

    def select(self, names: list[str]) -> "Frame":
        return self.project([self.feature(n) for n in names])

    def drop(self, names: list[str]) -> "Frame":
        """Remove features by public name; an unknown name is an error."""
        unknown = [n for n in names if n not in self.names()]
        if unknown:
            raise KeyError(f"cannot drop unknown columns: {unknown}")
        gone = set(names)
        return self.project([f for f in self.features if f.name not in gone])

    def rename(self, mapping: dict[str, str]) -> "Frame":
        feats = [replace(f, name=mapping.get(f.name, f.name)) for f in self.features]
        return Frame(self.df, self.keys, feats)

    def rekey(self, new_key: str) -> "Frame":
        """Make the feature ``new_key`` the key, dropping the current keys."""
        feat = self.feature(new_key)
        rest = [f for f in self.features if f.name != new_key]
        exprs = [f"{feat.sql} AS {ident(new_key)}"] + [f.sql for f in rest]
        return Frame(select_sql(self.df, exprs), [new_key], rest)

    def to_df(self) -> DataFrame:
        """The frame with public column names, keys first."""
        exprs = [ident(k) for k in self.keys] + [f"{f.sql} AS {ident(f.name)}" for f in self.features]
        return select_sql(self.df, exprs)
