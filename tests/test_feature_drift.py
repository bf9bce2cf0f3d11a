"""Feature drift between labelled and unlabelled applicants, against a pandas brute force."""

import math

import pandas as pd
import pytest

from foldframe.plans.diagnostics import feature_drift
from tests.conftest import data_dir


def _brute_force(folder: str) -> dict[str, tuple]:
    train = pd.read_parquet(f"{folder}/application_train.parquet")
    test = pd.read_parquet(f"{folder}/application_test.parquet")
    out = {}
    for c in test.columns[1:]:
        if not pd.api.types.is_numeric_dtype(test[c]) or pd.api.types.is_bool_dtype(test[c]):
            continue
        a = train[c].astype("float64")
        b = test[c].astype("float64")
        both = pd.concat([a, b]).dropna()
        sd = both.std(ddof=1) if len(both) > 1 else float("nan")
        gap = (b.mean() - a.mean()) / sd if sd and not math.isnan(sd) else float("nan")
        out[c] = (a.mean(), b.mean(), a.isna().mean(), b.isna().mean(), gap)
    return out


def _same(x, y):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return y is None or (isinstance(y, float) and math.isnan(y))
    return y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feature_drift_matches_pandas(spark, scale):
    folder = data_dir(scale)
    expected = _brute_force(folder)
    rows = feature_drift(spark, folder).collect()
    assert [r["column_name"] for r in rows] == list(expected)
    for r in rows:
        exp = expected[r["column_name"]]
        got = (r["labelled_mean"], r["unlabelled_mean"], r["labelled_null_share"], r["unlabelled_null_share"],
               r["mean_gap_sd"])
        for g, e in zip(got, exp):
            assert _same(g, e), (r["column_name"], got, exp)


def test_constant_column_has_no_gap(spark):
    rows = [(1, 0, 5.0), (2, 1, 5.0), (3, None, 5.0), (4, None, None)]
    df = spark.createDataFrame(rows, "SK_ID_CURR bigint, TARGET bigint, X double")
    from foldframe.plans import diagnostics

    original = diagnostics.stacked_applicants
    diagnostics.stacked_applicants = lambda spark, root: df
    try:
        out = {r["column_name"]: r for r in diagnostics.feature_drift(spark, "unused").collect()}
    finally:
        diagnostics.stacked_applicants = original
    assert list(out) == ["X"]
    assert out["X"]["mean_gap_sd"] is None
    assert out["X"]["unlabelled_null_share"] == 0.5
    assert out["X"]["labelled_null_share"] == 0.0
