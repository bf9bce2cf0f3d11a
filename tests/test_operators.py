"""Single operators on small hand-built rows, including the odd cases (NULLs, ties, empty groups)."""

import math

import pytest

from foldframe.functions.naming import clean_name, sanitize_names, suffix_clashes
from foldframe.operators.aggregate import aggregate_by_spec
from foldframe.operators.encode import one_hot
from foldframe.operators.frame import Frame
from foldframe.operators.impute import apply_imputer, fit_imputer
from foldframe.operators.joins import left_join

ALL = ["min", "max", "size", "sum", "mean", "median", "nunique", "any"]


def test_aggregates_skip_nulls_and_handle_empty_groups(spark):
    df = spark.createDataFrame(
        [(1, 1), (1, 4), (1, None), (2, None), (None, 7)], "k bigint, v bigint")
    out = aggregate_by_spec(Frame.of(df, "k"), "k", {"v": ALL}).to_df()
    rows = {r["k"]: r for r in out.collect()}
    assert set(rows) == {1, 2}, "a NULL key has no output row"
    one = rows[1]
    assert (one.v_MIN, one.v_MAX, one.v_SIZE, one.v_SUM) == (1, 4, 3, 5)
    assert (one.v_MEAN, one.v_MEDIAN, one.v_NUNIQUE, one.v_ANY) == (2.5, 2.5, 2, True)
    two = rows[2]
    assert (two.v_SIZE, two.v_SUM, two.v_NUNIQUE, two.v_ANY) == (1, 0, 0, False)
    assert two.v_MIN is None and two.v_MAX is None and two.v_MEAN is None and two.v_MEDIAN is None


def test_one_hot_with_and_without_null_indicator(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "k bigint, c string")
    with_nan = one_hot(Frame.of(df, "k")).to_df()
    assert with_nan.columns == ["k", "c_a", "c_b", "c_nan"]
    got = {r.k: (r.c_a, r.c_b, r.c_nan) for r in with_nan.collect()}
    assert got == {1: (False, True, False), 2: (True, False, False), 3: (False, False, True)}
    without = one_hot(Frame.of(df, "k"), with_nan=False).to_df()
    assert without.columns == ["k", "c_a", "c_b"]
    assert {r.k: (r.c_a, r.c_b) for r in without.collect()}[3] == (False, False)


def test_one_hot_keeps_case_and_space_variants_apart(spark):
    # Made-up status values that differ only in case and trailing spaces.
    df = spark.createDataFrame([(1, "Active"), (2, "active"), (3, "Active  ")], "k bigint, s string")
    out = one_hot(Frame.of(df, "k")).to_df()
    assert out.columns == ["k", "s_Active", "s_Active  ", "s_active", "s_nan"]
    rows = {r[0]: tuple(r[1:]) for r in out.collect()}
    assert rows[1] == (True, False, False, False)
    assert rows[2] == (False, False, True, False)
    assert rows[3] == (False, True, False, False)


def test_card_status_shares_use_mean_and_sum(spark):
    df = spark.createDataFrame([(7, "A"), (7, "A"), (7, "A"), (7, "B")], "k bigint, s string")
    encoded = one_hot(Frame.of(df, "k"))
    spec = {f.name: ["mean", "sum"] for f in encoded.features}
    row = aggregate_by_spec(encoded, "k", spec).to_df().collect()[0]
    assert row.s_A_MEAN == 0.75 and row.s_A_SUM == 3
    assert "s_A_ANY" not in row.asDict()


def test_mean_of_means_is_unweighted(spark):
    payments = spark.createDataFrame([(1, 10.0), (1, 20.0), (2, 60.0)], "loan bigint, pay double")
    loans = spark.createDataFrame([(1, 100), (2, 100)], "loan bigint, who bigint")
    per_loan = aggregate_by_spec(Frame.of(payments, "loan"), "loan", {"pay": ["mean"]})
    joined = left_join(Frame.of(loans, "loan"), per_loan, "loan").rekey("who")
    row = aggregate_by_spec(joined, "who", {"pay_MEAN": ["mean"]}).to_df().collect()[0]
    assert row.pay_MEAN_MEAN == 37.5


def test_joined_flag_mean_and_median(spark):
    flags = spark.createDataFrame([(1, True), (1, True), (1, False), (1, None)], "k bigint, f boolean")
    row = aggregate_by_spec(Frame.of(flags, "k"), "k", {"f": ["mean", "median"]}).to_df().collect()[0]
    assert math.isclose(row.f_MEAN, 2 / 3) and row.f_MEDIAN == 1.0


def test_suffix_only_on_clashing_names():
    assert suffix_clashes(["SK_DPD_SUM", "X"], ["SK_DPD_SUM", "Y"], "_CC") == ["SK_DPD_SUM_CC", "Y"]


def test_left_join_keeps_rows_and_nulls_for_unmatched(spark):
    left = Frame.of(spark.createDataFrame([(1,), (2,), (3,)], "k bigint"), "k")
    right = aggregate_by_spec(Frame.of(spark.createDataFrame([(1, 5.0), (1, 6.0)], "k bigint, v double"), "k"),
                              "k", {"v": ["sum", "size"]})
    rows = {r.k: r for r in left_join(left, right, "k").to_df().collect()}
    assert len(rows) == 3
    assert rows[1].v_SUM == 11.0 and rows[1].v_SIZE == 2
    assert rows[2].v_SUM is None and rows[2].v_SIZE is None


def test_sanitize_names_numbers_clashes():
    # Column names as one-hot encoding of raw category text produces them.
    names = ["t_4-NOT SPECIFIED", "a b", "a-b", "ab_2", "AB"]
    mapping = sanitize_names(names)
    assert mapping["t_4-NOT SPECIFIED"] == "t_4NOTSPECIFIED"
    assert mapping["AB"] == "AB"
    assert mapping["a b"] == "ab_3" and mapping["a-b"] == "ab_4"
    assert mapping["ab_2"] == "ab_2"
    assert len({v.lower() for v in mapping.values()}) == len(names)
    assert clean_name("Org: Trade/type 7") == "OrgTradetype7"


def test_imputer_fills_means_and_expands_nullable_flags(spark):
    df = spark.createDataFrame([(1, 1, 0, True), (2, 2, 1, None), (3, None, None, False)],
                               "k bigint, v bigint, TARGET bigint, f boolean")
    frame = Frame.of(df, "k")
    state = fit_imputer(frame, exclude=("TARGET",))
    assert state.means == {"v": 1.5} and state.nullable_flags == ["f"]
    out = apply_imputer(frame, state).to_df()
    rows = {r.k: r for r in out.collect()}
    assert [rows[i].v for i in (1, 2, 3)] == [1.0, 2.0, 1.5]
    assert rows[3].TARGET is None
    assert (rows[1].f_False, rows[1].f_True, rows[1].f_Missing, rows[1].f_nan) == (False, True, False, False)
    assert (rows[2].f_False, rows[2].f_True, rows[2].f_Missing, rows[2].f_nan) == (False, False, True, False)
    assert (rows[3].f_False, rows[3].f_True, rows[3].f_Missing, rows[3].f_nan) == (True, False, False, False)


@pytest.mark.parametrize("n", [1, 2, 5])
def test_unknown_drop_is_an_error(spark, n):
    frame = Frame.of(spark.createDataFrame([(1, 2)], "k bigint, v bigint"), "k")
    with pytest.raises(KeyError):
        frame.drop(["missing"] * n)


def test_the_text_nan_and_nulls_are_counted_apart(spark):
    rows = [(1, "nan"), (1, None), (1, None), (1, "nan_text")]
    encoded = one_hot(Frame.of(spark.createDataFrame(rows, "k bigint, s string"), "k"))
    counts = aggregate_by_spec(encoded, "k", {name: ["sum"] for name in encoded.names()}).to_df().first()
    assert counts.asDict() == {"k": 1, "s_nan_SUM": 2, "s_nan_text_SUM": 1, "s_nan_text_text_SUM": 1}
