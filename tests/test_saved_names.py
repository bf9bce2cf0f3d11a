"""Encoded tables can be saved although values differ only in case."""

import pytest
from foldframe.operators.encode import fit_vocabulary
from foldframe.plans import applicants, bureau, previous
from tests.conftest import data_dir

QUERIES = [
    bureau.one_hot_bureau,
    bureau.one_hot_no_null_bureau,
    bureau.bureau_features,
    applicants.applicant_features,
    applicants.encode_with_fitted_vocabulary,
    previous.previous_application_core_features,
    previous.previous_application_features,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_every_column_comes_back(spark, tmp_path, query):
    df = query(spark, data_dir("sf0.01"))
    df.write.parquet(str(tmp_path / "saved"))
    assert df.sparkSession.read.parquet(str(tmp_path / "saved")).columns == df.columns
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_any_number_of_levels_is_learned(spark):
    many = spark.range(12_000).selectExpr("cast(id as string) AS level")
    assert len(fit_vocabulary(many, ["level"]).levels["level"]) == 12_000
    with pytest.raises(ValueError):
        fit_vocabulary(many, ["level"], max_levels=10)
