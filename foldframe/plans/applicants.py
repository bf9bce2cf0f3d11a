"""Applicant-level jobs: stacking, encoding, column kinds, imputation statistics and labels.

Labelled (``application_train``) and unlabelled (``application_test``) applicants are stacked by
position, the latter with a NULL label, so both get exactly the same encoding and imputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, StringType, BooleanType, DoubleType

from foldframe.functions.aggregates import BOOL, DOUBLE, LONG, STRING, kind_of
from foldframe.functions.naming import internal_name, sanitize_names
from foldframe.functions.sqltext import ident, select_sql, string_literal
from foldframe.operators.encode import fit_vocabulary, one_hot, unseen_count
from foldframe.operators.frame import Feature, Frame
from foldframe.session import case_sensitive
from foldframe.sources.tables import read_table, schema_of, table_path

KEY = "SK_ID_CURR"
LABEL = "TARGET"


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack labelled and unlabelled applicants by position, keeping repeated rows."""
    cols = test.columns
    if len(cols) + 1 != len(train.columns):
        raise ValueError("applicant tables differ in width")
    label_type = train.schema[LABEL].dataType.simpleString()
    aligned = select_sql(test, [ident(cols[0]), f"CAST(NULL AS {label_type}) AS {ident(LABEL)}"]
                         + [ident(c) for c in cols[1:]])
    return train.union(aligned)


def stacked_applicants(spark: SparkSession, root: str) -> DataFrame:
    return union_train_test(read_table(spark, root, "application_train"), read_table(spark, root, "application_test"))


def applicant_frame(spark: SparkSession, root: str) -> Frame:
    """Stacked applicants as a frame with every text column one-hot encoded (plus ``_nan``)."""
    return one_hot(Frame.of(stacked_applicants(spark, root), KEY))


def applicant_features(spark: SparkSession, root: str) -> DataFrame:
    """Stacked applicants; each text column becomes one boolean per observed value plus ``_nan``."""
    spark = case_sensitive(spark)
    return applicant_frame(spark, root).to_df()


KIND_LABELS = {LONG: "numeric", DOUBLE: "numeric", BOOL: "boolean", STRING: "categorical"}


def column_kinds(spark: SparkSession, root: str) -> DataFrame:
    """How each stacked column is treated: categorical (text), numeric (integer, double) or boolean.

    The kind follows the stored type only, so an all-null column keeps its kind. Both tables must be
    stored as declared, apart from the label, since everything else reads them so.
    """
    stored = {}
    for name in ("application_train", "application_test"):
        stored[name] = [(f.name, KIND_LABELS[kind_of(f.dataType)]) for f in spark.read.parquet(table_path(root, name)).schema.fields]
        declared = [(f.name, KIND_LABELS[kind_of(f.dataType)]) for f in schema_of(name).fields]
        if wrong := sorted(set(stored[name]) ^ set(declared)):
            raise ValueError(f"{name} is not stored as declared: {wrong}")
    rows = [(name, kind, name == LABEL, i) for i, (name, kind) in enumerate(stored["application_train"], 1)]
    schema = StructType([
        StructField("column_name", StringType()), StructField("kind", StringType()),
        StructField("is_label", BooleanType()), StructField("position", LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = (LABEL,)) -> list[str]:
    return [f.name for f in df.schema.fields if kind_of(f.dataType) in (LONG, DOUBLE) and f.name not in exclude]


def column_means_applicants(spark: SparkSession, root: str) -> DataFrame:
    """Mean and missing count of every numeric applicant column (label excluded), in one pass."""
    stacked = stacked_applicants(spark, root)
    cols = numeric_columns(stacked)
    stats = ", ".join(
        f"named_struct('column_name', {string_literal(c)}, 'mean', avg(CAST({ident(c)} AS DOUBLE)), "
        f"'missing', count_if({ident(c)} IS NULL))"
        for c in cols
    )
    return select_sql(stacked, [f"inline(array({stats}))"])


# DAYS_EMPLOYED holds 365243 (about 1,000 years) for applicants without current employment.
NOT_EMPLOYED_DAYS = 365243


def applicant_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Per stacked applicant: affordability ratios of the loan against income, goods and age.

    A ratio with a missing or zero denominator is NULL. The not-employed marker in
    ``DAYS_EMPLOYED`` is read as "no employment" (``NOT_EMPLOYED``) rather than as a length of
    service, so it never enters ``EMPLOYED_TO_AGE``. A row-wise projection: no shuffle.
    """
    stacked = stacked_applicants(spark, root)

    def ratio(a: str, b: str):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    employed = F.col("DAYS_EMPLOYED")
    return stacked.select(
        KEY, LABEL,
        ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("CREDIT_TO_INCOME"),
        ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_TO_INCOME"),
        ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("CREDIT_TO_GOODS"),
        ratio("AMT_ANNUITY", "AMT_CREDIT").alias("ANNUITY_TO_CREDIT"),
        F.when(employed != NOT_EMPLOYED_DAYS, ratio("DAYS_EMPLOYED", "DAYS_BIRTH")).alias("EMPLOYED_TO_AGE"),
        (employed == NOT_EMPLOYED_DAYS).alias("NOT_EMPLOYED"),
    )


def split_labeled(spark: SparkSession, root: str) -> DataFrame:
    """Mark each stacked applicant as labelled (training) or unlabelled (scoring)."""
    stacked = stacked_applicants(spark, root)
    return stacked.select(KEY, F.col(LABEL).isNotNull().alias("labeled"))


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Labelled applicants per class; sizes the rebalancing sample."""
    train = read_table(spark, root, "application_train")
    return train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))


INCOME_QUANTILES = [i / 10 for i in range(1, 10)]


def approx_income_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate income deciles over all stacked applicants (mergeable sketch, one pass)."""
    stacked = stacked_applicants(spark, root)
    qs = stacked.agg(F.percentile_approx("AMT_INCOME_TOTAL", INCOME_QUANTILES, accuracy).alias("v"))
    return qs.select(F.posexplode("v").alias("pos", "value")).select(
        ((F.col("pos") + 1) / 10).cast(DoubleType()).alias("quantile"), "value"
    )


def sanitized_feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean every encoded applicant column name to letters, digits and underscores, numbering clashes."""
    names = applicant_frame(spark, root).to_df().columns
    mapping = sanitize_names(names)
    schema = StructType([StructField("source_name", StringType()), StructField("clean_name", StringType())])
    return spark.createDataFrame([(n, mapping[n]) for n in names], schema)


def encode_with_fitted_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Encode unlabelled applicants with the vocabulary of labelled ones; count unseen values per row.

    A value never seen among labelled applicants sets every dummy of its column false, ``_nan``
    included, and adds one to ``unseen_values``.
    """
    spark = case_sensitive(spark)
    train = read_table(spark, root, "application_train")
    test = Frame.of(read_table(spark, root, "application_test"), KEY)
    text = [f.name for f in test.features if f.kind == STRING]
    vocab = fit_vocabulary(train, text)
    unseen = Feature("unseen_values", internal_name(), LONG, "derived")
    with_count = Frame(test.project(test.features, {unseen.col: unseen_count(test, vocab)}).df, test.keys,
                       test.features + [unseen])
    encoded = one_hot(with_count, vocab)
    keep = ["unseen_values"] + [f.name for f in encoded.features if f.origin == "dummy"]
    return encoded.select(keep).to_df()
