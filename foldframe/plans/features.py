"""The model-ready feature table: one row per applicant, labelled and unlabelled alike.

Applicant features (stacked and encoded) are left-joined to the bureau roll-up and then to the
earlier-application roll-up, both with suffix ``_bureau`` for clashing names. The joined table is
materialized once, since both the imputation statistics and every later consumer read it. Numeric
gaps are filled with means over all applicants (the label excepted); flags that the joins made
nullable are expanded into False/True/Missing/nan indicators; names are cleaned to letters,
digits and underscores, clashes numbered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.functions.naming import sanitize_names
from foldframe.functions.sqltext import select_sql
from foldframe.operators.frame import Frame
from foldframe.operators.impute import ImputerState, apply_imputer, fit_imputer
from foldframe.operators.joins import left_join_all
from foldframe.plans.applicants import KEY, LABEL, applicant_frame, stacked_applicants
from foldframe.plans.bureau import bureau_frame
from foldframe.plans.previous import previous_application_frame, previous_core_frame
from foldframe.session import materialize, release_unused, work_path
from foldframe.sources.tables import input_fingerprint, read_table

ROOT_SUFFIX = "_bureau"


def joined_frame(spark: SparkSession, root: str) -> Frame:
    """Applicants with bureau and earlier-application summaries attached, not yet imputed."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    bureau = bureau_frame(t("bureau"), t("bureau_balance"))
    previous = previous_application_frame(t("previous_application"), t("pos_cash_balance"),
                                          t("installments_payments"), t("credit_card_balance"))
    return left_join_all(applicant_frame(spark, root), [(bureau, ROOT_SUFFIX), (previous, ROOT_SUFFIX)], KEY,
                         origin="joined")


def impute_and_clean(frame: Frame) -> tuple[Frame, ImputerState]:
    """Materialize, fit the imputer on all rows, apply it and clean the names.

    Returns the imputed frame and the fitted state (means keyed by the cleaned names).
    """
    frame = Frame(materialize(frame.df), frame.keys, frame.features)
    release_unused(frame.df.sparkSession)
    state = fit_imputer(frame, exclude=(LABEL,))
    imputed = apply_imputer(frame, state)
    mapping = sanitize_names(imputed.keys + imputed.names())
    cleaned = ImputerState({mapping.get(n, n): m for n, m in state.means.items()},
                           [mapping.get(n, n) for n in state.nullable_flags])
    return imputed.rename(mapping), cleaned


# Materialized feature frames of this process, by Spark application, folder and input fingerprint:
# jobs of one session over unchanged inputs (the feature table, then models on it) share one.
_frames: dict[tuple[str, str, str], tuple[Frame, ImputerState]] = {}


def feature_frame_with_state(spark: SparkSession, root: str) -> tuple[Frame, ImputerState]:
    key = (spark.sparkContext.applicationId, root, input_fingerprint(spark, root))
    if key not in _frames:
        _frames[key] = impute_and_clean(joined_frame(spark, root))
    return _frames[key]


def feature_frame(spark: SparkSession, root: str) -> Frame:
    return feature_frame_with_state(spark, root)[0]


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """All stacked applicants with every engineered feature; ``TARGET`` is NULL for unlabelled rows."""
    return feature_frame(spark, root).to_df()


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNotNull())


def unlabelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(LABEL).isNull())


def model_tables(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the feature table as two: ``labelled`` for training and ``unlabelled`` for scoring.

    Both have the same columns and lie under ``path``, or in a new folder of the session's work
    folder. Returns the rows of both with ``model_table``, the name of their table.
    """
    path = path or work_path(spark, "model_tables", unique=True)
    table = feature_table(spark, root)
    written = []
    for name, rows in (("labelled", labelled(table)), ("unlabelled", unlabelled(table))):
        rows.write.parquet(f"{path}/{name}")
        written.append(select_sql(spark.read.parquet(f"{path}/{name}"), [f"'{name}' AS model_table", "*"]))
    return written[0].unionByName(written[1])


ANNUITY_COLUMNS = ["AMT_ANNUITY", "AMT_ANNUITY_SUM", "AMT_ANNUITY_MEAN", "AMT_ANNUITY_MEAN_bureau", "AMT_ANNUITY_MEDIAN"]


def root_join_suffixes(spark: SparkSession, root: str) -> DataFrame:
    """Applicants joined to bureau, then earlier-application summaries: which annuity column is which.

    The applicant's own ``AMT_ANNUITY`` keeps its name, bureau's ``AMT_ANNUITY_SUM``/``_MEAN`` keep
    theirs, and the earlier-application mean, whose name is taken by then, becomes
    ``AMT_ANNUITY_MEAN_bureau``. No imputation.
    """
    applicants = Frame.of(stacked_applicants(spark, root).select(KEY, "AMT_ANNUITY"), KEY)
    bureau = bureau_frame(read_table(spark, root, "bureau"), read_table(spark, root, "bureau_balance"))
    core = previous_core_frame(read_table(spark, root, "previous_application"))
    joined = left_join_all(applicants, [(bureau, ROOT_SUFFIX), (core, ROOT_SUFFIX)], KEY, origin="joined")
    return joined.select(ANNUITY_COLUMNS).to_df()
