"""Declared schemas of the eight consumer-credit tables and a typed reader.

Tables are read with these schemas rather than with inferred types: integers become long,
amounts and rates double, text string (kept byte for byte). A NaN in a double column means
"missing" in the delivered files, so the reader turns it into SQL NULL; a NaN left in place would
poison ``avg``, ``max`` and ``sum`` for the whole group.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from foldframe.functions.sqltext import ident, select_sql
from foldframe.sources.files import exists

# Columns that labelled and unlabelled applicants share, after the key and, for the labelled, the label.
APPLICANT_COLUMNS = (
    "NAME_CONTRACT_TYPE string, CODE_GENDER string, FLAG_OWN_CAR string, FLAG_OWN_REALTY string, "
    "CNT_CHILDREN bigint, AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double, "
    "AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string, NAME_EDUCATION_TYPE string, "
    "NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string, REGION_POPULATION_RELATIVE double, "
    "DAYS_BIRTH double, DAYS_EMPLOYED double, DAYS_REGISTRATION double, DAYS_ID_PUBLISH double, "
    "OWN_CAR_AGE double, FLAG_MOBIL bigint, FLAG_EMP_PHONE bigint, FLAG_WORK_PHONE bigint, "
    "FLAG_CONT_MOBILE bigint, FLAG_PHONE bigint, FLAG_EMAIL bigint, OCCUPATION_TYPE string, "
    "CNT_FAM_MEMBERS bigint, REGION_RATING_CLIENT bigint, REGION_RATING_CLIENT_W_CITY bigint, "
    "WEEKDAY_APPR_PROCESS_START string, HOUR_APPR_PROCESS_START bigint, REG_REGION_NOT_LIVE_REGION bigint, "
    "REG_REGION_NOT_WORK_REGION bigint, LIVE_REGION_NOT_WORK_REGION bigint, REG_CITY_NOT_LIVE_CITY bigint, "
    "REG_CITY_NOT_WORK_CITY bigint, LIVE_CITY_NOT_WORK_CITY bigint, ORGANIZATION_TYPE string, "
    "EXT_SOURCE_1 double, EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double, "
    "BASEMENTAREA_AVG double, YEARS_BEGINEXPLUATATION_AVG double, YEARS_BUILD_AVG double, "
    "COMMONAREA_AVG double, ELEVATORS_AVG double, ENTRANCES_AVG double, FLOORSMAX_AVG double, "
    "FLOORSMIN_AVG double, LANDAREA_AVG double, LIVINGAPARTMENTS_AVG double, LIVINGAREA_AVG double, "
    "NONLIVINGAPARTMENTS_AVG double, NONLIVINGAREA_AVG double, APARTMENTS_MODE double, "
    "BASEMENTAREA_MODE double, YEARS_BEGINEXPLUATATION_MODE double, YEARS_BUILD_MODE double, "
    "COMMONAREA_MODE double, ELEVATORS_MODE double, ENTRANCES_MODE double, FLOORSMAX_MODE double, "
    "FLOORSMIN_MODE double, LANDAREA_MODE double, LIVINGAPARTMENTS_MODE double, LIVINGAREA_MODE double, "
    "NONLIVINGAPARTMENTS_MODE double, NONLIVINGAREA_MODE double, APARTMENTS_MEDI double, "
    "BASEMENTAREA_MEDI double, YEARS_BEGINEXPLUATATION_MEDI double, YEARS_BUILD_MEDI double, "
    "COMMONAREA_MEDI double, ELEVATORS_MEDI double, ENTRANCES_MEDI double, FLOORSMAX_MEDI double, "
    "FLOORSMIN_MEDI double, LANDAREA_MEDI double, LIVINGAPARTMENTS_MEDI double, LIVINGAREA_MEDI double, "
    "NONLIVINGAPARTMENTS_MEDI double, NONLIVINGAREA_MEDI double, FONDKAPREMONT_MODE string, "
    "HOUSETYPE_MODE string, TOTALAREA_MODE double, WALLSMATERIAL_MODE string, EMERGENCYSTATE_MODE string, "
    "OBS_30_CNT_SOCIAL_CIRCLE double, DEF_30_CNT_SOCIAL_CIRCLE double, OBS_60_CNT_SOCIAL_CIRCLE double, "
    "DEF_60_CNT_SOCIAL_CIRCLE double, DAYS_LAST_PHONE_CHANGE double, FLAG_DOCUMENT_2 bigint, "
    "FLAG_DOCUMENT_3 bigint, FLAG_DOCUMENT_4 bigint, FLAG_DOCUMENT_5 bigint, FLAG_DOCUMENT_6 bigint, "
    "FLAG_DOCUMENT_7 bigint, FLAG_DOCUMENT_8 bigint, FLAG_DOCUMENT_9 bigint, FLAG_DOCUMENT_10 bigint, "
    "FLAG_DOCUMENT_11 bigint, FLAG_DOCUMENT_12 bigint, FLAG_DOCUMENT_13 bigint, FLAG_DOCUMENT_14 bigint, "
    "FLAG_DOCUMENT_15 bigint, FLAG_DOCUMENT_16 bigint, FLAG_DOCUMENT_17 bigint, FLAG_DOCUMENT_18 bigint, "
    "FLAG_DOCUMENT_19 bigint, FLAG_DOCUMENT_20 bigint, FLAG_DOCUMENT_21 bigint, "
    "AMT_REQ_CREDIT_BUREAU_HOUR double, AMT_REQ_CREDIT_BUREAU_DAY double, AMT_REQ_CREDIT_BUREAU_WEEK double, "
    "AMT_REQ_CREDIT_BUREAU_MON double, AMT_REQ_CREDIT_BUREAU_QRT double, AMT_REQ_CREDIT_BUREAU_YEAR double"
)

# Column lists of the tables, in stored order.
SCHEMAS: dict[str, str] = {
    "application_train": f"SK_ID_CURR bigint, TARGET bigint, {APPLICANT_COLUMNS}",
    "application_test": f"SK_ID_CURR bigint, {APPLICANT_COLUMNS}",
    "bureau": (
        "SK_ID_BUREAU bigint, SK_ID_CURR bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string, "
        "DAYS_CREDIT bigint, CREDIT_DAY_OVERDUE bigint, DAYS_CREDIT_ENDDATE bigint, DAYS_ENDDATE_FACT bigint, "
        "AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG bigint, AMT_CREDIT_SUM double, "
        "AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double, AMT_CREDIT_SUM_OVERDUE double, "
        "CREDIT_TYPE string, DAYS_CREDIT_UPDATE bigint, AMT_ANNUITY double"
    ),
    "bureau_balance": "SK_ID_BUREAU bigint, MONTHS_BALANCE bigint, STATUS string",
    "previous_application": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double, "
        "AMT_APPLICATION double, AMT_CREDIT double, AMT_GOODS_PRICE double, RATE_DOWN_PAYMENT double, "
        "RATE_INTEREST_PRIMARY double, RATE_INTEREST_PRIVILEGED double, NAME_CASH_LOAN_PURPOSE string, "
        "NAME_CONTRACT_STATUS string, DAYS_DECISION bigint, NAME_PAYMENT_TYPE string, "
        "CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, CHANNEL_TYPE string, SELLERPLACE_AREA bigint, "
        "CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DRAWING bigint, DAYS_FIRST_DUE bigint, "
        "DAYS_LAST_DUE_1ST_VERSION bigint, DAYS_LAST_DUE bigint, DAYS_TERMINATION bigint, "
        "NFLAG_INSURED_ON_APPROVAL bigint"
    ),
    "pos_cash_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, CNT_INSTALMENT double, "
        "CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
    "installments_payments": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION bigint, NUM_INSTALMENT_NUMBER bigint, "
        "DAYS_INSTALMENT bigint, DAYS_ENTRY_PAYMENT bigint, AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
    "credit_card_balance": (
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE bigint, AMT_BALANCE double, "
        "AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double, AMT_DRAWINGS_CURRENT double, "
        "AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double, AMT_PAYMENT_CURRENT double, "
        "AMT_TOTAL_RECEIVABLE double, CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT bigint, "
        "CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double, CNT_INSTALMENT_MATURE_CUM double, "
        "NAME_CONTRACT_STATUS string, SK_DPD bigint, SK_DPD_DEF bigint"
    ),
}

TABLES = list(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn every NaN of a double column into NULL in one projection."""
    exprs = []
    for field in df.schema.fields:
        c = ident(field.name)
        exprs.append(f"nanvl({c}, CAST(NULL AS DOUBLE)) AS {c}" if isinstance(field.dataType, DoubleType) else c)
    return select_sql(df, exprs)


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table with its declared schema, values untouched (NaN kept)."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def csv_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.csv"


def read_csv_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table delivered as CSV (``<name>.csv``, one file or a folder of parts), values untouched.

    Quotes inside quoted text are doubled, as the standard has it; quoted text may hold line breaks,
    so each file is read by one task and a large table is best delivered in parts. The first line of
    each file is a header and must name the declared columns in order; a row that does not parse under
    the declared types stops the read instead of turning into NULLs. An empty field is NULL, ``NaN`` a NaN.
    In files whose lines end in CR LF, the same pair inside text comes back as LF.
    """
    return (
        spark.read.schema(schema_of(name))
        .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
        .option("multiLine", True).option("escape", '"').option("emptyValue", "")
        .csv(csv_path(root, name))
    )


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """As :func:`read_table`, for tables delivered as CSV; a quoted empty field is NULL too."""
    rows = nan_to_null(read_csv_raw(spark, root, name))
    text = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    return rows.replace("", None, subset=text) if text else rows


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table with its declared schema and NaN turned into NULL.

    The scan stays lazy: later projections prune its columns and filters reach the Parquet reader.
    """
    return nan_to_null(read_raw(spark, root, name))


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or TABLES)}


def input_fingerprint(spark: SparkSession, root: str, names: list[str] | None = None) -> str:
    """A digest of the tables' files (path, size, modification time); their content is not read.

    Saved models and reused intermediates are keyed by it, so replacing or appending a file of any
    input table invalidates them, while re-running over unchanged files finds them again.
    """
    paths = [p for p in (table_path(root, name) for name in names or TABLES) if exists(spark, p)]
    if not paths:
        return sha256(b"no files").hexdigest()[:16]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return sha256(repr((paths, *digest)).encode()).hexdigest()[:16]
