"""End-to-end and per-stage cleaning of manually entered member records and other dirty tables."""

from pyspark.sql import DataFrame, SparkSession

from tillsight.frames import (
    conform_to_schema,
    repartition_for_parallelism,
    with_columns,
)
from tillsight.functions.dates import parse_timestamp
from tillsight.functions.strings import strip_whitespace
from tillsight.operators import duplicates, imputation, outliers, repair
from tillsight.operators.columns import (
    NUMERIC,
    TEXT,
    get_columns_by_type,
    select_by_type,
)
from tillsight.operators.order_statistics import RANK_ERROR
from tillsight.operators.ordered_fill import forward_backward_fill
from tillsight.plans import cleaning
from tillsight.queries.files import read_shop_export
from tillsight.sources.inputs import ROW_ORDER
from tillsight.sources.tables import read_table
from tillsight.storage import checkpoint, new_temp_path, write_whole

_ORDER_COLUMN = "row_ord"
_DATE_COLUMNS = ("signup_date", "last_visit_time")
_CATEGORICAL_COLUMNS = (
    "gender",
    "city",
    "delivery_time",
    "promo_code",
    "newsletter",
    "fax",
    "notes",
)

# Cleaning infers types from the data. Returned DataFrames are conformed to these schemas; the
# written tables keep the inferred types.
CLEAN_MEMBERS_SCHEMA = (
    "row_ord bigint, member_ref string, full_name string, gender string, age double, city string, "
    "signup_date timestamp_ntz, last_visit_time timestamp_ntz, delivery_time string, "
    "total_spend double, promo_code string, lifetime_points double, rating double, "
    "complaints double, newsletter boolean, fax string, notes string"
)
CLEAN_EXPORT_SCHEMA = (
    "record_id bigint, order_ref string, order_date timestamp_ntz, client string, sex string, "
    "age double, item_name string, qty double, unit___price double, total_amount double, "
    "gift_wrap boolean, remarks string"
)
CLEAN_BRANCH_SCHEMA = (
    "row_id bigint, order_ref string, order_date timestamp_ntz, ship_date timestamp_ntz, "
    "billing_date timestamp_ntz, updated_time timestamp_ntz, delivery_time string, "
    "lead_time double, customer_ref string, joined_date timestamp_ntz, gender string, age double, "
    "product_name string, category string, sales_amount double"
)


def clean_table(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the cleaned member records and five audit tables, and return the cleaned records."""
    tables = cleaning.clean_table(
        spark,
        _read_members(spark, sf_dir),
        output_dir or new_temp_path(spark, "cleaning"),
        order=_ORDER_COLUMN,
    )
    return conform_to_schema(tables["cleaned_table"], CLEAN_MEMBERS_SCHEMA)


def clean_csv_export(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the web shop's cleaned CSV export and audit tables, and return the cleaned records."""
    tables = cleaning.clean_table(
        spark,
        read_shop_export(spark, sf_dir),
        output_dir or new_temp_path(spark, "cleaning"),
    )
    cleaned_df = tables["cleaned_table"].withColumnRenamed(ROW_ORDER, "record_id")
    return conform_to_schema(cleaned_df, CLEAN_EXPORT_SCHEMA)


def clean_table_local_dates(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, write and return the branch orders, detecting the format of each date column."""
    tables = cleaning.clean_table(
        spark,
        read_table(spark, sf_dir, "branch_orders"),
        output_dir or new_temp_path(spark, "cleaning"),
        order="row_id",
        detect_dates=True,
    )
    return conform_to_schema(tables["cleaned_table"], CLEAN_BRANCH_SCHEMA)


def drop_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate member records on all data columns, keeping the first occurrence."""
    return duplicates.drop_duplicate_rows(_read_members(spark, sf_dir), _ORDER_COLUMN)


def promote_dates(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert member columns that contain mostly dates to timestamps and write the table.

    Returns the converted columns in long format.
    """
    members = _read_members(spark, sf_dir)
    date_rule = repair.build_date_rule(members)
    return _convert_and_write(
        members, date_rule, "time_value", "timestamp_ntz", output_dir
    )


def promote_numbers(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert member columns that contain mostly numbers to doubles and write the table.

    Returns the converted columns in long format.
    """
    members = _read_members(spark, sf_dir)
    number_rule = repair.build_number_rule(members)
    return _convert_and_write(
        members, number_rule, "number_value", "double", output_dir
    )


def tidy_text_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the member text columns except gender, trimmed and with blanks converted to null."""
    members = _read_members(spark, sf_dir)
    text_columns = get_columns_by_type(
        members, TEXT, exclude=repair.gender_columns(members)
    )
    return repair.trim_text(
        members.selectExpr(_ORDER_COLUMN, *text_columns), text_columns
    )


def standardize_gender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the standardized gender of each member record."""
    genders = _read_members(spark, sf_dir).selectExpr(_ORDER_COLUMN, "gender")
    return repair.standardize_gender(genders, ["gender"])


def fill_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse member sign-up and visit times, then forward-fill and backward-fill missing values."""
    raw_dates = repartition_for_parallelism(
        _read_members(spark, sf_dir).selectExpr(_ORDER_COLUMN, *_DATE_COLUMNS),
        _ORDER_COLUMN,
    )
    parsed_dates = with_columns(
        raw_dates,
        {name: parse_timestamp(strip_whitespace(name)) for name in _DATE_COLUMNS},
    )
    return forward_backward_fill(checkpoint(parsed_dates), _DATE_COLUMNS, _ORDER_COLUMN)


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values in each numeric member column with its exact median."""
    numeric_df = select_by_type(_read_members(spark, sf_dir), NUMERIC)
    return imputation.impute_median(
        numeric_df, get_columns_by_type(numeric_df, NUMERIC, exclude=[_ORDER_COLUMN])
    )


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute nulls and blanks in each categorical member column with its mode."""
    categorical_df = _read_members(spark, sf_dir).selectExpr(
        _ORDER_COLUMN, *_CATEGORICAL_COLUMNS
    )
    return imputation.impute_mode(
        repair.blank_to_null(categorical_df), _CATEGORICAL_COLUMNS
    )


def cap_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip each numeric member column to [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR]."""
    numeric_df = select_by_type(_read_members(spark, sf_dir), NUMERIC)
    return outliers.cap_outliers(
        numeric_df, get_columns_by_type(numeric_df, NUMERIC, exclude=[_ORDER_COLUMN])
    )


def approx_outlier_fences(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the invoice lines capped at approximate IQR fences, and return the capping report."""
    invoice_lines = read_table(spark, sf_dir, "invoice_lines")
    fences = outliers.fit_iqr_fences(
        invoice_lines, ["quantity", "unit_price"], rank_error=RANK_ERROR
    )
    output_path = output_dir or new_temp_path(spark, "capping")
    write_whole(outliers.clip(invoice_lines, fences), f"{output_path}/capped_table")
    return outliers.capping_report(invoice_lines, fences)


def imputation_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the missing count, strategy and fill value for each imputed member column."""
    return _fit_cleaning(spark, sf_dir).imputation_notes()


def outlier_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the IQR fences and number of capped values for each cleaned numeric member column."""
    return _fit_cleaning(spark, sf_dir).outlier_notes()


def cleaned_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the data type, missing count and distinct count of each cleaned member column."""
    cleaner = _fit_cleaning(spark, sf_dir)
    return cleaner.quality_after(cleaner.cleaned())


def cleaning_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the member table's row, duplicate, null and column counts before and after cleaning."""
    cleaner = _fit_cleaning(spark, sf_dir)
    return cleaner.summary(cleaner.cleaned())


def _read_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "member_records")


def _fit_cleaning(spark: SparkSession, sf_dir: str) -> cleaning.Cleaning:
    return cleaning.Cleaning.fit(_read_members(spark, sf_dir), _ORDER_COLUMN)


def _convert_and_write(
    members: DataFrame,
    parse_rule: repair.ParseRule,
    value_column: str,
    value_type: str,
    output_dir: str | None,
) -> DataFrame:
    conversions = repair.infer_type_conversions(members, parse_rule)
    converted_df = repair.apply_type_conversions(members, conversions)
    path = f"{output_dir or new_temp_path(members.sparkSession, 'promotion')}/promoted_table"
    write_whole(converted_df, path)
    written_df = members.sparkSession.read.schema(converted_df.schema).parquet(path)
    return repair.unpivot_converted_columns(
        written_df, _ORDER_COLUMN, conversions, value_column, value_type
    )
