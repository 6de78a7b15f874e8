"""Data cleaning jobs for missing values, duplicate rows, numeric strings, flags and dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.functions.cells import PLACEHOLDER_TOKENS, is_present, recode
from fitloom.jobs.datasets import SUBSCRIBER_FLAGS, with_sale_month
from fitloom.operators.conversion import parse_numbers
from fitloom.operators.imputation import (
    ConstantImputer,
    DropIncomplete,
    RandomImputer,
    Imputer,
    missing_as_null,
)
from fitloom.operators.rows import DropDuplicates
from fitloom.plans.preparation import apply_and_save
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY

# Binary encodings for the subscriber flag columns.
YES_NO_CODES = {"Yes": 1, "No": 0, "No internet service": 0, "No phone service": 0}
GENDER_CODES = {"Female": 1, "Male": 0}


def _non_key_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name != ROW_KEY]


def sentinels_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace subscriber placeholder tokens and non-finite numbers with null so later steps treat them as missing."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    return missing_as_null(subscribers, _non_key_columns(subscribers))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing subscriber values with the mean for numeric columns and the mode for string columns."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    workspace = Workspace.fresh(spark, "impute_mean")
    return apply_and_save(
        Imputer(_non_key_columns(subscribers), "mean"),
        subscribers,
        "subscribers_mean",
        workspace,
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric sales columns with the exact median (robust to outliers) and string columns with the mode."""
    columns = ["sale_date", "price", "bedrooms", "lot_area", "age", "postcode"]
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet").select(
        ROW_KEY, *columns
    )
    workspace = Workspace.fresh(spark, "impute_median")
    return apply_and_save(
        Imputer(columns, "median"), sales, "house_sales_median", workspace
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales values with each column's mode, preserving column types."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    workspace = Workspace.fresh(spark, "impute_most_frequent")
    return apply_and_save(
        Imputer(_non_key_columns(sales), "most_frequent"),
        sales,
        "house_sales_most_frequent",
        workspace,
    )


def impute_random(
    spark: SparkSession,
    data_dir: str,
    low: float = 0.0,
    high: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Impute four subscriber columns with seeded random numbers and letters, and count imputed values per row."""
    columns = ["tenure", "monthly_charges", "contract_term", "payment_method"]
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    n_missing = sum(
        (~is_present(subscribers.schema[name], PLACEHOLDER_TOKENS)).cast("int")
        for name in columns
    )
    imputed = RandomImputer(columns, low, high, seed=seed).transform(
        subscribers.select(ROW_KEY, *columns, n_missing.alias("n_filled"))
    )
    return Workspace.fresh(spark, "impute_random").save(
        imputed, "subscribers_random_values"
    )


def impute_fixed(spark: SparkSession, data_dir: str, value: str = "0") -> DataFrame:
    """Impute missing subscriber values with a constant, as a number or a string depending on the column type."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    workspace = Workspace.fresh(spark, "impute_fixed")
    imputer = ConstantImputer(_non_key_columns(subscribers), value)
    return apply_and_save(imputer, subscribers, "subscribers_fixed_value", workspace)


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop subscriber rows that contain a null, a non-finite number or a placeholder token."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    complete_rows = DropIncomplete(subscribers.columns).transform(subscribers)
    return Workspace.fresh(spark, "drop_missing_rows").save(
        complete_rows, "subscribers_remove_rows"
    )


def remove_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales on all non-key columns, keeping the first occurrence."""
    deduplicated = DropDuplicates().transform(
        spark.read.parquet(f"{data_dir}/house_sales.parquet")
    )
    return Workspace.fresh(spark, "remove_duplicates").save(
        deduplicated, "house_sales_removed_duplicates"
    )


def find_non_numeric_cells(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse subscriber total charges as numbers and save the unparseable rows; ``strict`` rejects them instead."""
    parsed = parse_numbers(
        spark.read.parquet(f"{data_dir}/subscribers.parquet"), "total_charges", strict
    )
    Workspace.fresh(spark, "find_non_numeric_cells").save(
        parsed.filter(col("status") == "bad"), "bad_rows"
    )
    return parsed


def encode_flags() -> dict[str, Column]:
    """Return expressions that encode gender and the Yes/No columns as 0/1, with null for unrecognised values."""
    mappings = {"gender": GENDER_CODES} | dict.fromkeys(SUBSCRIBER_FLAGS, YES_NO_CODES)
    return {
        name: recode(col(name), replacements) for name, replacements in mappings.items()
    }


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode subscriber flags as 0/1, with null for missing or invalid values."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    return subscribers.select(
        ROW_KEY, *(flag.alias(name) for name, flag in encode_flags().items())
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and month from either sale date format; placeholders and invalid dates yield null."""
    return with_sale_month(
        spark.read.parquet(f"{data_dir}/house_sales.parquet").select(
            ROW_KEY, "sale_date"
        )
    )
