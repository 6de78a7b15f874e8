"""Data profiling jobs to run before model training."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.cluster import map_concurrently
from fitloom.functions.cells import PLACEHOLDER_TOKENS, text_columns
from fitloom.jobs.datasets import HOUSE_FEATURES
from fitloom.operators import profiling
from fitloom.operators.validation import find_violations
from fitloom.sources.tables import small_table
from fitloom.stages import ROW_KEY

HOUSE_NUMERIC_COLUMNS = ("price", *HOUSE_FEATURES)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all house sales columns in one scan: type, missing and zero counts, range, mean and stddev."""
    return profiling.describe(
        spark.read.parquet(f"{data_dir}/house_sales.parquet").drop(ROW_KEY)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts and quantiles of numeric sales columns, as a cheap guide to encoders and limits."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    return profiling.sketch_columns(
        sales, HOUSE_NUMERIC_COLUMNS, levels=[0.05, 0.25, 0.5, 0.75, 0.95]
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and placeholder values per subscriber column to help choose an imputation strategy."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    return profiling.missing_counts(subscribers.drop(ROW_KEY), PLACEHOLDER_TOKENS)


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row key and row count for each group of duplicate wine samples."""
    duplicates = profiling.repeated_rows(
        spark.read.parquet(f"{data_dir}/wines.parquet"), ROW_KEY
    )
    return duplicates.select(f"first_{ROW_KEY}", "n_copies")


def text_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each subscriber string column to reveal inconsistent spellings."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    return profiling.value_counts(subscribers, text_columns(subscribers))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of tenure and monthly charges per churn class, using ten shared bins."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    return profiling.class_histogram(
        subscribers, ["tenure", "monthly_charges"], "churn", classes=["Yes", "No"]
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric sales columns and flag highly collinear pairs."""
    return profiling.correlated_pairs(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"), HOUSE_NUMERIC_COLUMNS
    )


def check_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which preprocessing steps each modelling table still needs."""
    table_names = "house_sales", "subscribers", "patients", "wines", "flowers"
    sources = {name: (name, []) for name in table_names}
    sources["house_sales_numeric"] = "house_sales", [
        "house_id",
        "sale_date",
        "postcode",
    ]

    def check_table(name: str) -> tuple:
        table, excluded_columns = sources[name]
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        return name, *profiling.check_readiness(df.drop(ROW_KEY, *excluded_columns))

    flags_schema = ", ".join(f"{flag} BOOLEAN" for flag in profiling.Readiness._fields)
    return small_table(
        spark,
        map_concurrently(spark, check_table, sources),
        f"table_name STRING, {flags_schema}",
    )


def validate_training_input(
    spark: SparkSession,
    data_dir: str,
    target: str = "price",
    features: str = "area, age ,postcode,garage, grade",
) -> DataFrame:
    """Validate the target and features against the sales table, reporting all violations instead of failing fast."""
    return find_violations(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"), target, features
    )


def suggest_task_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest classification, regression or neither for each column of the subscribers and patients tables."""

    def infer_task_kinds(name: str) -> list[tuple]:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet").drop(ROW_KEY)
        return [
            (name, column, *kind)
            for column, kind in profiling.task_kinds(df, df.columns).items()
        ]

    rows = [
        row
        for result in map_concurrently(
            spark, infer_task_kinds, ["subscribers", "patients"]
        )
        for row in result
    ]
    return small_table(
        spark,
        rows,
        "table_name STRING, column_name STRING, kind STRING, kind_without_missing STRING",
    )
