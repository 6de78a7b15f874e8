"""Jobs that split, sample, filter and join rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fitloom.functions.cells import numeric_columns
from fitloom.functions.expressions import quote_all
from fitloom.jobs.datasets import complete_cases
from fitloom.operators import joins, rows
from fitloom.operators.outliers import ZScoreRule
from fitloom.operators.sequences import name_codes
from fitloom.operators.splitting import split_exactly
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY


def _save_split(split_df: DataFrame, name: str, workspace: Workspace) -> DataFrame:
    return workspace.save(split_df, name, partition_by=["split_name"]).select(
        ROW_KEY, "split_name"
    )


def split_three_way(
    spark: SparkSession,
    data_dir: str,
    train: float = 0.7,
    test: float = 0.2,
    validation: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Split sales into exact-size train, test and validation sets in seeded random order, one folder per split."""
    split_df = split_exactly(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"),
        train,
        test,
        validation,
        seed,
    )
    return _save_split(
        split_df, "house_sales_split", Workspace.fresh(spark, "split_three_way")
    )


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    train: float = 0.8,
    test: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Hold out an exact fraction of the patients as a test set."""
    split_df = split_exactly(
        spark.read.parquet(f"{data_dir}/patients.parquet"), train, test, seed=seed
    )
    return _save_split(
        split_df, "patients_split", Workspace.fresh(spark, "split_train_test")
    )


def sample_rows(
    spark: SparkSession, data_dir: str, size: int = 500, seed: int = 0
) -> DataFrame:
    """Sample an exact number of sales for inspection, once without and once with replacement."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet").select(
        ROW_KEY, "price", "postcode"
    )
    samplers = {
        "without_replacement": rows.sample_without_replacement,
        "with_replacement": rows.sample_with_replacement,
    }
    n_rows = sales.count()
    samples = (
        sampler(sales, size, seed, n_rows=n_rows).withColumn("mode", lit(mode))
        for mode, sampler in samplers.items()
    )
    return reduce(DataFrame.unionByName, samples).select(
        "mode", col("draw_no").cast("int"), *sales.columns
    )


def slice_rows(
    spark: SparkSession,
    data_dir: str,
    condition: Column | str | None = None,
    positions: Sequence[int | range] = (range(5), range(45, 55), 488),
) -> DataFrame:
    """Filter subscribers by a condition, then select rows by position (single indices or ranges).

    The default condition excludes subscribers whose total charges are blank.
    """
    if condition is None:
        condition = ~col("total_charges").eqNullSafe(" ")
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet").filter(
        condition
    )
    selected_df = subscribers.select(ROW_KEY, "customer_id", "tenure", "total_charges")
    return rows.select_rows_by_position(selected_df, positions).select(
        "row_no", *selected_df.columns
    )


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the sales features and price separately, then join them on the row key."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    features = rows.drop_incomplete_rows(sales, ["area", "age"]).select(
        ROW_KEY, "area", "age"
    )
    target = (
        rows.drop_incomplete_rows(sales, ["price"])
        .filter(col("price") > 0)
        .select(ROW_KEY, "price")
    )
    return joins.align_by_key(features, target, sides=["features", "target"])


def keep_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns for the sales whose price and area pass a z-score outlier filter."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    complete_sales = complete_cases(sales, ["price", "area"])
    inliers = (
        ZScoreRule(["price", "area"]).fit(complete_sales).transform(complete_sales)
    )
    return joins.filter_by_keys(
        spark.read.parquet(f"{data_dir}/house_sales.parquet"), inliers
    )


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric sales columns for modelling, excluding ``house_id`` and placing ``price`` last."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    return sales.select(
        *quote_all(numeric_columns(sales, exclude=["house_id", "price"])), "price"
    )


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the species name for each flower's species code."""
    flowers = spark.read.parquet(f"{data_dir}/flowers.parquet").select(
        ROW_KEY, "species"
    )
    word_lists = spark.read.parquet(f"{data_dir}/word_lists.parquet")
    return name_codes(flowers, "species", word_lists, "species", "species_name")
