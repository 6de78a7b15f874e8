"""Feature scaling jobs for house sales. The price target is left unscaled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.cluster import map_concurrently
from fitloom.jobs.datasets import complete_cases
from fitloom.operators.scaling import (
    PowerScaler,
    QuantileScaler,
    RobustScaler,
    fit_linear_scalings,
)
from fitloom.plans.preparation import apply_and_save
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY

SIZE_FEATURES = ("area", "lot_area", "age")


def _load_complete_sales(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    return complete_cases(sales, [*features, "price"])


def scale_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply standard, min-max and max-abs scaling, using statistics computed in a single scan."""
    features = [*SIZE_FEATURES, "dwellings"]
    workspace = Workspace.fresh(spark, "scale_linear")
    sales = _load_complete_sales(spark, data_dir, features)
    scalers = fit_linear_scalings(sales, features)

    def apply_scaler(mode: str) -> DataFrame:
        scaled_df = apply_and_save(
            scalers[mode], sales, f"house_sales_{mode}", workspace
        )
        return scaled_df.select(ROW_KEY, lit(mode).alias("mode"), *features, "price")

    return reduce(DataFrame.unionByName, map_concurrently(spark, apply_scaler, scalers))


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale by median and interquartile range to limit the influence of outliers such as very large lots."""
    features = [*SIZE_FEATURES, "waterfront"]
    workspace = Workspace.fresh(spark, "scale_robust")
    return apply_and_save(
        RobustScaler(features),
        _load_complete_sales(spark, data_dir, features),
        "house_sales_robust",
        workspace,
    )


def scale_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce skewness with a Yeo-Johnson transform and standardise, reporting the fitted exponents as ``lambdas``."""
    sales = _load_complete_sales(spark, data_dir, SIZE_FEATURES)
    scaler = PowerScaler(SIZE_FEATURES).fit(sales)
    scaled_df = apply_and_save(
        scaler, sales, "house_sales_power", Workspace.fresh(spark, "scale_power")
    )
    return scaled_df.withColumn("lambdas", lit(scaler.exponents))


def scale_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature to a uniform distribution on [0, 1] using 1,000 exact quantiles."""
    sales = _load_complete_sales(spark, data_dir, SIZE_FEATURES)
    workspace = Workspace.fresh(spark, "scale_quantile")
    return apply_and_save(
        QuantileScaler(SIZE_FEATURES), sales, "house_sales_quantile", workspace
    )
