"""Jobs that remove or clip outliers in the house sales data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.clustering.density import DBSCAN
from fitloom.jobs.datasets import HOUSE_COORDINATES, complete_cases
from fitloom.operators.isolation import IsolationForest
from fitloom.plans.preparation import MODES, apply_and_save
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY

OUTLIER_COLUMNS = ("price", "bedrooms", "area", "lot_area", "age")


def _apply_rule(
    spark: SparkSession, data_dir: str, job_name: str, mode: str
) -> DataFrame:
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    sales = complete_cases(sales, OUTLIER_COLUMNS)
    rule = MODES["outliers"][mode](OUTLIER_COLUMNS)
    return apply_and_save(
        rule, sales, f"house_sales_{mode}", Workspace.fresh(spark, job_name)
    )


def outlier_standard_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sales more than three standard deviations from the mean in any column."""
    return _apply_rule(
        spark, data_dir, "outlier_standard_deviation", "standard_deviation"
    )


def outlier_robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sales with an extreme robust z-score, based on the outlier-resistant median absolute deviation."""
    return _apply_rule(spark, data_dir, "outlier_robust_zscore", "robustzscore")


def outlier_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sales outside the interquartile range (IQR) fences, filtering on each column sequentially."""
    return _apply_rule(spark, data_dir, "outlier_iqr", "iqr")


def outlier_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the sales that lie between the 5th and 95th percentile in every column."""
    return _apply_rule(spark, data_dir, "outlier_percentile", "percentile")


def winsorize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the lowest 15% and highest 20% of each column to limit extreme values without dropping those rows."""
    return _apply_rule(spark, data_dir, "winsorize_columns", "winsorization")


def outlier_pca_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sales with a high PCA reconstruction error, using three principal components."""
    return _apply_rule(spark, data_dir, "outlier_pca_residual", "pca_residual")


def outlier_density(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = HOUSE_COORDINATES,
    radius: float = 0.4,
    min_neighbours: int = 5,
) -> DataFrame:
    """Remove sales that DBSCAN labels as noise, clustering on coordinates by default."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    points = complete_cases(sales, columns)
    inliers = DBSCAN(points, columns, radius, min_neighbours).without_noise()
    return Workspace.fresh(spark, "outlier_density").save(inliers, "house_sales_dbscan")


def outlier_isolation_forest(
    spark: SparkSession, data_dir: str, contamination: float = 0.05, seed: int = 0
) -> DataFrame:
    """Score each sale with an isolation forest, flag the outliers and save the inliers."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    sales = complete_cases(sales, OUTLIER_COLUMNS)
    forest, scored = IsolationForest(
        OUTLIER_COLUMNS, contamination, seed=seed
    ).fit_and_score(sales)
    flagged = scored.withColumn("is_outlier", col("score") > forest.limit)
    inliers = flagged.filter(~col("is_outlier")).select(sales.columns)
    Workspace.fresh(spark, "outlier_isolation_forest").save(
        inliers, "house_sales_isolation_forest"
    )
    return flagged.select(ROW_KEY, "score", "is_outlier")
