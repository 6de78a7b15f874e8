"""Jobs that cluster flowers by their measurements and house sales by their coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.clustering import ward
from fitloom.clustering.centres import NearestCentreModel
from fitloom.clustering.density import DBSCAN
from fitloom.clustering.kmeans import KMeans, fit_kmeans_models
from fitloom.clustering.mean_shift import MeanShift
from fitloom.jobs.datasets import FLOWER_MEASUREMENTS, HOUSE_COORDINATES, complete_cases
from fitloom.operators.scaling import LinearScaler
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY


def _load_scaled_flowers(
    spark: SparkSession, data_dir: str, scaler: LinearScaler
) -> DataFrame:
    flowers = spark.read.parquet(f"{data_dir}/flowers.parquet")
    flowers = complete_cases(flowers, scaler.columns)
    return scaler.fit(flowers).transform(flowers)


def _save_clusters(
    model: NearestCentreModel, flowers: DataFrame, workspace: Workspace
) -> DataFrame:
    tables = {
        "flowers_clustered": model.transform(flowers),
        "centres": model.table(workspace.spark),
    }
    return model.with_centre(
        workspace.save_all(tables)[0].select(ROW_KEY, "cluster_id")
    )


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Cluster flowers with k-means, min-max scaling the measurements so they carry equal weight."""
    flowers = _load_scaled_flowers(
        spark, data_dir, LinearScaler(FLOWER_MEASUREMENTS, "min_max")
    )
    model = KMeans(FLOWER_MEASUREMENTS, k).fit(flowers)
    return _save_clusters(model, flowers, Workspace.fresh(spark, "kmeans_segments"))


def kmeans_elbow(spark: SparkSession, data_dir: str, max_k: int = 9) -> DataFrame:
    """Compute the k-means SSE on the flowers for each k up to ``max_k``, for choosing k by the elbow method."""
    flowers = _load_scaled_flowers(
        spark, data_dir, LinearScaler(FLOWER_MEASUREMENTS, "min_max")
    )
    models = fit_kmeans_models(flowers, FLOWER_MEASUREMENTS, range(1, max_k + 1))
    rows = [
        (k, model.n_rows, model.sse, model.centres.tolist())
        for k, model in models.items()
    ]
    return small_table(
        spark, rows, "k INT, n_rows BIGINT, sse DOUBLE, centres ARRAY<ARRAY<DOUBLE>>"
    )


def mean_shift_clusters(
    spark: SparkSession, data_dir: str, bandwidth: float | None = None
) -> DataFrame:
    """Cluster flowers by sepal size with mean shift, which needs no preset number of clusters."""
    sepal_columns = ["sepal_length", "sepal_width"]
    flowers = _load_scaled_flowers(spark, data_dir, LinearScaler(sepal_columns))
    model = MeanShift(sepal_columns, bandwidth).fit(flowers)
    clustered = _save_clusters(
        model, flowers, Workspace.fresh(spark, "mean_shift_clusters")
    )
    return clustered.withColumn("bandwidth", lit(model.bandwidth))


def dbscan_clusters(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = HOUSE_COORDINATES,
    radius: float = 0.5,
    min_neighbours: int = 5,
) -> DataFrame:
    """Find arbitrarily shaped spatial clusters of house sales with DBSCAN, labelling isolated points as noise."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    points = complete_cases(sales, columns)
    clustered = DBSCAN(points, columns, radius, min_neighbours).clusters()
    saved = Workspace.fresh(spark, "dbscan_clusters").save(
        clustered, "house_sales_clustered"
    )
    return saved.select(ROW_KEY, "cluster_id", "is_core")


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 10.0,
    n_clusters: int | None = None,
    tile_clusters: int = 1024,
) -> DataFrame:
    """Cluster flowers by Ward linkage, stopping at ``n_clusters`` if given or else at the distance ``threshold``."""
    flowers = spark.read.parquet(f"{data_dir}/flowers.parquet")
    flowers = complete_cases(flowers, FLOWER_MEASUREMENTS)
    stop_criterion = (
        {"n_clusters": n_clusters} if n_clusters else {"threshold": threshold}
    )
    clustered = ward.ward_clusters(
        flowers, FLOWER_MEASUREMENTS, **stop_criterion, tile_clusters=tile_clusters
    )
    return (
        Workspace.fresh(spark, "ward_clusters")
        .save(clustered, "flowers_clustered")
        .select(ROW_KEY, "cluster_id")
    )
