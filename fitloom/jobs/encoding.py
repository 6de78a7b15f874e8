"""Jobs that encode categorical columns as numeric features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from fitloom.cluster import repartition_if_small, run_concurrently
from fitloom.functions.cells import text_columns
from fitloom.functions.expressions import quote_all
from fitloom.jobs.datasets import SUBSCRIBER_CATEGORIES
from fitloom.operators.encoding import (
    BaseNEncoder,
    DummyEncoder,
    HashingEncoder,
    LabelEncoder,
    OneHotEncoder,
    extract_digits,
)
from fitloom.operators.imputation import missing_as_null
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.plans.preparation import apply_and_save
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode sale dates, prices, x coordinates and postcodes by dense rank, regardless of cardinality."""
    columns = ["sale_date", "price", "x_km", "postcode"]
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    sales = drop_incomplete_rows(sales, ["price", "x_km"]).select(ROW_KEY, *columns)
    workspace = Workspace.fresh(spark, "encode_label")
    return apply_and_save(
        LabelEncoder(columns), sales, "house_sales_label_encoding", workspace
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode all subscriber string columns, leaving numeric columns unchanged."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    encoder = LabelEncoder(text_columns(subscribers), ordinal=True)
    workspace = Workspace.fresh(spark, "encode_ordinal")
    return apply_and_save(
        encoder, subscribers, "subscribers_ordinal_encoding", workspace
    )


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the high-cardinality sale date and postcode columns as sparse indicators."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    workspace = Workspace.fresh(spark, "encode_one_hot")
    model = OneHotEncoder(["sale_date", "postcode"]).fit(sales)
    encoded, _ = run_concurrently(
        spark,
        lambda: apply_and_save(model, sales, "house_sales_one_hot_encoding", workspace),
        lambda: workspace.save(model.names(), "indicator_names"),
    )
    return encoded.select(ROW_KEY, "width", "positions", "indicator_names")


def encode_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode subscriber categories, dropping the first level to avoid collinearity in linear models."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet").select(
        ROW_KEY, *SUBSCRIBER_CATEGORIES
    )
    cleaned = missing_as_null(subscribers, SUBSCRIBER_CATEGORIES)
    workspace = Workspace.fresh(spark, "encode_dummies")
    encoder = DummyEncoder(SUBSCRIBER_CATEGORIES, drop_first=True)
    encoded = apply_and_save(encoder, cleaned, "subscribers_dummy_encoding", workspace)
    return encoded.select(
        ROW_KEY,
        array(*quote_all(encoded.columns[1:])).cast("array<int>").alias("dummies"),
    )


def encode_base_n(spark: SparkSession, data_dir: str, base: int = 2) -> DataFrame:
    """Save postcodes as base-N digit columns, and return each code with its base-2 and base-5 digits."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    workspace = Workspace.fresh(spark, "encode_base_n")
    model = BaseNEncoder(["postcode"], base).fit(sales)
    encoded = apply_and_save(model, sales, "house_sales_base_n_encoding", workspace)
    digit_columns = [name for name in encoded.columns if name.startswith("postcode_")]
    code = sum(
        col(name).cast("long") * base**exponent
        for exponent, name in enumerate(reversed(digit_columns))
    )
    max_code = model.dictionary.size("postcode")
    binary, base5 = (
        array(*extract_digits(col("code"), max_code, output_base))
        for output_base in (2, 5)
    )
    return encoded.select(ROW_KEY, code.alias("code")).withColumns(
        {"binary_digits": binary, "base5_digits": base5}
    )


def encode_hash(spark: SparkSession, data_dir: str, n_buckets: int = 8) -> DataFrame:
    """Feature-hash all subscriber string columns into shared bucket counts; no vocabulary or fitting is needed."""
    subscribers = repartition_if_small(
        spark.read.parquet(f"{data_dir}/subscribers.parquet")
    )
    hashed = HashingEncoder(text_columns(subscribers), n_buckets).transform(subscribers)
    saved = Workspace.fresh(spark, "encode_hash").save(
        hashed, "subscribers_hash_encoding"
    )
    return saved.select(ROW_KEY, *(f"col_{bucket}" for bucket in range(n_buckets)))
