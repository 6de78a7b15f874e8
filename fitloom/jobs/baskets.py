"""Market basket analysis jobs for grocery transactions."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.operators import baskets
from fitloom.sources.workspace import Workspace


def _mine_itemsets(
    spark: SparkSession, data_dir: str, min_support: float, method: str = "apriori"
) -> baskets.Itemsets:
    return baskets.frequent_itemsets(
        spark.read.parquet(f"{data_dir}/baskets.parquet"),
        "products",
        min_support,
        method,
    )


def encode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode variable-length product lists as sparse indicator vectors, and write the product index."""
    transactions = spark.read.parquet(f"{data_dir}/baskets.parquet")
    encoder_model = baskets.BasketEncoder("products", "basket_id").fit(transactions)
    Workspace.fresh(spark, "encode_baskets").save(encoder_model.items(), "products")
    return encoder_model.transform(transactions)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Mine all itemsets that meet ``min_support`` using Apriori."""
    return _mine_itemsets(spark, data_dir, min_support).table


def fp_growth(
    spark: SparkSession, data_dir: str, min_support: float = 0.05
) -> DataFrame:
    """Mine frequent itemsets with FP-Growth, which uses prefix trees to avoid candidate generation."""
    return _mine_itemsets(spark, data_dir, min_support, "fp_growth").table


def basket_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.6,
    min_confidence: float = 0.7,
) -> DataFrame:
    """Mine high-confidence association rules for the most common products, and write the rules and itemsets."""
    itemsets = _mine_itemsets(spark, data_dir, min_support)
    tables = {
        "rules": itemsets.rules(min_confidence),
        "frequent_itemsets": itemsets.table,
    }
    return (
        Workspace.fresh(spark, "basket_association_rules")
        .save_all(tables)[0]
        .drop("leverage", "conviction")
    )


def long_tail_basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Mine low-support rules, with lift, leverage and conviction to separate real associations from popularity."""
    return _mine_itemsets(spark, data_dir, min_support).rules(min_confidence)
