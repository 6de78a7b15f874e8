"""Jobs that build model-ready tables from raw subscriber records and train a neural network to predict churn."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.cluster import checkpoint, run_concurrently
from fitloom.functions.arrays import assemble_vector
from fitloom.functions.cells import PLACEHOLDER_TOKENS, parse_number
from fitloom.jobs.cleaning import encode_flags
from fitloom.jobs.datasets import SUBSCRIBER_CATEGORIES, with_positive_class_probability
from fitloom.models.networks.network import DenseNetwork
from fitloom.models.networks.training import NeuralNetwork
from fitloom.operators.conversion import parse_numbers
from fitloom.operators.encoding import DummyEncoder
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.operators.scaling import LinearScaler
from fitloom.operators.splitting import Holdout
from fitloom.plans.experiment import Experiment
from fitloom.plans.preparation import PreparationStep, prepare_table
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY, Chain

STAGED_COLUMNS = (
    "gender",
    *SUBSCRIBER_CATEGORIES,
    "tenure",
    "monthly_charges",
    "churn",
)
STAGED_STEPS = (
    PreparationStep("impute", "mean"),
    PreparationStep("deduplicate", "removed_duplicates", keep=STAGED_COLUMNS),
    PreparationStep("encode", "ordinal_encoding"),
    PreparationStep("outliers", "zscore"),
    PreparationStep("scale", "standard", keep=STAGED_COLUMNS),
)


def prepare_table_staged(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Impute, deduplicate, encode, remove outliers and scale subscriber data. Pass a previous workspace to resume."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet")
    workspace = workspace or Workspace.fresh(spark, "prepare_table_staged")
    return prepare_table(
        subscribers, "subscribers_table", "churn", STAGED_STEPS, workspace
    ).table


def churn_features(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build a feature vector of 0/1 flags, dummy variables and min-max scaled values for each valid subscriber."""
    subscribers = spark.read.parquet(f"{data_dir}/subscribers.parquet").drop(
        "customer_id"
    )
    workspace = workspace or Workspace.fresh(spark, "churn_features")
    parsed = subscribers.withColumns(
        encode_flags() | {"total_charges": parse_number(col("total_charges"))}
    )
    valid_rows = checkpoint(drop_incomplete_rows(parsed, marks=PLACEHOLDER_TOKENS))
    stages = run_concurrently(
        spark,
        lambda: LinearScaler(
            ["tenure", "monthly_charges", "total_charges"], "min_max"
        ).fit(valid_rows),
        lambda: DummyEncoder(SUBSCRIBER_CATEGORIES).fit(valid_rows),
    )
    prepared = Chain(stages).transform(valid_rows)
    feature_names = [
        name for name in prepared.columns if name not in (ROW_KEY, "churn")
    ]
    tables = {
        "churn_features": prepared.select(
            ROW_KEY, assemble_vector(prepared, feature_names).alias("features"), "churn"
        ),
        "feature_names": small_table(
            spark, enumerate(feature_names), "position INT, feature STRING"
        ),
        "unreadable_total_charges": parse_numbers(subscribers, "total_charges").filter(
            col("status") != "ok"
        ),
    }
    return workspace.save_all(tables)[0]


def churn_network(spark: SparkSession, data_dir: str, n_passes: int = 10) -> DataFrame:
    """Predict churn from raw subscriber records with a small dense neural network."""
    workspace = Workspace.fresh(spark, "churn_network")
    experiment = Experiment.of(
        churn_features(spark, data_dir, workspace),
        ["features"],
        "churn",
        True,
        Holdout(seed=5),
    )
    network = NeuralNetwork(
        DenseNetwork((26, 15)), learning_rate=0.005, n_passes=n_passes
    )
    return with_positive_class_probability(
        experiment.run(network, workspace, per_class=True).outcomes
    )
