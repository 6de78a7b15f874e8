"""Batch scoring jobs that use fixed coefficients or a saved model."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.cells import present_value
from fitloom.functions.scores import sigmoid, threshold_label
from fitloom.models.linear import LinearRegression
from fitloom.plans.scoring import fit_and_save, score_with_saved_model
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY

VALUATION_FEATURES = ("area", "bedrooms", "bathrooms", "grade", "waterfront", "age")


def sigmoid_score(
    spark: SparkSession, data_dir: str, slope: float = 0.042, intercept: float = -1.53
) -> DataFrame:
    """Predict a probability and label from each patient's age using the given logistic coefficients."""
    patients = spark.read.parquet(f"{data_dir}/patients.parquet")
    probability = sigmoid(
        float(slope) * present_value(patients.schema["age"]) + float(intercept)
    )
    return patients.select(
        ROW_KEY,
        probability.alias("probability"),
        threshold_label(probability).alias("prediction"),
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a price model with its imputation values, then score all sales using only the saved model."""
    sales = spark.read.parquet(f"{data_dir}/house_sales.parquet")
    workspace = Workspace.fresh(spark, "score_saved_model")
    model_dir = fit_and_save(
        sales, LinearRegression(), VALUATION_FEATURES, "price", False, workspace
    )
    return workspace.save(score_with_saved_model(sales, model_dir), "predictions")
