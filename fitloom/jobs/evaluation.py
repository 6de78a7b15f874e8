"""Jobs that evaluate every model run in the holdout scores table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, forall, size

from fitloom.functions.cells import is_finite
from fitloom.functions.scores import array_argmax
from fitloom.operators import evaluation
from fitloom.operators.rows import drop_incomplete_rows

RUN_KEYS = ("run_id",)


def _load_classified_cases(
    spark: SparkSession, data_dir: str, output_column: Column
) -> DataFrame:
    """Load and deduplicate valid classification rows. Selecting columns first keeps the deduplication shuffle small."""
    return (
        spark.read.parquet(f"{data_dir}/holdout_scores.parquet")
        .filter(
            evaluation.has_valid_probabilities(
                col("actual_class"), col("probabilities")
            )
        )
        .select(
            "score_id", "run_id", col("actual_class").alias("actual"), output_column
        )
        .distinct()
    )


def _load_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_classified_cases(
        spark, data_dir, array_argmax("probabilities").alias("prediction")
    )


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most probable class for each scored row, including unlabelled rows. Ties go to the first class."""
    prediction = array_argmax("probabilities")
    return (
        spark.read.parquet(f"{data_dir}/holdout_scores.parquet")
        .filter((size("probabilities") > 0) & forall("probabilities", is_finite))
        .select(
            "score_id",
            "run_id",
            col("actual_class").alias("actual"),
            prediction.alias("prediction"),
        )
        .distinct()
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full confusion matrix for each classifier run."""
    matrix = evaluation.confusion_matrix(
        _load_predicted_labels(spark, data_dir), RUN_KEYS
    )
    return matrix.withColumnsRenamed(
        {"actual": "actual_class", "prediction": "predicted_class"}
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per classifier run, including micro, macro and weighted averages."""
    return evaluation.label_metrics(_load_predicted_labels(spark, data_dir), RUN_KEYS)


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest metrics per class and run, since averages can mask poor performance on rare classes."""
    return evaluation.class_report(_load_predicted_labels(spark, data_dir), RUN_KEYS)


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-independent metrics per run: exact log loss, ROC AUC and average precision."""
    return evaluation.probability_metrics(
        _load_classified_cases(spark, data_dir, col("probabilities")), RUN_KEYS
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute absolute, relative and logarithmic error metrics and goodness of fit per regression run."""
    scores = drop_incomplete_rows(
        spark.read.parquet(f"{data_dir}/holdout_scores.parquet"),
        ["actual_value", "estimate"],
    )
    predictions = scores.select(
        "score_id",
        "run_id",
        col("actual_value").alias("actual"),
        col("estimate").alias("prediction"),
    ).distinct()
    return evaluation.regression_metrics(predictions, RUN_KEYS)
