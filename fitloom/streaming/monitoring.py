"""Streaming aggregation of accuracy and log loss for each classifier run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from fitloom.functions.scores import array_argmax
from fitloom.operators.evaluation import has_valid_probabilities, surprise
from fitloom.sources.keyed_table import KeyedTable
from fitloom.sources.workspace import Workspace
from fitloom.streaming.sources import start, use_rocksdb_state_store

SCORE_SCHEMA = (
    "score_id BIGINT, run_id BIGINT, actual_class INT, probabilities ARRAY<DOUBLE>"
)
METRICS_TABLE = "run_metrics"
_METRICS_SCHEMA = (
    "run_id BIGINT, n_rows BIGINT, n_correct BIGINT, accuracy DOUBLE, log_loss DOUBLE"
)


def metrics_table(workspace: Workspace) -> KeyedTable:
    """Return the metrics table, which has one row per run."""
    return KeyedTable(workspace, METRICS_TABLE, _METRICS_SCHEMA, "run_id")


def start_run_monitoring(
    scores: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts a ``metrics_table`` row for each run updated in a micro-batch.

    Duplicates can arrive arbitrarily late, so deduplication on ``score_id`` uses on-disk state with no watermark.
    """
    actual = col("actual_class")
    probabilities = col("probabilities")
    valid_scores = scores.filter(has_valid_probabilities(actual, probabilities)).select(
        "score_id",
        "run_id",
        "actual_class",
        (array_argmax(probabilities) == actual).alias("is_correct"),
        surprise(probabilities[actual]).alias("loss"),
    )
    metrics = (
        valid_scores.dropDuplicates(["score_id"])
        .groupBy("run_id")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_correct").alias("n_correct"),
            (count_if("is_correct") / count("*")).alias("accuracy"),
            when(F.min(actual) < F.max(actual), avg("loss")).alias("log_loss"),
        )
    )
    writer = metrics.writeStream.outputMode("update").foreachBatch(
        metrics_table(workspace).upsert
    )
    with use_rocksdb_state_store(scores.sparkSession):
        return start(writer, workspace.path("checkpoint"), interval)
