"""Streaming inference with a saved preprocessing pipeline and model."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fitloom.plans.scoring import score_with_saved_model
from fitloom.stages import ROW_KEY
from fitloom.streaming.sources import start


def score_stream(
    df: DataFrame,
    model_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
    key: str = ROW_KEY,
) -> StreamingQuery:
    """Append each row's prediction to the Parquet table at ``output_dir``, exactly once across restarts."""
    writer = (
        score_with_saved_model(df, model_dir, key)
        .writeStream.format("parquet")
        .option("path", output_dir)
    )
    return start(writer, checkpoint_dir, interval)
