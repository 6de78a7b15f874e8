"""Tables and models that each built-in job is expected to write to its workspace."""

from pathlib import Path

import pyarrow.parquet as pq

EVALUATION_OUTPUTS = "test_predictions test_metrics model"
CLASSIFICATION_OUTPUTS = f"{EVALUATION_OUTPUTS} confusion_matrix"
PREPARED_TABLE_NAME = (
    "subscribers_table_mean_removed_duplicates_ordinal_encoding_zscore_standard"
)


def fitted_outputs(*names: str) -> str:
    return " ".join(f"{name} fitted/{name}" for name in names)
