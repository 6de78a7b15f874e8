"""Train and track a model from a folder of uploaded files whose records have no row key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, bool_or, col, lit

from fitloom.errors import InputError
from fitloom.functions.cells import parse_number
from fitloom.functions.expressions import all_of
from fitloom.models.base import Learner
from fitloom.operators.quantiles import exact
from fitloom.operators.ranking import number_rows
from fitloom.operators.splitting import split_exactly
from fitloom.plans.experiment import Experiment
from fitloom.plans.tracking import sweep
from fitloom.sources.folders import read_folder
from fitloom.sources.uploads import DecodedUploads, cell_named
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY


def _extract_numeric_records(
    uploads: DecodedUploads,
    table_name: str,
    columns: Sequence[str],
    workspace: Workspace,
):
    """Return the table's records where all ``columns`` are numeric, with a row key; save the rest as ``left_out``."""
    table_df = uploads.rows.filter(col("table_name") == table_name)
    loaded_df = table_df.filter(col("status") == "loaded")
    presence_df = loaded_df.agg(
        *(bool_or(array_contains("names", name)) for name in columns)
    )
    missing_columns = [
        name
        for name, is_present in zip(columns, presence_df.first())
        if is_present is False
    ]
    if missing_columns:
        raise InputError(
            f"No file of {table_name} has the columns: {', '.join(missing_columns)}"
        )
    records_df = DecodedUploads(table_df).records
    parsed = {name: parse_number(cell_named(name)) for name in columns}
    is_valid = all_of(column.isNotNull() for column in parsed.values())
    workspace.save(
        records_df.filter(~is_valid).select("upload_id", "row_no", "names", "cells"),
        "left_out",
    )
    valid_df = records_df.filter(is_valid).select(
        *(column.alias(name) for name, column in parsed.items())
    )
    # Order by content so that row keys are deterministic regardless of file names or listing order.
    return number_rows(valid_df, columns, ROW_KEY).rows


def regress_uploads(
    folder: str,
    table_name: str,
    target: str,
    features: Sequence[str],
    learner: Learner,
    workspace: Workspace,
    seed: int = 40,
    test_share: float = 0.25,
) -> DataFrame:
    """Fit, evaluate, save and track a regression model for one table; return its valid records with ``prediction``.

    Exactly ``test_share`` of the records, rounded up, are flagged ``is_test``. Unreadable files are listed in
    ``rejected_files``. If the training set is empty, no run is recorded and predictions are null.
    """
    decoded = DecodedUploads.of(read_folder(workspace.spark, folder))
    uploads = DecodedUploads(workspace.save(decoded.rows, "decoded"))
    workspace.save(uploads.rejected, "rejected_files")
    records_df = _extract_numeric_records(
        uploads, table_name, [*features, target], workspace
    )
    split_df = split_exactly(records_df, 1 - exact(test_share), test_share, seed=seed)
    df = workspace.save(
        split_df.withColumn("is_test", col("split_name") == "test").drop("split_name"),
        "prepared",
    )
    experiment = Experiment.already_split(df, features, target, classify=False)
    if experiment.train.isEmpty():
        return df.withColumn("prediction", lit(None).cast("double")).drop(ROW_KEY)
    (run,) = sweep(experiment, [learner], table_name, workspace)
    return run.model.transform(df).drop(ROW_KEY)
