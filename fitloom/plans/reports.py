"""Report tables written during model evaluation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from fitloom.cluster import run_concurrently
from fitloom.operators import evaluation
from fitloom.sources.tables import small_table
from fitloom.sources.workspace import Workspace


def compute_metrics(
    predictions_df: DataFrame,
    classes: Sequence | None,
    by: Sequence[str] = (),
    n_terms: int | None = None,
) -> DataFrame:
    """Compute classification metrics if ``classes`` is given, otherwise regression metrics using ``n_terms``."""
    if classes is None:
        return evaluation.regression_metrics(predictions_df, by, n_terms)
    reports = [
        evaluation.label_metrics(predictions_df, by),
        evaluation.probability_metrics(predictions_df, by, classes),
    ]
    return evaluation.join_reports(reports, by)


def save_report(
    predictions_df: DataFrame,
    classes: Sequence | None,
    workspace: Workspace,
    by: Sequence[str] = (),
    n_terms: int | None = None,
    meanwhile: Sequence[Callable] = (),
) -> DataFrame:
    """Write ``test_metrics`` and a classifier's ``confusion_matrix``, beside other writes; return the metrics."""
    writes = [
        lambda: workspace.save(
            compute_metrics(predictions_df, classes, by, n_terms), "test_metrics"
        ),
        *meanwhile,
    ]
    if classes is not None:
        writes.append(
            lambda: workspace.save(
                evaluation.confusion_matrix(predictions_df, by), "confusion_matrix"
            )
        )
    return run_concurrently(workspace.spark, *writes)[0]


def save_coefficients(
    intercept: float, coefficients: Mapping[str, float], workspace: Workspace
) -> DataFrame:
    rows = [
        ("(intercept)", float(intercept)),
        *((term, float(value)) for term, value in coefficients.items()),
    ]
    return workspace.save(
        small_table(workspace.spark, rows, "term STRING, coefficient DOUBLE"),
        "coefficients",
    )
