"""Exact evaluation metrics for a DataFrame of predictions, computed overall or grouped by the ``by`` columns.

Inputs have ``actual`` and ``prediction`` columns, plus ``probabilities`` for classifiers. Every metric starts
from counts or sums that are partially aggregated map-side, so skewed groups are not a problem.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    max_by,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from fitloom.functions.cells import is_finite
from fitloom.functions.expressions import quote, quote_all
from fitloom.operators.quantiles import grouped_median, quantiles
from fitloom.operators.ranking import with_running_totals

MIN_PROBABILITY = 2.0**-52


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _group_window(by: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by group, for DataFrames already aggregated to one row per class."""
    return Window.partitionBy(quote_all(by) or [col("label").isNull()])


def _binary_or_macro_average(metric: str) -> Column:
    """Return the metric for class 1 if the classes are exactly 0 and 1, otherwise its macro average."""
    is_binary = (count("*") == 2) & (
        count_if(col("label").try_cast("double").isin(0, 1)) == 2
    )
    return when(is_binary, max_by(metric, "label")).otherwise(avg(metric))


def join_reports(reports: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine reports that have one row per group."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )
    metrics = (
        F.max(quote(name)).alias(name) for name in union_df.columns if name not in by
    )
    return union_df.groupBy(quote_all(by)).agg(*metrics)


def has_valid_probabilities(actual: Column, probabilities: Column) -> Column:
    """Check that all probabilities are finite and the actual class is a valid index into the array."""
    return (
        (actual >= 0)
        & (actual < size(probabilities))
        & forall(probabilities, is_finite)
    )


def surprise(probability: Column) -> Column:
    """Compute per-row log loss from the clipped probability predicted for the actual class."""
    return -log(
        least(greatest(probability, lit(MIN_PROBABILITY)), lit(1 - MIN_PROBABILITY))
    )


def confusion_matrix(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_rows`` per group and (actual, predicted) class pair, with 0 for pairs that never occur."""

    def build_zero_counts(actual: Column) -> Column:
        zero = lit(0).cast("long").alias("n")
        return transform(
            "classes",
            lambda pred: struct(actual.alias("actual"), pred.alias("prediction"), zero),
        )

    return (
        predictions.groupBy(*quote_all(by), "actual", "prediction")
        .agg(count("*").alias("n"))
        .groupBy(quote_all(by))
        .agg(
            array_union(collect_set("actual"), collect_set("prediction")).alias(
                "classes"
            ),
            collect_list(struct("actual", "prediction", "n")).alias("cells"),
        )
        .select(
            *quote_all(by),
            inline(concat("cells", flatten(transform("classes", build_zero_counts)))),
        )
        .groupBy(*quote_all(by), "actual", "prediction")
        .agg(F.sum("n").alias("n_rows"))
    )


def binary_report(predictions: DataFrame) -> DataFrame:
    """Return one row for a 0/1 target with confusion counts, accuracy, and precision, recall and F1 for class 1."""
    label_pairs = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    counts = (
        count_if((col("actual") == actual) & (col("prediction") == pred)).alias(name)
        for name, (actual, pred) in label_pairs.items()
    )
    tn, fp, fn, tp = map(col, label_pairs)
    return predictions.agg(count("*").alias("n_test"), *counts).select(
        "*",
        _safe_divide(tp + tn, col("n_test")).alias("accuracy"),
        _safe_divide(tp, tp + fp).alias("precision_score"),
        _safe_divide(tp, tp + fn).alias("recall_score"),
        _safe_divide(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def _class_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 per group for every actual or predicted class."""

    def to_struct(label_col: str, is_actual: int, is_hit: Column) -> Column:
        return struct(
            col(label_col).alias("label"),
            lit(is_actual).alias("is_actual"),
            is_hit.alias("is_hit"),
        )

    is_correct = (col("actual") == col("prediction")).cast("int")
    tp = col("hits")
    support = col("support")
    n_predicted = col("predicted")
    return (
        predictions.select(
            *quote_all(by),
            inline(
                array(
                    to_struct("actual", 1, is_correct),
                    to_struct("prediction", 0, lit(0)),
                )
            ),
        )
        .groupBy(*quote_all(by), "label")
        .agg(
            F.sum("is_actual").alias("support"),
            F.sum(1 - col("is_actual")).alias("predicted"),
            F.sum("is_hit").alias("hits"),
        )
        .select(
            "*",
            _safe_divide(tp, n_predicted).alias("precision_score"),
            _safe_divide(tp, support).alias("recall_score"),
            _safe_divide(2 * tp, support + n_predicted).alias("f1_score"),
        )
    )


def label_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, along with precision, recall and F1 averaged over the classes present in ``actual``."""
    support = col("support")
    n_rows, n_correct = F.sum(support), F.sum("hits")
    class_scores_df = _class_scores(predictions, by).filter(support > 0)
    return class_scores_df.groupBy(quote_all(by)).agg(
        n_rows.alias("n_rows"),
        _safe_divide(n_correct, n_rows).alias("accuracy"),
        *(
            _binary_or_macro_average(metric).alias(metric)
            for metric in ("precision_score", "recall_score", "f1_score")
        ),
        _safe_divide(2 * n_correct, F.sum(support + col("predicted"))).alias(
            "f1_micro"
        ),
        avg("f1_score").alias("f1_macro"),
        _safe_divide(F.sum(col("f1_score") * support), n_rows).alias("f1_weighted"),
        _safe_divide(n_correct, n_rows).alias("recall_micro"),
        avg("recall_score").alias("recall_macro"),
        _safe_divide(F.sum(col("recall_score") * support), n_rows).alias(
            "recall_weighted"
        ),
    )


def class_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one-vs-rest metrics for each class, plus ``macro avg`` and ``weighted avg`` rows."""
    metrics = [
        "precision_score",
        "recall_score",
        "f1_score",
        "specificity",
        "balanced_accuracy",
    ]
    support = col("support")
    unit_weight = lit(1).cast("long")
    negatives = F.sum(support).over(_group_window(by)) - support
    report_rows = array(
        struct(
            col("label").cast("string").alias("class_label"),
            unit_weight.alias("weight"),
        ),
        struct(lit("macro avg").alias("class_label"), unit_weight.alias("weight")),
        struct(lit("weighted avg").alias("class_label"), support.alias("weight")),
    )
    means = (
        _safe_divide(F.sum(col(name) * col("weight")), F.sum("weight")).alias(name)
        for name in metrics
    )
    return (
        _class_scores(predictions, by)
        .withColumn(
            "specificity",
            _safe_divide(negatives - (col("predicted") - col("hits")), negatives),
        )
        .withColumn("balanced_accuracy", (col("recall_score") + col("specificity")) / 2)
        .select("*", inline(report_rows))
        .groupBy(*quote_all(by), "class_label")
        .agg(*means, F.sum(support).alias("support"))
    )


def _count_by_score(
    predictions: DataFrame, by: Sequence[str], classes: Sequence | None
) -> DataFrame:
    """Count one-vs-rest positives (``hits``) and negatives (``misses``) per group, class and distinct score."""
    group_cols, label = quote_all(by), col("label")
    scored_class = col("place") if classes is None else lit(list(classes))[col("place")]
    scores_df = predictions.select(
        *group_cols, "actual", posexplode("probabilities").alias("place", "score")
    ).select(
        *group_cols,
        "score",
        scored_class.alias("label"),
        (col("actual") == scored_class).cast("long").alias("hits"),
        lit(1).cast("long").alias("n"),
    )
    if classes is None:
        # If a probability array is shorter than the longest in its group, the missing classes get a score of 0.
        unscored_df = (
            predictions.groupBy(*group_cols, size("probabilities").alias("label"))
            .agg(count("*").alias("n"))
            .withColumn("longest", F.max(label).over(_group_window(by)))
            .filter(label < col("longest"))
            .select(
                *group_cols,
                "n",
                explode(sequence(label, col("longest") - 1)).alias("label"),
            )
            .withColumn("hits", lit(0))
        )
    else:
        # A class not seen during training gets a score of 0 in every row of its group.
        unscored_df = (
            predictions.groupBy(*group_cols, col("actual").alias("label"))
            .agg(count("*").alias("hits"))
            .withColumn("n", F.sum("hits").over(_group_window(by)))
            .filter(~array_contains(lit(list(classes)), label))
        )
    return (
        scores_df.unionByName(unscored_df.withColumn("score", lit(0.0)))
        .groupBy(*group_cols, "label", "score")
        .agg(F.sum("hits").alias("hits"), F.sum(col("n") - col("hits")).alias("misses"))
    )


def probability_metrics(
    predictions: DataFrame, by: Sequence[str] = (), classes: Sequence | None = None
) -> DataFrame:
    """Compute exact log loss, ROC AUC and average precision. All are null for a group with only one actual class.

    ``classes`` gives the class label for each index of ``probabilities``; by default the index is the label.
    MLlib's evaluator is not used because it bins scores, interpolates precision and handles one group at a time.
    """
    counts_df = _count_by_score(predictions, by, classes).withColumn(
        "descending", -col("score")
    )
    positives = col("hits")
    cum_positives = col("hits_so_far")
    cum_negatives = col("misses_so_far")
    recall_step = positives / col("hits_total")
    negatives_below = col("misses_total") - cum_negatives + col("misses") / 2.0
    is_defined = count("*") > 1
    return (
        with_running_totals(counts_df, [*by, "label"], "descending", ["hits", "misses"])
        .filter(positives > 0)
        .groupBy(*quote_all(by), "label")
        .agg(
            F.sum(positives).alias("support"),
            F.sum(positives * surprise(col("score"))).alias("surprise"),
            F.sum(recall_step * try_divide(negatives_below, "misses_total")).alias(
                "auc"
            ),
            F.sum(recall_step * cum_positives / (cum_positives + cum_negatives)).alias(
                "precision"
            ),
        )
        .groupBy(quote_all(by))
        .agg(
            F.sum("support").alias("n_rows"),
            when(is_defined, F.sum("surprise") / F.sum("support")).alias("log_loss"),
            when(is_defined, _binary_or_macro_average("auc")).alias("roc_auc"),
            when(is_defined, _binary_or_macro_average("precision")).alias(
                "average_precision"
            ),
        )
    )


def _with_median_error(
    metrics_df: DataFrame, errors_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``median_absolute_error``. Per-group medians require a sort; the global median is computed without one."""
    if by:
        return join_reports(
            [
                metrics_df,
                grouped_median(errors_df, by, F.abs("error"), "median_absolute_error"),
            ],
            by,
        )
    ((median,),) = quantiles(errors_df, [F.abs("error")], [0.5])
    return metrics_df.withColumn("median_absolute_error", lit(median).cast("double"))


def regression_metrics(
    predictions: DataFrame, by: Sequence[str] = (), n_terms: int | None = None
) -> DataFrame:
    """Compute absolute, squared, relative and logarithmic errors and goodness of fit. Undefined metrics are null.

    Pass ``n_terms``, the number of fitted coefficients excluding the intercept, to also compute ``adj_r2``.
    """
    actual = col("actual")
    estimate = col("estimate")
    error = col("error")
    errors_df = predictions.select(
        *quote_all(by),
        actual.cast("double").alias("actual"),
        col("prediction").cast("double").alias("estimate"),
    ).withColumn("error", actual - estimate)
    is_log_defined = F.min(least(actual, estimate)) > -1
    metrics_df = errors_df.groupBy(quote_all(by)).agg(
        count("*").alias("n_rows"),
        avg(error * error).alias("mse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("mean_error"),
        var_pop(error).alias("error_variance"),
        when(F.min(actual) < F.max(actual), var_pop(actual)).alias("variance"),
        when(~bool_or(actual == 0), 100 * avg(F.abs(try_divide(error, actual)))).alias(
            "mape"
        ),
        when(is_log_defined, avg(F.pow(log1p(actual) - log1p(estimate), 2))).alias(
            "msle"
        ),
    )
    unexplained_fraction = try_divide("mse", "variance")
    adj_r2_cols = []
    if n_terms is not None:
        total_dof = col("n_rows") - 1
        adj_r2_cols = [
            (
                1 - try_divide(unexplained_fraction * total_dof, total_dof - n_terms)
            ).alias("adj_r2")
        ]
    return _with_median_error(metrics_df, errors_df, by).select(
        *quote_all(by),
        "n_rows",
        "mse",
        sqrt("mse").alias("rmse"),
        "mae",
        "mean_error",
        "median_absolute_error",
        (1 - unexplained_fraction).alias("r2"),
        (1 - try_divide("error_variance", "variance")).alias("explained_variance"),
        *adj_r2_cols,
        "mape",
        "msle",
        sqrt("msle").alias("rmsle"),
        log(sqrt("mse")).alias("log_rmse"),
    )
