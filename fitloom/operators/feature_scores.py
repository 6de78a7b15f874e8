"""Univariate scores for feature selection. Undefined scores are NaN."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    covar_pop,
    greatest,
    inline,
    lit,
    log,
    percentile_approx,
    posexplode,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from fitloom.errors import InputError
from fitloom.functions.cells import present_value
from fitloom.functions.expressions import array_literal, quote
from fitloom.operators.splitting import MAX_CLASSES
from fitloom.operators.validation import (
    all_present,
    aggregate_with_validation,
    require_complete,
    require_numeric,
)
from fitloom.sources.tables import collect_at_most

MAX_INFORMATION_BINS = 120


def variances(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the population variance of each feature's finite values. Constant features get exactly 0."""
    require_numeric(df, features)
    values = (present_value(df.schema[name]).cast("double") for name in features)
    scores = array(
        *(when(F.min(x) == F.max(x), 0.0).otherwise(var_pop(x)) for x in values)
    )
    return np.array(df.agg(scores.alias("scores")).first()[0], float)


def correlations(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Compute each feature's Pearson correlation with the target, over the rows where both are finite."""
    require_numeric(df, [*features, target])
    y, *values = (
        present_value(df.schema[name]).cast("double") for name in [target, *features]
    )
    pairs_df = df.select(
        y.alias("y"), posexplode(array(*values)).alias("slot", "x")
    ).dropna()
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    score = when(
        both_vary, try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    )
    scores = dict(pairs_df.groupBy("slot").agg(score).collect())
    return np.array([scores.get(index) for index in range(len(features))], float)


def _aggregate_by_class(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    *agg_funcs: Callable[[Column], Column],
) -> list[np.ndarray]:
    """Return class counts as a column vector, then a class-by-feature matrix per aggregate. Raise on missing values."""
    require_numeric(df, [*features, target])
    values = [col(quote(name)).cast("double") for name in features]
    class_stats_df = df.groupBy(quote(target)).agg(
        count("*").alias("_rows"),
        bool_and(all_present(df, [*features, target])).alias("_complete"),
        array(*(array(*map(agg_func, values)) for agg_func in agg_funcs)).alias(
            "_lists"
        ),
    )
    class_stats = sorted(
        collect_at_most(class_stats_df, MAX_CLASSES, f"classes in {target}"), key=str
    )
    if not all(row["_complete"] for row in class_stats):
        require_complete(df, [*features, target])
    matrices = np.array([row["_lists"] for row in class_stats], float).reshape(
        -1, len(agg_funcs), len(features)
    )
    return [
        np.array([row["_rows"] for row in class_stats], float)[:, None],
        *matrices.swapaxes(0, 1),
    ]


def chi_squared(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Compute the chi-squared statistic of each feature's per-class sums against those expected from class sizes."""
    counts, sums, minimums = _aggregate_by_class(df, features, target, F.sum, F.min)
    negative_features = [
        name for name, column in zip(features, minimums.T) if (column < 0).any()
    ]
    if negative_features:
        raise InputError(
            f"The chi-squared score needs values that are not negative: {', '.join(negative_features)}"
        )
    totals = np.where(sums.sum(axis=0) > 0, sums.sum(axis=0), np.nan)
    expected = counts / max(counts.sum(), 1) * totals
    return np.where(
        np.isnan(totals), np.nan, ((sums - expected) ** 2 / expected).sum(axis=0)
    )


def anova_f(df: DataFrame, features: Sequence[str], target: str) -> np.ndarray:
    """Compute the one-way ANOVA F statistic: the ratio of between-class to within-class variance."""
    counts, means, class_variances = _aggregate_by_class(
        df,
        features,
        target,
        avg,
        lambda x: when(F.min(x) < F.max(x), var_pop(x)).otherwise(0.0),
    )
    n_rows, n_classes = counts.sum(), len(counts)
    if not 1 < n_classes < n_rows:
        return np.full(len(features), np.nan)
    ms_between = (counts * (means - (counts * means).sum(axis=0) / n_rows) ** 2).sum(
        axis=0
    ) / (n_classes - 1)
    ms_within = (counts * class_variances).sum(axis=0) / (n_rows - n_classes)
    return ms_between / np.where(ms_within > 0, ms_within, np.nan)


def _quantile_bin_edges(quantiles: np.ndarray, n_bins: int) -> list[float]:
    """Compute equal-frequency bin edges from evenly spaced quantiles.

    A value on an edge falls in the lower bin, unless it is the maximum, in which case it gets its own bin.
    """
    inner_edges = quantiles[
        np.linspace(0, len(quantiles) - 1, n_bins + 1)[1:-1].round().astype(int)
    ]
    return [
        -np.inf,
        *np.unique(
            np.minimum(np.nextafter(inner_edges, np.inf), quantiles[-1])
        ).tolist(),
        np.inf,
    ]


def _mutual_information_by_slot(pairs_df: DataFrame, n_rows: int) -> dict[int, float]:
    """Compute H(x) + H(y) - H(x, y) per feature index (``slot``), using bias-corrected entropies (Miller, 1955)."""

    def build_term(sign: int, x: Column, y: Column) -> Column:
        return struct(lit(sign).alias("sign"), x.alias("x"), y.alias("y"))

    x = col("x")
    y = col("y")
    null = lit(None)
    probability = col("share")
    bias = 0.5 / n_rows
    mutual_info_df = (
        pairs_df.groupBy("slot", "x", "y")
        .count()
        .select(
            "slot",
            "count",
            inline(
                array(
                    build_term(-1, x, y), build_term(1, x, null), build_term(1, null, y)
                )
            ),
        )
        .groupBy("slot", "sign", "x", "y")
        .agg((F.sum("count") / n_rows).alias("share"))
        .groupBy("slot")
        .agg(
            greatest(
                F.sum(col("sign") * (bias - probability * log(probability))) - bias,
                lit(0.0),
            )
        )
    )
    return dict(mutual_info_df.collect())


def _binned_mutual_information(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    bin_target: bool,
    n_bins: int | None,
) -> np.ndarray:
    """Estimate mutual information in nats from the joint counts of ``n_bins`` bins per column.

    By default the number of bins scales with the cube root of the row count, capped at ``MAX_INFORMATION_BINS``.
    Unlike a nearest-neighbour estimator, this requires neither a sort nor added noise.
    """
    columns = [*features, target]
    quantile_levels = array_literal(
        np.linspace(0, 1, 4 * (n_bins or MAX_INFORMATION_BINS) + 1)
    )
    stats = aggregate_with_validation(
        df, columns, marks=lambda x: percentile_approx(x, quantile_levels, 2000)
    )
    if not stats.n_rows:
        return np.zeros(len(features))
    # A target with few classes has a much smaller contingency table, so features can use twice as many bins.
    n_bins = n_bins or int(
        np.clip(
            (1.2 if bin_target else 2.4) * stats.n_rows ** (1 / 3),
            2,
            MAX_INFORMATION_BINS,
        )
    )

    names = [f"x{index}" for index in range(len(columns))]
    bin_cols = {name: f"{name}_bin" for name in (names if bin_target else names[:-1])}
    bin_edges = [
        _quantile_bin_edges(quantiles, n_bins)
        for quantiles in stats.marks[: len(bin_cols)]
    ]
    bucketizer = Bucketizer(
        splitsArray=bin_edges,
        inputCols=list(bin_cols),
        outputCols=list(bin_cols.values()),
    )
    binned_df = bucketizer.transform(
        df.select(*(col(quote(name)).cast("double") for name in columns)).toDF(*names)
    )
    *feature_cols, target_col = (bin_cols.get(name, name) for name in names)
    pairs_df = binned_df.select(
        col(target_col).alias("y"), posexplode(array(*feature_cols)).alias("slot", "x")
    )
    scores = _mutual_information_by_slot(pairs_df, stats.n_rows)
    return np.array(
        [
            scores[i] if quantiles[0] < quantiles[-1] else 0.0
            for i, quantiles in enumerate(stats.marks[:-1])
        ]
    )


def information_with_class(
    df: DataFrame, features: Sequence[str], target: str, n_bins: int | None = None
) -> np.ndarray:
    return _binned_mutual_information(
        df, features, target, bin_target=False, n_bins=n_bins
    )


def information_with_value(
    df: DataFrame, features: Sequence[str], target: str, n_bins: int | None = None
) -> np.ndarray:
    return _binned_mutual_information(
        df, features, target, bin_target=True, n_bins=n_bins
    )
