import numpy as np
import pytest

from fitloom.errors import InputError
from fitloom.operators import outliers
from fitloom.operators.isolation import IsolationForest
from fitloom.plans.preparation import MODES
from tests.brute_force import column


def kept(rule, df) -> list[int]:
    return column(rule.fit(df).transform(df), "row_id")


def test_zscore_ignores_constant_columns(frame):
    df = frame(x=[0.0] * 20 + [100.0], flat=[0.1] * 21)
    assert kept(outliers.ZScoreRule(["x", "flat"]), df) == list(range(20))
    assert MODES["outliers"]["zscore"] is MODES["outliers"]["standard_deviation"]


def test_modified_zscore_drops_non_median_values_when_mad_is_zero(frame):
    df = frame(x=[5, 5, 5, 6])
    assert kept(outliers.ModifiedZScoreRule(["x"]), df) == [0, 1, 2]
    assert kept(outliers.ModifiedZScoreRule(["x"], skip_flat_columns=True), df) == [
        0,
        1,
        2,
        3,
    ]


def test_iqr_bounds_depend_on_column_order(frame):
    df = frame(a=[1, 1, 1, 1, 1, 1, 1, 99, 99], b=[1, 1, 1, 1, 1, 1, 5, 9, 9])
    assert kept(outliers.InterquartileRule(["a", "b"]), df) == list(range(6))
    assert kept(outliers.InterquartileRule(["b", "a"]), df) == list(range(7))


def test_percentile_bounds_are_inclusive(frame):
    assert kept(outliers.PercentileRule(["x"]), frame(x=np.arange(21) / 10)) == list(
        range(1, 20)
    )


def test_pooled_percentiles_are_computed_across_columns(frame):
    df = frame(a=np.arange(10), b=np.arange(10, 20))
    assert kept(outliers.PercentileRule(["a", "b"], 0.1, 0.9, pooled=True), df) == list(
        range(2, 8)
    )


def test_winsorizer_uses_exact_ranks_and_is_idempotent(frame):
    df = frame(x=np.arange(20, dtype="int32"))
    clipped_df = outliers.Winsorizer(["x"]).fit(df).transform(df)
    assert (
        clipped_df.dtypes == df.dtypes
        and column(clipped_df, "x") == np.arange(20).clip(3, 15).tolist()
    )
    assert column(
        outliers.Winsorizer(["x"]).fit(clipped_df).transform(clipped_df), "x"
    ) == column(clipped_df, "x")


def test_pca_residual_rule_keeps_perfectly_reconstructed_rows(frame):
    x = np.random.default_rng(0).integers(100, size=(50, 3))
    df = frame(np.column_stack([x, x.sum(axis=1)]))
    assert len(kept(outliers.ResidualRule(["x0", "x1", "x2", "x3"]), df)) == 50
    with pytest.raises(InputError, match="at least as many columns"):
        outliers.ResidualRule(["x0", "x1"]).fit(df)


def test_isolation_forest_drops_injected_outliers(frame):
    rng = np.random.default_rng(0)
    df = frame(
        np.vstack(
            [
                rng.normal(size=(490, 2)),
                rng.choice([-1, 1], (10, 2)) * rng.uniform(8, 30, (10, 2)),
            ]
        ),
        flat=np.ones(500),
    )
    assert kept(
        IsolationForest(["x0", "x1", "flat"], contamination=0.02, n_trees=40), df
    ) == list(range(490))


@pytest.mark.parametrize(
    "mode",
    [
        "zscore",
        "robustzscore",
        "iqr",
        "percentile",
        "winsorization",
        "isolation_forest",
        "pca_residual",
    ],
)
def test_rejects_missing_values_but_accepts_empty_input(frame, mode):
    with pytest.raises(InputError, match="x2 has missing values"):
        MODES["outliers"][mode](["x0", "x1", "x2"]).fit(
            frame([[1, 2, 3], [4, 5, np.nan]])
        )
    assert (
        kept(
            MODES["outliers"][mode](["x0", "x1", "x2"]),
            frame([[1, 2, 3]]).filter("row_id < 0"),
        )
        == []
    )
