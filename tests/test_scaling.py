import numpy as np
import pytest
from numpy.testing import assert_allclose

from fitloom.errors import InputError
from fitloom.operators.scaling import PowerScaler, QuantileScaler
from fitloom.plans.preparation import MODES
from fitloom.stages import Fitted
from tests import brute_force as brute
from tests.brute_force import column


@pytest.mark.parametrize("mode", MODES["scale"])
def test_saved_scalers_preserve_order_and_handle_constant_columns(
    frame, workspace, mode
):
    df = frame(
        **{"a.b": [-3.0, 0.0, 1.0, 2.0, 50.0], "flat": [0.1] * 5, "target": [9] * 5}
    )
    scaled = (
        Fitted.load(workspace.save_model(MODES["scale"][mode](["a.b", "flat"]).fit(df)))
        .transform(df)
        .toPandas()
    )
    scaled = scaled.sort_values("row_id")
    assert (np.diff(scaled["a.b"]) > 0).all() and (scaled.target == 9).all()
    assert (scaled.flat == (mode == "max_abs")).all()


@pytest.mark.parametrize("mode", ["standard", "robust", "power", "quantile"])
def test_rejects_invalid_columns_but_accepts_empty_input(frame, mode):
    df = frame(x=[1.0, np.inf], s=["a", "b"])
    for name, message in (
        ("x", "x has missing values"),
        ("s", "s is text"),
        ("z", "z is absent"),
    ):
        with pytest.raises(InputError, match=message):
            MODES["scale"][mode]([name]).fit(df)
    empty_df = df.where("row_id < 0")
    assert MODES["scale"][mode](["x"]).fit(empty_df).transform(empty_df).collect() == []


def test_power_scaler_fits_exponents_for_any_sign_and_skew(frame):
    rng = np.random.default_rng(0)
    skewed = rng.lognormal(size=300)
    x = np.column_stack([skewed * 100, -skewed, skewed - 1, 1 - rng.beta(1, 25, 300)])
    scaler = PowerScaler(["x0", "x1", "x2", "x3"]).fit(frame(x))
    assert scaler.exponents[3] > 10
    x_test = np.vstack([x, -x])
    scaled = np.array(sorted(scaler.transform(frame(x_test)).collect()))[:, 1:]
    for train_col, test_col, power, actual in zip(
        x.T, x_test.T, scaler.exponents, scaled.T
    ):
        assert brute.yeo_johnson_log_likelihood(train_col, power) > max(
            brute.yeo_johnson_log_likelihood(train_col, power + step)
            for step in (-1e-3, 1e-3)
        )
        assert_allclose(
            actual,
            brute.standardise(
                brute.yeo_johnson(test_col, power), brute.yeo_johnson(train_col, power)
            ),
            atol=1e-8,
        )


def test_quantile_scaler_maps_tied_quantiles_to_midpoint(frame):
    scaler = QuantileScaler(["x"]).fit(frame(x=[1, 1, 2, 2, 2, 4, 5, 9, 9]))
    levels = column(
        scaler.transform(frame(x=[0.0, 1.0, 1.5, 2.0, 3.0, 9.0, 12.0, None])), "x"
    )
    assert levels == [0, 0, 1.5 / 8, 3 / 8, 4.5 / 8, 1, 1, None]
