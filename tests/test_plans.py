from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fitloom.errors import InputError
from fitloom.models.linear import LinearRegression
from fitloom.models.trees import forest
from fitloom.models.trees.forest import RandomForest
from fitloom.operators.imputation import Imputer
from fitloom.operators.outliers import ZScoreRule
from fitloom.plans.experiment import Experiment
from fitloom.plans.preparation import MODES, PreparationStep, prepare_table
from fitloom.plans.scoring import fit_and_save, score_with_saved_model
from tests.brute_force import column

RNG = np.random.default_rng(0)
X = RNG.uniform(-2, 2, (300, 2))
QUADRATIC_TARGET = X[:, 0] ** 2 + 2 * X[:, 1]


@pytest.fixture
def curve(frame) -> Experiment:
    return Experiment.of(frame(X, y=QUADRATIC_TARGET), "x0, x1", "y", classify=False)


@pytest.fixture
def halves(frame) -> Experiment:
    return Experiment.of(frame(X, y=(X[:, 0] > 0) * 1), "x0, x1", "y", classify=True)


def test_interrupted_preparation_resumes_after_last_completed_stage(frame, workspace):
    df = frame(
        size=[1.0, None, 3.0, 3.0, 1.0],
        town=["a", "?", "b", "b", "c"],
        y=[0, 1, 1, 1, 0],
    )
    df = workspace.save(df, "input")
    modes = [
        ("impute", "mean"),
        ("deduplicate", "removed_duplicates"),
        ("encode", "ordinal_encoding"),
        ("scale", "min_max"),
    ]
    steps = [PreparationStep(*mode) for mode in modes]
    interrupted = prepare_table(df, "raw", "y", steps[:3], workspace)
    (Path(workspace.path(interrupted.name)) / "_SUCCESS").unlink()

    resumed = prepare_table(
        df.filter("raise_error('the first stage ran again') IS NULL"),
        "raw",
        "y",
        steps,
        workspace,
    )
    assert resumed.name == "raw_mean_removed_duplicates_ordinal_encoding_min_max"
    assert sorted(resumed.table.select(df.columns).collect()) == [
        (0, 0, 0, 0),
        (1, 0.5, 0.5, 1),
        (2, 1, 0.5, 1),
        (4, 0, 1, 0),
    ]
    assert column(resumed.chain.transform(df.drop("y")), "town") == [
        0,
        0.5,
        0.5,
        0.5,
        1,
    ]


def test_resume_rejects_changed_options_or_input(frame, workspace):
    def prepare(df, threshold: float):
        prepare_table(
            df,
            "raw",
            "y",
            [PreparationStep("outliers", "zscore", {"threshold": threshold})],
            workspace,
        )

    original_df, other_df = (
        workspace.save(frame(X, y=QUADRATIC_TARGET), name)
        for name in ("one", "another")
    )
    prepare(original_df, 3)
    with pytest.raises(InputError, match="other options"):
        prepare(original_df, 1)
    with pytest.raises(InputError, match="other files"):
        prepare(other_df, 3)


def test_one_hot_encoding_adds_null_indicator(frame):
    df = frame(town=["a", None], y=[0, 1])
    assert column(
        PreparationStep("encode", "one_hot_encoding").fit(df, "y").transform(df),
        "town_nan",
    ) == [0, 1]


@pytest.mark.parametrize("method", ["fclassif", "mutual_info_classify"])
def test_univariate_selection_accepts_method_aliases(halves, method):
    selector = PreparationStep(
        "select", "univariate", {"method": method, "k": 1, "n_bins": 4}
    ).fit(halves.table, "y")
    assert selector.transform(halves.table).columns == ["row_id", "x0", "y"]


def test_rejects_out_of_order_steps_and_unknown_modes(frame):
    with pytest.raises(InputError, match="Unknown scale mode"):
        PreparationStep("scale", "unit")
    df = frame(size=[1.0, None], town=["a", "b"], y=[0, 1])
    for kind, mode, message in [
        ("encode", "hash_encoding", "size has missing"),
        ("outliers", "zscore", "town is text"),
    ]:
        with pytest.raises(InputError, match=message):
            PreparationStep(kind, mode).fit(df, "y")


@pytest.mark.parametrize("mode", MODES["encode"])
def test_every_encoding_mode_outputs_only_numeric_columns(frame, mode):
    df = frame(town=["a", "b", "c"], y=[0, 1, 1])
    encoded_df = PreparationStep("encode", mode).fit(df, "y").transform(df)
    assert "string" not in dict(encoded_df.dtypes).values() and column(
        encoded_df, "y"
    ) == [0, 1, 1]


def test_preparation_does_not_fit_on_or_drop_test_rows(curve):
    outlier_df = curve.table.withColumn(
        "x0", when(curve.holdout.is_test, 1e9).otherwise(col("x0"))
    )
    steps = Imputer(["x0"]), ZScoreRule(["x0"])
    clean = curve.prepared(*steps)
    corrupted = Experiment.of(outlier_df, "x0, x1", "y", classify=False).prepared(
        *steps
    )
    assert clean.preparation.stages[0].values == corrupted.preparation.stages[0].values
    assert corrupted.test.count() == curve.test.count() > 0


def test_rejects_missing_values_in_test_set_before_fitting(curve, workspace):
    df_with_nulls = curve.table.select(
        "row_id", when(curve.holdout.is_train, col("x0")).alias("x0"), "y"
    )
    with pytest.raises(InputError, match="x0 has missing values"):
        Experiment.of(df_with_nulls, "x0", "y", classify=False).run(
            LinearRegression(), workspace
        )


def test_saved_model_resolves_features_by_name(frame, workspace):
    sales = frame(a=[1.0, 2.0, 3.0, None], b=[0, 0, 1, 1], y=[2.0, 4.0, 16.0, None])
    model_dir = fit_and_save(
        sales, LinearRegression(), ["a", "b"], "y", False, workspace
    )
    assert column(
        score_with_saved_model(sales.select("b", "a", "row_id"), model_dir),
        "prediction",
    ) == pytest.approx([2, 4, 16, 14])
    assert workspace.load_model().inputs == {"a": "double", "b": "bigint"}
    with pytest.raises(InputError, match="lacks the columns: a"):
        score_with_saved_model(sales.drop("a"), model_dir)
