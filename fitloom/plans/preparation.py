"""Preprocessing pipelines of named steps. Each stage is saved so that an interrupted run can resume."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from inspect import signature
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fitloom.cluster import run_concurrently
from fitloom.errors import require_choice
from fitloom.functions.cells import numeric_columns, text_columns
from fitloom.operators import encoding, imputation, outliers, scaling, selection
from fitloom.operators.isolation import IsolationForest
from fitloom.operators.rows import DropDuplicates, KeepColumns
from fitloom.operators.validation import require_columns, require_complete
from fitloom.sources.tables import table_fingerprint
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY, Chain, Fitted, Step, fit_stage

MODES: dict[str, dict[str, Callable[..., Step | Fitted]]] = {
    "impute": {
        "mean": partial(imputation.Imputer, statistic="mean"),
        "median": partial(imputation.Imputer, statistic="median"),
        "most_frequent": partial(imputation.Imputer, statistic="most_frequent"),
        "random_values": imputation.RandomImputer,
        "fixed_value": imputation.ConstantImputer,
        "remove_rows": imputation.DropIncomplete,
    },
    "deduplicate": {"removed_duplicates": DropDuplicates},
    "encode": {
        "label_encoding": encoding.LabelEncoder,
        "ordinal_encoding": partial(encoding.LabelEncoder, ordinal=True),
        "one_hot_encoding": partial(encoding.DummyEncoder, null_level=True),
        "dummy_encoding": partial(encoding.DummyEncoder, drop_first=True),
        "binary_encoding": encoding.BaseNEncoder,
        "base_n_encoding": encoding.BaseNEncoder,
        "hash_encoding": encoding.HashingEncoder,
    },
    "outliers": {
        "zscore": outliers.ZScoreRule,
        "standard_deviation": outliers.ZScoreRule,
        "robustzscore": outliers.ModifiedZScoreRule,
        "iqr": outliers.InterquartileRule,
        "percentile": outliers.PercentileRule,
        "winsorization": outliers.Winsorizer,
        "dbscan": outliers.DensityRule,
        "isolation_forest": IsolationForest,
        "pca_residual": outliers.ResidualRule,
        "linear_regression": outliers.ResidualRule,
    },
    "scale": {
        **{
            mode: partial(scaling.LinearScaler, mode=mode)
            for mode in scaling.LINEAR_MODES
        },
        "robust": scaling.RobustScaler,
        "power": scaling.PowerScaler,
        "quantile": scaling.QuantileScaler,
    },
    "select": {
        "variance": selection.VarianceSelector,
        "correlation": selection.CorrelationSelector,
        "univariate": selection.UnivariateSelector,
        "rfe": selection.RecursiveEliminator,
        "lasso": selection.LassoSelector,
        "pca": selection.PrincipalComponents,
    },
}


@dataclass(frozen=True)
class PreparationStep:
    """Step configuration: a ``kind`` and ``mode`` from ``MODES``, stage ``options`` and output columns to ``keep``."""

    kind: str
    mode: str
    options: Mapping[str, Any] = field(default_factory=dict)
    keep: Sequence[str] | None = None

    def __post_init__(self):
        require_choice(
            f"{self.kind} mode",
            self.mode,
            MODES[require_choice("step", self.kind, MODES)],
        )

    def _columns(self, df: DataFrame, target: str, key: str) -> list[str]:
        """Return the non-key input columns. Scaling and selection exclude the target; most encoders take only text."""
        if self.kind == "encode" and self.mode != "label_encoding":
            return text_columns(df, exclude=[key])
        excluded = (key, target) if self.kind in ("scale", "select") else (key,)
        return [name for name in df.columns if name not in excluded]

    def fit(self, df: DataFrame, target: str, key: str = ROW_KEY) -> Chain:
        if self.kind == "encode":
            require_complete(df, numeric_columns(df))
        stage_factory = MODES[self.kind][self.mode]
        columns = self._columns(df, target, key)
        defaults = {
            "columns": columns,
            "features": columns,
            "target": target,
            "key": key,
        }
        kwargs = {
            name: value
            for name, value in defaults.items()
            if name in signature(stage_factory).parameters
        }
        fitted = fit_stage(stage_factory(**kwargs | dict(self.options)), df)
        return Chain(
            [fitted] if self.keep is None else [fitted, KeepColumns([key, *self.keep])]
        )


@dataclass(eq=False)
class OptionalTarget(Fitted):
    """Add a null target column if the input has none, since downstream stages may have been fitted on it."""

    target: str
    target_type: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.target in dataset.columns:
            return dataset
        return dataset.withColumn(self.target, lit(None).cast(self.target_type))


class PreparationResult(NamedTuple):
    """The final stage's table and name, and the ``chain`` that applies the same preprocessing to new data."""

    table: DataFrame
    name: str
    chain: Chain


def prepare_table(
    df: DataFrame,
    name: str,
    target: str,
    steps: Sequence[PreparationStep],
    workspace: Workspace,
    key: str = ROW_KEY,
) -> PreparationResult:
    """Run the steps, saving each output as ``<previous name>_<mode>`` and each fitted stage under ``fitted/``.

    A rerun in the same workspace loads completed stages instead of recomputing them. A saved stage is rejected
    if it was built with different options, or from a source table with different columns or files.
    """
    require_columns(df, [key, target])
    stages = [OptionalTarget(target, dict(df.dtypes)[target])]
    fingerprint = table_fingerprint(df) | {"target": target, "key": key}
    for step in steps:
        name = f"{name}_{step.mode}"
        workspace.claim(
            name,
            fingerprint | {"options": dict(step.options), "kept columns": step.keep},
        )
        fitted = workspace.model_once(
            f"fitted/{name}", partial(step.fit, df, target, key)
        )
        df = workspace.table_once(name, partial(fitted.transform, df))
        stages += fitted.stages
    return PreparationResult(df, name, Chain(stages).keeping_rows())


def apply_and_save(
    stage: Step | Fitted, df: DataFrame, name: str, workspace: Workspace
) -> DataFrame:
    """Fit a single stage, then save both its output and the fitted stage."""
    fitted = fit_stage(stage, df)
    saved_df, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(fitted.transform(df), name),
        lambda: workspace.save_model(fitted, f"fitted/{name}"),
    )
    return saved_df
