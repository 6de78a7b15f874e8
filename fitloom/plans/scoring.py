"""Save a model with its preprocessing stages and schema, and score data with the saved package."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fitloom.errors import InputError
from fitloom.functions.expressions import quote_all
from fitloom.models.base import Learner, Supervised
from fitloom.operators.imputation import Imputer
from fitloom.operators.rows import drop_incomplete_rows
from fitloom.operators.validation import require_columns
from fitloom.sources.workspace import Workspace
from fitloom.stages import ROW_KEY, Chain, Fitted, fit_chain

OUTPUT_COLUMNS = ("probabilities", "prediction")


@dataclass(eq=False)
class ScoringPackage(Fitted):
    """A self-contained scoring pipeline with the column names and types of its ``inputs`` and ``outputs``."""

    inputs: dict[str, str]
    outputs: dict[str, str]
    chain: Chain

    @classmethod
    def of(
        cls, chain: Chain, input_df: DataFrame, key: str = ROW_KEY
    ) -> "ScoringPackage":
        """Package a fitted chain. ``input_df`` holds the key and raw features; only its schema is used."""
        inputs = {name: dtype for name, dtype in input_df.dtypes if name != key}
        outputs = {
            name: dtype
            for name, dtype in chain.transform(input_df.limit(0)).dtypes
            if name in OUTPUT_COLUMNS
        }
        return cls(inputs, outputs, chain)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, list(self.inputs))
        return self.chain.transform(dataset)


def fit_and_save(
    df: DataFrame,
    learner: Learner,
    features: Sequence[str],
    target: str,
    classify: bool,
    workspace: Workspace,
    key: str = ROW_KEY,
) -> str:
    """Fit a mean imputer and a model on all labeled rows, save them and return the model path.

    An existing model in the workspace is reused, so a resumed job continues with the same model.
    """

    def fit_package() -> ScoringPackage:
        stages = [
            Imputer(features, "mean"),
            Supervised(learner, features, target, classify, key),
        ]
        chain, _ = fit_chain(stages, drop_incomplete_rows(df, [target]))
        return ScoringPackage.of(chain, df.select(quote_all([key, *features])), key)

    workspace.model_once("model", fit_package)
    return workspace.path("model")


def score_with_saved_model(
    df: DataFrame, model_path: str, key: str = ROW_KEY
) -> DataFrame:
    """Score a batch or streaming DataFrame without refitting, returning each row's key and model outputs."""
    package = Fitted.read().session(df.sparkSession).load(model_path)
    if not isinstance(package, ScoringPackage):
        raise InputError(
            f"{model_path} holds a single stage, not a model packaged for scoring"
        )
    return package.transform(df).select(quote_all([key, *package.outputs]))
