"""End-to-end model training and evaluation. Every step is fitted on the training set only."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from fitloom.cluster import map_concurrently, run_concurrently
from fitloom.errors import InputError
from fitloom.functions.expressions import quote, quote_all
from fitloom.models.base import Learner, Predictor, TrainingSet
from fitloom.models.bayes import NaiveBayes
from fitloom.models.linear import LinearModel, LinearRegression
from fitloom.models.trees.forest import Forest
from fitloom.operators.evaluation import class_report
from fitloom.operators.imputation import Imputer, missing_as_null
from fitloom.operators.outliers import ZScoreRule
from fitloom.operators.rows import DropDuplicates
from fitloom.operators.scaling import LinearScaler
from fitloom.operators.selection import UnivariateSelector
from fitloom.operators.splitting import (
    Holdout,
    assign_random_folds,
    assign_stratified_folds,
)
from fitloom.operators.validation import (
    parse_names,
    require_columns,
    require_complete,
    require_numeric,
)
from fitloom.plans.reports import compute_metrics, save_report
from fitloom.plans.scoring import OUTPUT_COLUMNS, ScoringPackage
from fitloom.sources.workspace import Workspace
from fitloom.stages import Chain, Fitted, Step, fit_chain


class Result(NamedTuple):
    """A fitted model with its saved test predictions (``outcomes``) and ``metrics``."""

    model: Predictor
    outcomes: DataFrame
    metrics: DataFrame


@dataclass(frozen=True, eq=False)
class Experiment:
    """A dataset with its features, target, holdout split and the preprocessing stages fitted so far."""

    table: DataFrame
    inputs: list[str]
    features: list[str]
    target: str
    classify: bool
    holdout: Holdout
    preparation: Chain = field(default_factory=lambda: Chain([]))
    stored_rows: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: str | Sequence[str],
        target: str,
        classify: bool,
        holdout: Holdout = Holdout(),
    ) -> "Experiment":
        features = parse_names(features)
        require_columns(df, [holdout.key, target, *features])
        return cls(df, features, features, target, classify, holdout)

    @classmethod
    def already_split(
        cls, df: DataFrame, features: str | Sequence[str], target: str, classify: bool
    ) -> "Experiment":
        """Create an experiment from a DataFrame that is already split by its ``is_test`` column."""
        return replace(cls.of(df, features, target, classify), stored_rows=df)

    @property
    def key(self) -> str:
        return self.holdout.key

    @cached_property
    def train(self) -> DataFrame:
        if self.stored_rows is not None:
            return self.stored_rows.filter(~col("is_test"))
        return self.preparation.transform(self.holdout.train(self.table))

    @cached_property
    def test(self) -> DataFrame:
        if self.stored_rows is not None:
            return self.stored_rows.filter(col("is_test"))
        return self.preparation.keeping_rows().transform(self.holdout.test(self.table))

    @cached_property
    def validation(self) -> DataFrame:
        return self.preparation.keeping_rows().transform(
            self.table.filter(self.holdout.is_validation)
        )

    @cached_property
    def data(self) -> TrainingSet:
        return self._checked(self.train)

    def _checked(self, train_df: DataFrame, n_folds: int = 0) -> TrainingSet:
        """Build the training set and also validate the test set, so missing values raise an error before fitting."""
        training_set, _ = run_concurrently(
            train_df.sparkSession,
            lambda: TrainingSet(
                train_df, self.features, self.target, self.classify, self.key, n_folds
            ),
            lambda: require_complete(self.test, [self.target, *self.features]),
        )
        return training_set

    def prepared(self, *steps: Step | Fitted) -> "Experiment":
        """Fit more preprocessing steps. Added columns become features; row filters do not apply to the test set."""
        chain, output_df = fit_chain(steps, self.train)
        features = [
            name
            for name in output_df.columns
            if name in self.features or name not in self.train.columns
        ]
        preparation = Chain(self.preparation.stages + chain.stages)
        return replace(
            self, features=features, preparation=preparation, stored_rows=None
        )

    def stored(self, workspace: Workspace) -> "Experiment":
        """Materialize the training and test sets as the ``prepared`` table and reuse it to avoid recomputing them."""
        columns = quote_all([self.key, *self.features, self.target])
        train_df = self.train.select(*columns, lit(False).alias("is_test"))
        test_df = self.test.select(*columns, lit(True).alias("is_test"))
        return replace(
            self, stored_rows=workspace.save(train_df.unionByName(test_df), "prepared")
        )

    def in_folds(self, n_folds: int = 5, stratified: bool = False) -> TrainingSet:
        """Return the training set with random or stratified cross-validation folds."""
        if stratified:
            projected_df = self.train.select(
                quote_all([self.key, *self.features, self.target])
            )
            folds_df = assign_stratified_folds(
                projected_df, self.target, n_folds, self.key
            )
        else:
            folds_df = assign_random_folds(
                self.train, n_folds, self.holdout.seed, self.key
            )
        return self._checked(folds_df, n_folds)

    def package(self, model: Predictor) -> ScoringPackage:
        """Package the model with its preprocessing stages so it can score raw data."""
        chain = Chain([*self.preparation.keeping_rows().stages, model])
        return ScoringPackage.of(
            chain, self.table.select(quote_all([self.key, *self.inputs])), self.key
        )

    def saving(self, model: Predictor, workspace: Workspace) -> Callable[[], str]:
        """Return a callable that saves the packaged model, to run concurrently with other writes."""
        return lambda: workspace.save_model(self.package(model))

    def leaves(self, tree: Forest) -> DataFrame:
        """Return a single tree's predictions for all rows, with ``is_test`` and ``leaf_id`` columns."""
        if not tree.scores_batches:
            raise InputError(
                "The tree is too large to number its leaves; limit its depth or their number"
            )
        df = self.preparation.keeping_rows().transform(self.table)
        df = df.withColumns(
            {"leaf_id": tree.leaf_id(df), "is_test": self.holdout.is_test}
        )
        predictions_df = self.outcomes(tree, df, keep=["is_test", "leaf_id"])
        return predictions_df.select(
            quote_all(
                parse_names([self.key, "is_test", "actual", *predictions_df.columns])
            )
        )

    def outcomes(
        self, model: Predictor, df: DataFrame | None = None, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Score preprocessed rows (default: test set); return the key, ``keep`` columns, ``actual`` and outputs."""
        scored_df = model.transform(self.test if df is None else df)
        outputs = (name for name in OUTPUT_COLUMNS if name in scored_df.columns)
        return scored_df.select(
            *quote_all([self.key, *keep]),
            col(quote(self.target)).alias("actual"),
            *outputs
        )

    def outcomes_of_each(
        self,
        models: Mapping[str | int, Predictor],
        model_col: str,
        df: DataFrame | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Union the predictions of several models, with each model's name in ``model_col``."""

        def score_model(name: str | int) -> DataFrame:
            return self.outcomes(models[name], df, keep).select(
                lit(name).alias(model_col), "*"
            )

        return reduce(
            DataFrame.unionByName,
            map_concurrently(self.table.sparkSession, score_model, models),
        )

    def evaluate(
        self,
        model: Predictor,
        workspace: Workspace,
        keep: Sequence[str] = (),
        per_class: bool = False,
    ) -> Result:
        """Evaluate the model and save the test predictions, evaluation report and packaged model."""
        predictions_df = workspace.save(
            self.outcomes(model, keep=keep), "test_predictions"
        )
        writes = [self.saving(model, workspace)]
        if per_class:
            writes.append(
                lambda: workspace.save(class_report(predictions_df), "class_report")
            )
        if self.holdout.validation_share:
            validation_df = self.outcomes(model, self.validation)
            writes.append(
                lambda: workspace.save(
                    compute_metrics(validation_df, model.classes), "validation_metrics"
                )
            )
        n_terms = len(
            model.coefficients if isinstance(model, LinearModel) else model.features
        )
        metrics_df = save_report(
            predictions_df, model.classes, workspace, n_terms=n_terms, meanwhile=writes
        )
        return Result(model, predictions_df, metrics_df)

    def run(
        self,
        learner: Learner,
        workspace: Workspace,
        keep: Sequence[str] = (),
        per_class: bool = False,
    ) -> Result:
        return self.evaluate(learner.fit(self.data), workspace, keep, per_class)

    def compare(
        self, learners: Mapping[str, Learner], model_col: str, workspace: Workspace
    ) -> DataFrame:
        """Fit several learners concurrently and save their combined predictions and evaluation report."""
        training_set = self.data
        models = map_concurrently(
            workspace.spark,
            lambda learner: learner.fit(training_set),
            learners.values(),
        )
        scored_df = workspace.save(
            self.outcomes_of_each(dict(zip(learners, models)), model_col),
            "test_predictions",
        )
        save_report(scored_df, training_set.classes, workspace, by=[model_col])
        return scored_df


def classify_raw_table(
    df: DataFrame,
    target: str,
    features: str | Sequence[str],
    workspace: Workspace,
    holdout: Holdout = Holdout(),
    learner: Learner = NaiveBayes(),
    n_features: int = 10,
) -> tuple[Experiment, Result]:
    """Deduplicate, split, impute medians, standardize, select features by ANOVA, then fit and evaluate."""
    features = parse_names(features)
    require_numeric(df, [target, *features])
    deduped_df = DropDuplicates(holdout.key).transform(
        missing_as_null(df, df.columns, marks=())
    )
    experiment = Experiment.of(
        workspace.save(deduped_df, "distinct_rows"), features, target, True, holdout
    ).prepared(
        Imputer(features, "median"),
        LinearScaler(features),
        UnivariateSelector(features, target, "f_classif", n_features),
    )
    experiment = experiment.stored(workspace)
    return experiment, experiment.run(learner, workspace)


def regress_raw_table(
    df: DataFrame,
    target: str,
    features: str | Sequence[str],
    workspace: Workspace,
    holdout: Holdout = Holdout(),
    learner: Learner = LinearRegression(),
) -> tuple[Experiment, Result]:
    """Split, impute means, drop training outliers (absolute z-score above 3), standardize, then fit and evaluate."""
    features = parse_names(features)
    require_numeric(df, [target, *features])
    experiment = Experiment.of(df, features, target, False, holdout).prepared(
        Imputer(features, "mean"),
        ZScoreRule([*features, target]),
        LinearScaler(features),
    )
    experiment = experiment.stored(workspace)
    return experiment, experiment.run(learner, workspace)
