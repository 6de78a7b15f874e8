"""Feature selection and principal component analysis (PCA)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fitloom.errors import InputError, require_choice
from fitloom.functions.expressions import linear_combination, quote, quote_all
from fitloom.models.base import TrainingSet
from fitloom.models.linear import solve_elastic_net, solve_least_squares
from fitloom.models.svm import SupportVectorMachine
from fitloom.models.trees.forest import RandomForest
from fitloom.operators import feature_scores, neighbour_information
from fitloom.operators.moments import compute_moments
from fitloom.operators.validation import require_columns, require_numeric
from fitloom.sources.tables import small_table
from fitloom.stages import ROW_KEY, Fitted, Step

UNIVARIATE_SCORES = {
    "chi2": feature_scores.chi_squared,
    "f_classif": feature_scores.anova_f,
    "mutual_info_classif": feature_scores.information_with_class,
    "r_regression": feature_scores.correlations,
    "mutual_info_regression": feature_scores.information_with_value,
    "neighbour_info_classif": neighbour_information.information_with_class,
    "neighbour_info_regression": neighbour_information.information_with_value,
    # Aliases for alternative spellings in use.
    "fclassif": feature_scores.anova_f,
    "mutual_info_classify": feature_scores.information_with_class,
}
ELIMINATION_MODELS = (
    "linear_regression",
    "random_forest_regressor",
    "random_forest_classifier",
    "svr",
    "svc",
)


@dataclass(eq=False)
class Selection(Fitted):
    """Feature scores and the selected features (``kept``). Drops unselected features; other columns pass through."""

    scores: dict[str, float | None]
    kept: list[str]

    @classmethod
    def of(
        cls, features: Sequence[str], scores: np.ndarray, mask: np.ndarray
    ) -> "Selection":
        scores_by_name = {
            name: None if np.isnan(score) else score
            for name, score in zip(features, scores.tolist())
        }
        return cls(
            scores_by_name,
            [name for name, is_selected in zip(features, mask) if is_selected],
        )

    @classmethod
    def best(cls, features: Sequence[str], scores: np.ndarray, k: int) -> "Selection":
        """Select the top ``k`` features by score. Ties favour the later feature, and NaN scores rank last."""
        order = np.argsort(np.where(np.isnan(scores), -np.inf, scores), kind="stable")[
            ::-1
        ]
        return cls.of(features, scores, np.isin(np.arange(len(scores)), order[:k]))

    @classmethod
    def above(
        cls, features: Sequence[str], scores: np.ndarray, threshold: float
    ) -> "Selection":
        """Select the features whose absolute score is strictly above the threshold."""
        return cls.of(features, scores, np.abs(scores) > threshold)

    def report(self, spark: SparkSession, score_ddl: str = "score DOUBLE") -> DataFrame:
        rows = [(name, score, name in self.kept) for name, score in self.scores.items()]
        return small_table(
            spark, rows, f"feature STRING, {score_ddl}, selected BOOLEAN"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.kept)
        return dataset.select(
            quote_all(
                name
                for name in dataset.columns
                if name in self.kept or name not in self.scores
            )
        )


@dataclass(eq=False)
class VarianceSelector(Step):
    """Select the features whose population variance is above a threshold."""

    features: Sequence[str]
    target: str
    threshold: float = 0.0

    def _fit(self, dataset: DataFrame) -> Selection:
        require_columns(dataset, [self.target])
        return Selection.above(
            self.features,
            feature_scores.variances(dataset, self.features),
            self.threshold,
        )


@dataclass(eq=False)
class CorrelationSelector(Step):
    """Select the features whose absolute correlation with the target is above a threshold."""

    features: Sequence[str]
    target: str
    threshold: float = 0.0

    def _fit(self, dataset: DataFrame) -> Selection:
        scores = feature_scores.correlations(dataset, self.features, self.target)
        return Selection.above(self.features, scores, self.threshold)


@dataclass(eq=False)
class UnivariateSelector(Step):
    """Select the top ``k`` features by one of ``UNIVARIATE_SCORES``; ``absolute`` ignores a correlation's sign.

    ``n_bins`` sets the number of bins used to estimate the ``mutual_info`` scores. The ``neighbour_info`` scores
    need no binning: they use ``n_neighbours`` nearest neighbours and break ties with jitter derived from ``key``.
    """

    features: Sequence[str]
    target: str
    method: str = "f_classif"
    k: int = 10
    absolute: bool = False
    n_bins: int | None = None
    n_neighbours: int = 3
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> Selection:
        score_fn = UNIVARIATE_SCORES[
            require_choice("score", self.method, UNIVARIATE_SCORES)
        ]
        options = {
            "mutual": {"n_bins": self.n_bins},
            "neighbour": {"k": self.n_neighbours, "key": self.key},
        }
        scores = score_fn(
            dataset,
            self.features,
            self.target,
            **options.get(self.method.partition("_")[0], {}),
        )
        return Selection.best(
            self.features, np.abs(scores) if self.absolute else scores, self.k
        )


@dataclass(eq=False)
class LassoSelector(Step):
    """Fit a lasso on standardised features and select those with a non-zero coefficient, reported as the score."""

    features: Sequence[str]
    target: str
    alpha: float = 0.05

    def _fit(self, dataset: DataFrame) -> Selection:
        moments = compute_moments(dataset, [*self.features, self.target])
        coefficients = solve_elastic_net(
            moments.divided(np.append(moments.scale[:-1], 1.0)), self.alpha, 0.0
        )
        return Selection.above(self.features, coefficients, 0.0)


@dataclass(eq=False)
class RecursiveEliminator(Step):
    """Refit a model and drop the least important feature until ``n_kept`` remain (RFE; Guyon et al., 2002).

    The score is a rank: 1 for the selected features, 2 for the last one eliminated, and so on.
    """

    features: Sequence[str]
    target: str
    n_kept: int = 5
    method: str = "linear_regression"
    forest: RandomForest = RandomForest()
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> Selection:
        require_choice("elimination model", self.method, ELIMINATION_MODELS)
        if self.n_kept < 1:
            raise InputError("At least one feature must be kept")
        remaining = list(range(len(self.features)))
        ranking = np.ones(len(self.features), int)
        importance_fn = self._strengths(dataset)
        while len(remaining) > self.n_kept:
            eliminated_idx = remaining.pop(int(importance_fn(list(remaining)).argmin()))
            ranking[eliminated_idx] = len(remaining) - self.n_kept + 2
        return Selection.of(self.features, ranking, ranking == 1)

    def _strengths(self, df: DataFrame) -> Callable[[list[int]], np.ndarray]:
        """Return a function mapping feature indices to importances. State shared across refits is computed once."""
        if self.method == "linear_regression":
            moments = compute_moments(df, [*self.features, self.target])
            return lambda indices: np.abs(
                solve_least_squares(moments.take([*indices, -1]))[0]
            )
        data = TrainingSet(
            df,
            self.features,
            self.target,
            self.method in ("random_forest_classifier", "svc"),
            self.key,
        )
        if self.method in ("svr", "svc"):
            linear_svm = SupportVectorMachine("linear", calibrate=False)
            return lambda indices: (
                linear_svm.fit(data.with_features(indices)).weights[:-1] ** 2
            ).sum(axis=1)
        return lambda indices: self.forest.fit(data.with_features(indices)).importances


@dataclass(eq=False)
class PrincipalComponentProjection(Fitted):
    """Replace the features with their projections ``PC1, PC2, ...`` onto the rows of ``loadings``."""

    features: list[str]
    target: str
    means: list[float]
    loadings: np.ndarray
    variance_shares: list[float]

    @property
    def names(self) -> list[str]:
        return [f"PC{i}" for i in range(1, len(self.loadings) + 1)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_numeric(dataset, self.features)
        centred = [
            col(quote(name)).cast("double") - mean
            for name, mean in zip(self.features, self.means)
        ]
        passthrough_cols = [
            name for name in dataset.columns if name not in self.features
        ]
        projections = (
            linear_combination(centred, row).alias(name)
            for name, row in zip(self.names, self.loadings)
        )
        projected_df = dataset.select(*quote_all(passthrough_cols), *projections)
        return projected_df.select(
            quote_all(
                sorted(projected_df.columns, key=lambda name: name == self.target)
            )
        )


@dataclass(eq=False)
class PrincipalComponents(Step):
    """Fit PCA on standardised features, keeping the fewest components that explain at least ``variance_share``."""

    features: Sequence[str]
    target: str
    variance_share: float = 0.95

    def _fit(self, dataset: DataFrame) -> PrincipalComponentProjection:
        require_columns(dataset, [self.target])
        moments = compute_moments(dataset, self.features)
        variances, components = moments.divided(moments.scale).principal_axes()
        n_components = min(
            int((variances.cumsum() < self.variance_share * variances.sum()).sum()) + 1,
            len(variances),
        )
        variance_ratios = (variances[:n_components] / (variances.sum() or 1.0)).tolist()
        loadings = components[:n_components] / moments.scale
        return PrincipalComponentProjection(
            list(self.features),
            self.target,
            moments.mean.tolist(),
            loadings,
            variance_ratios,
        )
