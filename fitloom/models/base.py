"""Base classes for supervised models: training data validation, resampling and scoring."""

import copy
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    col,
    explode,
    get,
    lit,
    size,
    when,
)

from fitloom.cluster import map_concurrently
from fitloom.errors import InputError
from fitloom.functions.arrays import apply_matrix_udf, assemble_vector
from fitloom.functions.cells import is_numeric
from fitloom.functions.expressions import quote, quote_all
from fitloom.functions.randomness import bootstrap_count, bootstrap_counts
from fitloom.functions.scores import array_argmax, threshold_label
from fitloom.models.blocks import (
    MIN_SHARD_ROWS,
    Block,
    Blocks,
    Rounds,
    select_block_columns,
    choose_shard_count,
)
from fitloom.operators.splitting import FOLD_COLUMN, MAX_CLASSES
from fitloom.operators.validation import (
    all_present,
    parse_names,
    require_columns,
    require_complete,
    require_numeric,
)
from fitloom.sources.tables import collect_at_most
from fitloom.stages import ROW_KEY, Fitted, Step


@dataclass(frozen=True)
class Sample:
    """A view of the training rows, optionally with one fold held out, bootstrap resampling, or both."""

    without_fold: int | None = None
    bootstrap: int | None = None

    def weights(self, block: Block) -> np.ndarray:
        """Return the number of times each row of the block appears in the sample."""
        if self.bootstrap is None:
            counts = np.ones(len(block.bits), np.uint8)
        else:
            counts = bootstrap_counts(block.bits, self.bootstrap)
        return (
            counts
            if self.without_fold is None
            else counts * (block.fold != self.without_fold)
        )

    def copies(self, key: str) -> Column:
        """Return ``weights`` as a column expression, for models that are fitted with DataFrame operations."""
        count = (
            lit(1) if self.bootstrap is None else bootstrap_count(key, self.bootstrap)
        )
        return (
            count
            if self.without_fold is None
            else when(col(FOLD_COLUMN) == self.without_fold, 0).otherwise(count)
        )


class TrainingSet:
    """Validated training rows. Missing columns, non-numeric columns and missing values are rejected before fitting.

    A feature may be an array column, in which case each element counts towards ``width``. If ``n_folds`` is set, the
    rows must have a ``fold`` column.
    """

    def __init__(
        self,
        rows: DataFrame,
        features: str | Sequence[str],
        target: str,
        classify: bool,
        key: str = ROW_KEY,
        n_folds: int = 0,
    ):
        self.features = parse_names(features)
        if not self.features or target in self.features:
            raise InputError(
                "A model needs at least one feature, and the target cannot be one"
            )
        require_numeric(rows, [target, *self.features])
        metadata_columns = [key, FOLD_COLUMN] if n_folds else [key]
        require_columns(rows, metadata_columns)
        self.rows = rows.select(
            quote_all(parse_names([*metadata_columns, *self.features, target]))
        )
        self.target = target
        self.key = key
        self.n_folds = n_folds
        self.spark = rows.sparkSession

        groups = self._checked_groups(classify)
        targets = sorted(group.lowest_target for group in groups)
        self.classes = targets if classify else None
        self.lowest_target = float(targets[0])
        self.n_rows = sum(group.n_rows for group in groups)
        self.width = groups[0].narrowest

    def _checked_groups(self, classify: bool) -> list[Row]:
        """Validate the rows and compute summary statistics in one scan, per class or overall for regression."""
        columns = [self.target, *self.features]
        width = (
            size(assemble_vector(self.rows, self.features))
            if self.has_arrays
            else lit(len(self.features))
        )
        rows = self.rows.select(
            quote(self.target), all_present(self.rows, columns), width
        )
        summary = (
            rows.toDF("target", "is_complete", "width")
            .groupBy(["target"] if classify else [])
            .agg(
                F.count("*").alias("n_rows"),
                F.min("target").alias("lowest_target"),
                bool_and("is_complete").alias("is_complete"),
                F.min("width").alias("narrowest"),
                F.max("width").alias("widest"),
            )
        )
        groups = collect_at_most(
            summary.filter(col("n_rows") > 0), MAX_CLASSES, f"classes in {self.target}"
        )
        if not groups:
            raise InputError("There are no rows to fit on")
        if not all(group.is_complete for group in groups):
            require_complete(self.rows, columns)
        if min(group.narrowest for group in groups) != max(
            group.widest for group in groups
        ):
            raise InputError("Array features must be equally long in every row")
        return groups

    @property
    def has_arrays(self) -> bool:
        return not all(is_numeric(self.rows.schema[name]) for name in self.features)

    @property
    def fold_samples(self) -> list[Sample]:
        if self.n_folds < 2:
            raise InputError("Cross-validation needs at least two folds")
        return [Sample(without_fold=fold) for fold in range(self.n_folds)]

    def require_classes(self, minimum: int = 2) -> list:
        if self.classes is None:
            raise InputError("This model only classifies")
        if len(self.classes) < minimum:
            raise InputError(f"The training rows have only one class of {self.target}")
        return self.classes

    def require_plain_features(self) -> None:
        if self.has_arrays:
            raise InputError("This model takes number columns, not arrays")

    def with_features(self, indices: Sequence[int]) -> "TrainingSet":
        """Return a copy with only the features at ``indices``, without revalidating the rows."""
        self.require_plain_features()
        subset = copy.copy(self)
        subset.features = [self.features[index] for index in indices]
        subset.width = len(indices)
        return subset

    def with_classes(self, classes: Sequence) -> "TrainingSet":
        """Return a copy that encodes labels by a model's sorted ``classes``, which may be a superset of this set's."""
        if self.classes is None or not set(self.classes) <= set(classes):
            raise InputError(f"The model does not know every class of {self.target}")
        relabelled = copy.copy(self)
        relabelled.classes = list(classes)
        return relabelled

    def rows_of(self, sample: Sample) -> DataFrame:
        if sample == Sample():
            return self.rows
        return self.rows.withColumn(
            "_copy", explode(array_repeat(lit(0), sample.copies(self.key)))
        ).drop("_copy")

    def _block_rows(self) -> DataFrame:
        return select_block_columns(
            self.rows,
            self.features,
            self.key,
            self.target,
            FOLD_COLUMN if self.n_folds else None,
        )

    def _preparation(
        self, recode: Callable | None = None, carry: Callable | None = None
    ) -> Callable[[Block], Block]:
        classes = None if self.classes is None else np.array(self.classes, float)

        def prepare(block: Block) -> Block:
            x = recode(block.x) if recode else block.x
            y = block.y if classes is None else classes.searchsorted(block.y)
            return replace(block, x=x, y=y, carries=carry(block.x) if carry else {})

        return prepare

    def blocks(
        self,
        n_models: int = 1,
        min_rows: int = MIN_SHARD_ROWS,
        recode: Callable | None = None,
        carry: Callable | None = None,
        deal: bool = True,
    ) -> Blocks:
        """Cache the rows as blocks with features ``recode(x)``, zero-based class indices and extra state ``carry(x)``."""
        n_shards = choose_shard_count(
            self.rows, self.n_rows, self.width, min_rows, n_models
        )
        prepare = self._preparation(recode, carry)
        return Blocks.pack(
            self._block_rows(), n_shards, prepare, self.n_rows * self.width, deal
        )

    def rounds(self, n_rounds: int, n_blocks: int) -> Rounds:
        """Write the rows as blocks partitioned by training round, with zero-based class indices."""
        return Rounds(self._block_rows(), n_rounds, n_blocks, self._preparation())


@dataclass(eq=False)
class Predictor(Fitted):
    """A fitted model that selects its features by name and adds ``prediction`` and, for classifiers, ``probabilities``."""

    # Whether ``predict`` is supported. A model backed by a DataFrame only supports ``transform``.
    scores_batches: ClassVar[bool] = True

    features: list[str]
    classes: list | None

    @property
    def output(self) -> str:
        """The name of the column that holds the output of ``predict``."""
        return "prediction" if self.classes is None else "probabilities"

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Score a batch inside a task, returning class probabilities or a single value for each row."""
        raise NotImplementedError(
            f"{type(self).__name__} scores tables, not single batches"
        )

    def native_scores(self) -> Column | None:
        """Return ``predict`` as an expression over numeric columns, if the model is simple enough to run in the JVM."""
        return None

    def scores(self, df: DataFrame) -> Column:
        native_expr = (
            self.native_scores()
            if all(is_numeric(df.schema[name]) for name in self.features)
            else None
        )
        if native_expr is not None:
            return when(all_present(df, self.features), native_expr)
        result_type = "double" if self.classes is None else "array<double>"
        return apply_matrix_udf(
            self.predict, assemble_vector(df, self.features), result_type
        )

    def with_prediction(self, scored: DataFrame) -> DataFrame:
        """Add the most probable class as ``prediction``, breaking ties in favour of the lowest class."""
        probabilities = col("probabilities")
        class_index = (
            threshold_label(probabilities[1])
            if len(self.classes) == 2
            else array_argmax(probabilities)
        )
        return scored.withColumn(
            "prediction", get(lit(list(self.classes)), class_index)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        require_numeric(dataset, self.features)
        if self.classes is None:
            return dataset.withColumn("prediction", self.scores(dataset))
        return self.with_prediction(
            dataset.withColumn("probabilities", self.scores(dataset))
        )


@dataclass(frozen=True)
class Learner(ABC):
    """A learning algorithm and its hyperparameters."""

    @abstractmethod
    def fit_many(self, data: TrainingSet, samples: Sequence[Sample]) -> list[Predictor]:
        """Fit one model per sample. The fits share passes over the data, so folds and resamples add few scans."""

    def fit(self, data: TrainingSet) -> Predictor:
        return self.fit_many(data, [Sample()])[0]

    @staticmethod
    def fit_team(
        learners: Sequence["Learner"], data: TrainingSet, samples: Sequence[Sample]
    ) -> list[list[Predictor]]:
        """Run ``fit_many`` for a group of learners that use this implementation. Override it to share work between them."""
        return map_concurrently(
            data.spark, lambda learner: learner.fit_many(data, samples), learners
        )

    def equivalent(self, data: TrainingSet) -> "Learner":
        """Return the learner that this one delegates fitting to."""
        return self

    @property
    def settings(self) -> dict[str, str]:
        return {
            setting.name: str(getattr(self, setting.name)) for setting in fields(self)
        }


def fit_all(
    learners: Sequence[Learner], data: TrainingSet, samples: Sequence[Sample]
) -> list[list[Predictor]]:
    """Fit every learner on every sample. Learners with the same ``fit_team`` are grouped to share a cache and passes."""
    groups = defaultdict(dict)
    for index, learner in enumerate(learner.equivalent(data) for learner in learners):
        groups[learner.fit_team][index] = learner
    results = map_concurrently(
        data.spark,
        lambda fit_group: fit_group(list(groups[fit_group].values()), data, samples),
        groups,
    )
    models = {
        index: learner_models
        for group, group_models in zip(groups.values(), results)
        for index, learner_models in zip(group, group_models)
    }
    return [models[index] for index in range(len(learners))]


@dataclass(eq=False)
class Supervised(Step):
    """A Spark ML pipeline stage that wraps a learner."""

    learner: Learner
    features: Sequence[str]
    target: str
    classify: bool
    key: str = ROW_KEY

    def _fit(self, dataset: DataFrame) -> Predictor:
        return self.learner.fit(
            TrainingSet(dataset, self.features, self.target, self.classify, self.key)
        )
