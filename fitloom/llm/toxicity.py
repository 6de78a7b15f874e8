"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic documents respectively.

A text's ``margin`` is its per-word log-likelihood ratio between the toxic and non-toxic models. A toxic text is mostly
ordinary language, however, so noise between the classes can outweigh a few abusive words. The text is therefore also
scored under a mixture in which any word may come from the toxic model, subject to a penalty. The mixture's per-word
log-likelihood gain over the non-toxic model is the ``excess``. Platt scaling converts both into a probability.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    count,
    exp,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import expit, to_vector
from fitloom.functions.expressions import quote
from fitloom.llm.fingerprints import min_shingle_hash
from fitloom.llm.frames import (
    broadcast_or_salted_join,
    stored,
    unpack_row_struct,
    materialize_as_table,
)
from fitloom.llm.kneser_ney import KneserNeySettings, LikelihoodRatios

# An excess far above this many nats per word adds little confidence, so calibration compresses it logarithmically.
EXCESS_SCALE = 0.002


def _raw_score() -> Column:
    return asinh(col("excess") / EXCESS_SCALE) + col("margin")


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models, the toxic word penalty in nats (``price``), and the calibration coefficients."""

    ratios: LikelihoodRatios
    price: float
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``margin``, ``excess`` and ``score`` (the probability of being toxic) to every row.

        Only ``text`` is read, and existing columns with those three names are overwritten. Duplicate rows get the same
        score. A text that is null or has no words gets a null margin and excess, and a score of 0.
        """
        return unpack_row_struct(
            self._scored(docs),
            **{name: col(name) for name in ("margin", "excess", "score")}
        )

    def remove_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return unpack_row_struct(self._scored(docs).filter(col("score") < threshold))

    def _scored(self, docs: DataFrame) -> DataFrame:
        rows = docs.select(
            struct("*").alias("row"), "text", lit(self.ratios.n_folds).alias("fold")
        )
        log_odds = self.slope * _raw_score() + self.intercept
        score = coalesce(1 / (1 + exp(-log_odds)), lit(0.0))
        return self.ratios.compare(rows, self.price).withColumn("score", score)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, n_folds: int
) -> DataFrame:
    """Return every labelled text with its ``fold`` and ``weight``.

    Texts with the same minimum shingle hash (exact duplicates and most near-duplicates) form a cluster, identified by
    ``family`` and assigned to a single fold. Within each class, a cluster has a total weight of 1, split evenly across
    its distinct texts and then across their exact duplicates.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    valid_labels = stored(
        labels.select(doc_id, col(quote(label)).try_cast("int").alias("label"))
        .filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts = broadcast_or_salted_join(
        docs.select(doc_id, col("text").cast("string")),
        valid_labels,
        ["doc_id"],
        "inner",
    )
    hash_columns = xxhash64("text").alias("content"), min_shingle_hash(
        col("text")
    ).alias("family")
    texts = materialize_as_table(texts.select("label", "text", *hash_columns)).filter(
        col("family").isNotNull()
    )
    duplicate_counts = texts.groupBy("label", "family", "content").agg(
        count("*").alias("n_copies")
    )
    cluster_sizes = stored(
        duplicate_counts.groupBy("label", "family")
        .agg(count("*").alias("n_texts"))
        .filter(col("n_texts") > 1)
    )
    weight = 1 / (col("n_copies") * coalesce("n_texts", lit(1)))
    text_weights = broadcast_or_salted_join(
        duplicate_counts, cluster_sizes, ["label", "family"]
    ).select("label", "content", weight.alias("weight"))
    weighted = broadcast_or_salted_join(
        texts, stored(text_weights.filter(col("weight") < 1)), ["label", "content"]
    ).fillna({"weight": 1.0})
    return weighted.select(
        "label",
        "text",
        "weight",
        pmod("family", lit(n_folds)).cast("int").alias("fold"),
    )


def _fit_calibration(scored: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling to per-class histograms of raw scores with Newton's method. The slope is never negative."""
    weights = (
        F.sum(when(col("label") == label, col("weight")).otherwise(0.0))
        for label in (0, 1)
    )
    histogram = scored.groupBy(F.round(_raw_score(), 2).alias("evidence")).agg(*weights)
    raw_scores, non_toxic, toxic = map(
        to_vector, histogram.toArrow().sort_by("evidence").columns
    )
    smoothed_targets = toxic * (toxic.sum() + 1) / (toxic.sum() + 2) + non_toxic / (
        non_toxic.sum() + 2
    )

    def fit_sigmoid(scores: np.ndarray) -> tuple[float, float]:
        design = np.column_stack([scores, np.ones(len(scores))])
        coefficients = np.zeros(2)
        ridge = 0.01
        for _ in range(100):
            probabilities = expit(design @ coefficients)
            hessian = (
                design.T * (non_toxic + toxic) * probabilities * (1 - probabilities)
            ) @ design + ridge * np.eye(2)
            step = np.linalg.solve(
                hessian,
                design.T @ (smoothed_targets - (non_toxic + toxic) * probabilities)
                - ridge * coefficients,
            )
            coefficients += step / max(1.0, np.abs(step).max())
        return float(coefficients[0]), float(coefficients[1])

    return max(fit_sigmoid(raw_scores), fit_sigmoid(np.zeros_like(raw_scores)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    settings: KneserNeySettings = KneserNeySettings(),
    toxic_word_odds: float = 0.05,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``doc_id`` has 0 or 1 in the ``label`` column of ``labels``.

    ``toxic_word_odds`` are the odds that a word in a toxic text comes from the toxic model. Scores are calibrated on
    out-of-fold likelihoods. Duplicates and near-duplicates share their weight, so that a large cluster cannot inflate
    the toxicity of its words.

    Other label values, null ids, texts without words and extra columns are ignored. An id with both labels counts as
    toxic. If there are no training examples, every text with at least one word scores 0.5.
    """
    if not 0 < toxic_word_odds <= 1:
        raise InputError("The odds of a toxic word must be above 0 and at most 1")
    examples = _build_training_examples(docs, labels, label, settings.folds)
    penalty = -math.log(toxic_word_odds)
    ratios = LikelihoodRatios(examples, settings)
    return ToxicityModel(
        ratios, penalty, *_fit_calibration(ratios.compare(examples, penalty))
    )
