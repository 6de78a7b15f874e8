import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.llm import recurrent
from fitloom.llm.language_model import (
    RecurrentSettings,
    score_documents,
    plan_training_rounds,
)
from fitloom.llm.recurrent import END, Network, log_likelihoods
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_zipf_words, rows_of

# Low limits exercise multiple shards and rounds, shared units, and words outside the broadcast vocabulary.
SETTINGS = RecurrentSettings(
    n_classes=8, class_size=8, n_shared_units=16, shard_tokens=8000, max_listed_words=90
)


def random_network() -> Network:
    initial_network = Network.initial(np.arange(1.0, 13), n_classes=3, width=4, seed=0)
    return initial_network.shaped(
        np.random.default_rng(1).normal(0, 0.6, initial_network.flat().shape)
    )


def reference_sequence_score(network: Network, units) -> float:
    def log_softmax(weights: np.ndarray) -> np.ndarray:
        logits = weights @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    state, log_likelihood = np.zeros(4), 0.0
    for prev_unit, unit in zip([END, *units], units):
        input_proj = np.split(
            network.from_input @ network.embedding[prev_unit] + network.gate_bias[:, 0],
            3,
        )
        hidden_proj = np.split(network.from_state @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        log_likelihood += (
            log_softmax(network.to_class)[unit // 4]
            + log_softmax(network.to_member[unit // 4])[unit % 4]
        )
    return log_likelihood


@pytest.mark.parametrize("at_once", [1, 7, 4096])
def test_hidden_state_is_preserved_across_windows(monkeypatch, at_once):
    monkeypatch.setattr(recurrent, "PREDICTIONS_AT_ONCE", at_once)
    network = random_network()
    rng = np.random.default_rng(2)
    sequences = [[*rng.integers(1, 12, length), END] for length in (0, 90, 3, 0, 17)]
    actual = log_likelihoods(
        network, np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    )
    np.testing.assert_allclose(
        actual, [reference_sequence_score(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(3)
    inputs, targets = rng.integers(0, 12, (2, 6, 5))
    mask = rng.random((6, 5)) < 0.8
    state = rng.normal(0, 0.5, (4, 5))

    def loss(weights: np.ndarray) -> float:
        perturbed = network.shaped(weights)
        return -perturbed.log_probabilities(
            perturbed.read(inputs, state), targets, mask
        ).sum()

    weights = network.flat()
    numerical_grad = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, targets, mask, state)[0].flat(),
        numerical_grad,
        atol=1e-6,
    )


@pytest.mark.parametrize("n_shards", [0, 1, 2, 9, 1000])
def test_training_rounds_cover_each_shard_once(n_shards):
    assert [
        shard for span in plan_training_rounds(n_shards) for shard in range(*span)
    ] == list(range(n_shards))


@pytest.fixture(scope="module")
def rows():
    """Generate documents in two languages so a recurrent model can outperform the unigram baseline."""
    rng = random.Random(0)
    texts = [
        " ".join(
            generate_zipf_words(
                rng, 150, 300, stem=rng.choice(["Ka", "ka", "mu", "mu"])
            )
        )
        for _ in range(200)
    ]
    base_rows = rows_of(texts + EDGE_CASE_TEXTS)
    return [*base_rows, base_rows[1], (None, "no id", None)]


@pytest.fixture(scope="module")
def scores(documents, rows):
    return score_documents(
        documents(rows).withColumn("draw", lit(1)), col("doc_id") % 5 != 0, SETTINGS
    ).collect()


def test_counts_and_base_scores_are_exact(rows, scores):
    def tokenize(text: str | None) -> list:
        return [*plain.words(text, lower=True), None]

    counts = Counter(
        token
        for doc_id, text, _ in rows
        if doc_id is not None and doc_id % 5
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    tokens_by_id = {doc_id: tokenize(text) for doc_id, text, _ in rows}
    assert Counter(row.doc_id for row in scores) == Counter(row[0] for row in rows)
    for row in scores:
        freqs = [counts[token] for token in tokens_by_id[row.doc_id]]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(freqs),
            np.count_nonzero(freqs),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((freq + 0.1) / smoothed_total) for freq in freqs)
        )
        assert -math.inf < row.score < 0


def test_held_out_gain_over_unigram_baseline_is_about_one_bit_per_token(scores):
    held_out = [row for row in scores if not row.training and row.n_tokens == 151]
    gain = sum(row.score - row.base_score for row in held_out) / (151 * len(held_out))
    assert 0.7 < gain / math.log10(2) < 1.3


def test_scores_are_independent_of_partitioning_and_broadcast_limit(
    documents, rows, scores
):
    settings = replace(SETTINGS, max_listed_words=10**6)
    actual = score_documents(
        documents(rows[::-1]).coalesce(1), col("doc_id") % 5 != 0, settings
    ).collect()
    assert {r.doc_id: r.score for r in actual} == pytest.approx(
        {r.doc_id: r.score for r in scores}, rel=1e-4
    )


def test_handles_empty_training_set(documents):
    assert score_documents(documents([]), settings=SETTINGS).count() == 0
    (row,) = score_documents(documents([(1, "a b", None)]), False, SETTINGS).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (
        3,
        0,
        0,
    ) and -10 < row.score < 0
