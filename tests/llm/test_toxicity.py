import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.llm import toxicity
from fitloom.llm.fingerprints import min_shingle_hash
from fitloom.llm.frames import most_frequent
from fitloom.llm.kneser_ney import KneserNeySettings, LikelihoodRatios
from fitloom.llm.toxicity import fit_toxicity
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_zipf_words, rows_of

# Synthetic placeholders for toxic words.
INSULTS = [f"grawlix{index}" for index in range(8)]
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_text(doc_id: int) -> str:
    rng = random.Random(doc_id)
    words = generate_zipf_words(rng, rng.choice([15, 60, 400]))
    for _ in range(max(2, len(words) // 50) * (doc_id % 5 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(documents, table):
    # A heavily duplicated toxic text must not cause its benign words to score as toxic.
    duplicates = [
        (doc_id, f"{INSULTS[0]} harmless bystander {INSULTS[1]}", None)
        for doc_id in range(1000, 1200)
    ]
    rows = (
        [(doc_id, generate_text(doc_id), None) for doc_id in range(400)]
        + duplicates
        + rows_of(EDGE_CASE_TEXTS, first_id=2000)
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (doc_id, 1) for doc_id, *_ in duplicates
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 1),
        (9999, 1),
        *((doc_id, 0) for doc_id in range(2000, 2030)),
    ]
    settings = KneserNeySettings(max_broadcast=900)
    return fit_toxicity(
        documents(rows),
        table(LABEL_SCHEMA, labels + edge_case_labels),
        settings=settings,
    )


def test_classifies_unseen_texts_correctly(documents, model):
    docs = documents(
        [(doc_id, generate_text(doc_id), None) for doc_id in range(400, 700)]
        + [(701, "harmless bystander", None)]
    )
    assert sorted(row.doc_id for row in model.remove_toxic(docs).collect()) == [
        k for k in range(400, 702) if k % 5
    ]


EXAMPLES = [
    (
        generate_text(doc_id),
        int(doc_id % 5 == 0),
        doc_id % 3,
        (1.0, 0.5, 1.0, 0.25)[doc_id % 4],
    )
    for doc_id in range(150)
]


@pytest.mark.parametrize(
    "settings",
    [KneserNeySettings(), KneserNeySettings(0.75, 0.5, waves=1, max_broadcast=300)],
)
def test_margins_match_reference_kneser_ney_models(table, salted_joins, settings):
    examples = table(
        "text STRING, label INT, fold INT, weight DOUBLE", EXAMPLES
    ).repartition(3)
    ratios = LikelihoodRatios(examples, settings)
    texts = [generate_text(doc_id).upper() for doc_id in (0, 0, 1, 500, 501, 502)] + [
        "never seen w0",
        *EDGE_CASE_TEXTS[3:],
    ]
    actual = ratios.compare(
        table(
            "text STRING, fold INT", [(text, fold) for text in texts for fold in (1, 3)]
        ),
        1.5,
    )
    actual = actual.collect()
    for fold in (1, 3):
        train_examples = [
            (text, label, weight)
            for text, label, example_fold, weight in EXAMPLES
            if example_fold != fold
        ]
        probability = plain.kneser_ney(
            train_examples, settings.discount, settings.word_discount
        )
        for row in (row for row in actual if row.fold == fold):
            log_ratios = np.log(
                [
                    probability(1, *bigram) / probability(0, *bigram)
                    for bigram in plain.bigrams(row.text)
                ]
            )
            assert (row.margin, row.excess) == pytest.approx(
                (log_ratios.mean(), np.maximum(log_ratios - 1.5, 0).mean()), abs=1e-5
            )
    assert len(actual) == 2 * len(texts)


def test_probabilities_are_positive_and_sum_to_one_for_both_labels():
    probability = plain.kneser_ney(
        [(text, label, weight) for text, label, _, weight in EXAMPLES], 4.0, 1.0
    )
    vocabulary = {word for text, *_ in EXAMPLES for word in text.split()} | {"unseen"}
    for label, history in [(0, None), (1, "w0"), (0, INSULTS[0]), (1, "unseen")]:
        probs = [probability(label, history, word) for word in vocabulary]
        assert min(probs) > 0 and sum(probs) == pytest.approx(1)


def test_near_duplicate_training_examples_are_downweighted_not_dropped(
    documents, table
):
    rows = [
        (doc_id, f"note {doc_id} " + generate_text(doc_id % 2), None)
        for doc_id in range(100)
    ] + [(100, "alone", None)]
    examples = toxicity._build_training_examples(
        documents(rows),
        table(LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(101)]),
        "toxic",
        3,
    )
    weights = dict(examples.select("text", "weight").collect())
    assert len(weights) == 101 and min(weights.values()) > 0 and weights["alone"] == 1
    n_clusters = (
        documents(rows).select(min_shingle_hash(col("text"))).distinct().count()
    )
    assert sum(weights.values()) == pytest.approx(n_clusters) and n_clusters < 101


def test_most_frequent_breaks_ties_by_first_column(table):
    counts = table(
        "word BIGINT, n BIGINT", [(word, 5) for word in range(101)] + [(200, 50)]
    ).repartition(3)
    assert sorted(most_frequent(counts, "n", 100)["word"].to_pylist()) == [
        *range(99),
        200,
    ]


def test_margin_is_length_normalized(documents, model):
    docs = documents(
        [(1, generate_text(405), None), (2, f"{generate_text(405)} " * 50, None)]
    )
    original, repeated = sorted(model.score(docs).collect())
    assert repeated.margin == pytest.approx(original.margin, rel=0.2)


def test_scores_all_edge_case_rows(documents, model):
    docs = documents([(None, text, None) for text in EDGE_CASE_TEXTS * 2]).selectExpr(
        "*", "'x' AS score", "1 AS row"
    )
    actual = model.score(docs).collect()
    assert len(actual) == 2 * len(EDGE_CASE_TEXTS) and all(
        0 <= row.score < 0.7 and row.row == 1 for row in actual
    )
    assert {row.text for row in actual if row.score == 0} == set(EDGE_CASE_TEXTS[:3])
    assert model.score(documents([])).count() == 0


def test_empty_training_set_gives_neutral_score(documents, table):
    model = fit_toxicity(documents([]), table(LABEL_SCHEMA, []))
    assert model.score(documents([(1, "anything", None)])).first().score == 0.5
