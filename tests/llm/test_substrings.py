import random
from collections import Counter

import pytest

from fitloom.llm.substrings import find_longest_repeats, remove_repeats
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_zipf_words,
    rows_of,
)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    passages = [generate_zipf_words(rng, length) for length in (6, 19, 20, 21, 39, 90)]
    texts = [
        generate_zipf_words(rng, rng.randint(0, 30))
        + apply_random_edits(rng, rng.choice(passages), rng.randint(0, 1))
        * rng.randint(0, 2)
        for _ in range(150)
    ]
    texts += [generate_zipf_words(rng, 200, n_distinct=2) for _ in range(10)]
    return rows_of([" ".join(words) for words in texts] + EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    ("window", "seed_length", "waves"), [(20, 5, 2), (7, 2, 1), (3, 5, 3)]
)
def test_substring_deduplication_matches_brute_force(
    documents, rows, window, seed_length, waves
):
    texts = {doc_id: text for doc_id, text, _ in rows}
    expected = plain.remove_duplicate_spans(texts, window)
    actual = remove_repeats(documents(rows), window, seed_length, waves).collect()
    assert len(actual) == len(rows)
    for row in actual:
        n_words = len(plain.words(texts[row.doc_id]))
        assert plain.words(row.text) == expected[row.doc_id]
        assert (row.n_words, row.n_removed) == (
            n_words,
            n_words - len(expected[row.doc_id]),
        )
        assert row.n_removed or row.text == texts[row.doc_id]


def test_window_length_doubles_until_no_duplicates_remain(documents, rows):
    rows, expected = rows[:160], {}
    for length in (5, 10, 20, 40, 80, 160, 320):
        ngrams_by_id = {
            doc_id: plain.ngrams(plain.words(text), length) for doc_id, text, _ in rows
        }
        counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
        expected |= {
            doc_id: length
            for doc_id, ngrams in ngrams_by_id.items()
            if any(counts[ngram] > 1 for ngram in ngrams)
        }
    assert dict(find_longest_repeats(documents(rows), waves=1).collect()) == expected


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(
    documents, salted_joins
):
    rows = [
        (1, "a b c d", "x"),
        (1, "a b c d", "x"),
        (1, "q r s t", None),
        (None, "é\n a b  c\td\n\nü", None),
    ]
    docs = documents(rows).selectExpr("*", "5 AS spans", "6 AS N_WORDS")
    actual = remove_repeats(docs, window=4, seed_length=2).drop("removed_spans")
    assert Counter(actual.collect()) == Counter(
        [(*row, 5, 4, 0) for row in rows[:3]] + [(None, "é\n ü", None, 5, 6, 4)]
    )


def test_handles_input_without_duplicates(documents):
    assert remove_repeats(documents([])).count() == 0
    assert remove_repeats(documents([(1, "a b", None)])).select(
        "text", "n_removed"
    ).collect() == [("a b", 0)]
