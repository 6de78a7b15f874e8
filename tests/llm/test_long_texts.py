"""Tests using a synthetic text larger than the per-task slice size, plus a near-duplicate and a short text."""

import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import size

from fitloom.llm.fingerprints import ScaledSketch
from fitloom.llm.line_frequency import flag_boilerplate
from fitloom.llm.mixing import plan_mix
from fitloom.llm.similarity.join import find_similar_groups
from fitloom.llm.spelling import count_words, extract_words
from fitloom.llm.substrings import remove_repeats
from fitloom.llm.words import SLICE_BYTES

N_WORDS = 42_000
WORDS = random.Random(0).choices(
    [a * 50 + b * 50 for a, b in product("ghijklmnopqrstuv", repeat=2)], k=N_WORDS
)
LONG_TEXT = " ".join(WORDS)
SECRET_SUFFIX = " token = madeUpForTheTest"


@pytest.fixture(scope="module")
def docs(documents):
    assert len(LONG_TEXT) > SLICE_BYTES
    return documents(
        [(1, LONG_TEXT, None), (2, LONG_TEXT + SECRET_SUFFIX, None), (3, "short", None)]
    ).checkpoint()


def collect_ordered_by_id(df, column) -> list:
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def test_counts_every_word(docs):
    n_words = [N_WORDS, N_WORDS + 3, 1]
    assert (
        collect_ordered_by_id(flag_boilerplate(docs), "n_words")
        == collect_ordered_by_id(plan_mix(docs, {None: 1}), "size")
        == n_words
    )
    assert collect_ordered_by_id(docs, size(ScaledSketch(1, 1).of())) == [
        len(set(WORDS)),
        len(set(WORDS)) + 3,
        1,
    ]
    assert dict(count_words(extract_words(docs)).collect()) == Counter(WORDS * 2)


def test_detects_near_duplicate(docs):
    assert collect_ordered_by_id(find_similar_groups(docs), "component_id") == [1, 1, 3]
    assert collect_ordered_by_id(remove_repeats(docs, window=20), "n_removed") == [
        0,
        N_WORDS,
        0,
    ]
