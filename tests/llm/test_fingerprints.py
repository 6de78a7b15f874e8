import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from fitloom.errors import InputError
from fitloom.llm.fingerprints import (
    ScaledSketch,
    sketch_to_hex,
    containment,
    jaccard_similarity,
)
from fitloom.llm.words import LOWER_CASE, Words
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_zipf_words, rows_of

BOOK = generate_zipf_words(random.Random(0), 40_000)


def compare(table, sketch: ScaledSketch, pairs) -> list:
    a, b = sketch.of("a"), sketch.of("b")
    return (
        table("a STRING, b STRING", pairs)
        .select(containment(a, b), jaccard_similarity(a, b))
        .collect()
    )


def test_sketch_contains_exactly_the_hashes_below_threshold(documents):
    text = " ".join(BOOK)
    _, hashes = Words(pa.array([text]), LOWER_CASE).shingle_sets(5)
    (actual,) = documents([(1, text, None)]).select(ScaledSketch(16).of()).first()
    assert actual == [value for value in hashes.tolist() if value + 2**63 < 2**60]
    assert len(actual) == pytest.approx(len(plain.shingles(text, 5)) / 16, rel=0.1)


def test_estimates_containment_for_texts_of_very_different_lengths(table):
    book, excerpt = " ".join(BOOK), BOOK[5000:5800]
    half_overlapping = excerpt + generate_zipf_words(random.Random(1), 800, stem="v")
    full_match, half_match = compare(
        table,
        ScaledSketch(),
        [(" ".join(excerpt), book), (" ".join(half_overlapping), book)],
    )
    assert full_match[0] == 1 and full_match[1] < 0.04
    assert half_match[0] == pytest.approx(0.5, abs=0.1)


def test_estimates_are_exact_at_scale_one(table):
    a = " ".join(BOOK[:90])
    b = " ".join(BOOK[50:300]).upper()
    shingles_a = plain.shingles(a, 3)
    shingles_b = plain.shingles(b, 3)
    n_shared = len(shingles_a & shingles_b)
    assert compare(table, ScaledSketch(1, 3), [(a, b)]) == [
        (n_shared / len(shingles_a), n_shared / len(shingles_a | shingles_b))
    ]


def test_merged_sketches_match_full_text_sketch(table):
    sketch = ScaledSketch()
    halves = " ".join(BOOK[:1004]), " ".join(BOOK[1000:2000])
    texts_df = table(
        "a STRING, b STRING, whole STRING", [(*halves, " ".join(BOOK[:2000]))]
    )
    merged, expected = texts_df.select(
        sketch.merge(sketch.of("a"), sketch.of("b")), sketch.of("whole")
    ).first()
    parts_df = table(
        "source STRING, text STRING", [(None, half) for half in halves]
    ).withColumn("sketch", sketch.of())
    assert (
        merged
        == expected
        == sorted(
            row.hash for row in sketch.merge_groups(parts_df, ["source"]).collect()
        )
    )


def test_verbatim_excerpt_containment_is_one_or_null(table):
    book = " ".join(BOOK[:3000])
    excerpts = [
        " ".join(BOOK[start : start + length])
        for start in range(0, 2900, 20)
        for length in (1, 4, 5, 12)
    ]
    estimates = compare(
        table, ScaledSketch(), [(excerpt, book) for excerpt in excerpts]
    )
    assert {containment_score for containment_score, _ in estimates} == {None, 1}


def test_estimates_match_exact_values_on_sampled_shingles(table):
    texts = [" ".join(BOOK[:400]), " ".join(BOOK[250:900])]
    shingles_a, shingles_b = (plain.shingles(text, 5) for text in texts)
    shingles_df = table(
        "text STRING", [(" ".join(shingle),) for shingle in shingles_a | shingles_b]
    )
    sampled = {
        tuple(row.text.split())
        for row in shingles_df.filter(size(ScaledSketch().of()) == 1).collect()
    }
    n_shared = len(shingles_a & shingles_b & sampled)
    assert compare(table, ScaledSketch(), [texts]) == [
        (n_shared / len(shingles_a & sampled), n_shared / len(sampled))
    ]


def test_handles_edge_case_texts(documents, table):
    sketches = dict(
        documents(rows_of(EDGE_CASE_TEXTS * 2))
        .select("text", sketch_to_hex(ScaledSketch(1).of()))
        .distinct()
        .collect()
    )
    assert [text for text in EDGE_CASE_TEXTS if sketches[text]] == [
        text for text in EDGE_CASE_TEXTS if len(plain.words(text)) >= 5
    ]
    pairs = [(None, ""), ("a", None), ("a", "A")]
    assert compare(table, ScaledSketch(1, 1), pairs) == [(None, None), (0, 0), (1, 1)]
    assert documents([]).select(size(ScaledSketch().of())).collect() == []


def test_merge_groups_supports_group_key_named_hash(table):
    sketches_df = table(
        "hash STRING, sketch ARRAY<BIGINT>",
        [("a", [-(2**63)]), ("a", [-(2**63)]), ("b", None)],
    )
    assert ScaledSketch().merge_groups(sketches_df, ["hash"]).select(
        "hash", "hash_"
    ).collect() == [("a", -(2**63))]


def test_rejects_scale_below_one():
    with pytest.raises(InputError):
        ScaledSketch(scale=0)
