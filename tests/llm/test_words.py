from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from fitloom.llm.frames import most_frequent, unpack_row_struct
from fitloom.llm.parcels import deserialize_records, serialize_buckets, to_records
from fitloom.llm.tokenizer import Encoder, default_tokenizer
from fitloom.llm.words import LOWER_CASE, Words, text_slices
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85  　.,!?'×é日😀aZ1",
    "  ",
    "\n\n",
    "'s",
    "longword",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
def test_word_hashes_are_consistent_and_collision_free(texts):
    actual = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in plain.words(text)]
    assert actual.counts.tolist() == [len(plain.words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    text_indices, hashes = Words(pa.array(texts, pa.string()), LOWER_CASE).shingle_sets(
        width
    )
    actual = [set(hashes[text_indices == index]) for index in range(len(texts))]
    expected = [plain.shingles(text, width) for text in texts]
    assert len(hashes) == sum(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@given(TEXTS, st.integers(1, 60))
def test_slices_cover_every_text_once(texts, n_bytes):
    assert [
        text
        for row_slice in text_slices(pa.array(texts, pa.string()), n_bytes)
        for text in texts[row_slice]
    ] == texts


@given(st.lists(st.integers(0, 4)))
def test_serialized_records_round_trip_in_correct_buckets(buckets):
    dtype = np.dtype([("number", "<i8"), ("bucket", "u1")])
    records = to_records(dtype, number=np.arange(len(buckets)), bucket=buckets)
    serialized = pa.table(serialize_buckets(records, np.array(buckets, int)))
    assert sorted(deserialize_records(serialized, dtype).tolist()) == records.tolist()
    for index, bucket in enumerate(serialized["bucket"].to_pylist()):
        assert set(
            deserialize_records(serialized.slice(index, 1), dtype)["bucket"]
        ) == {bucket}


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    path = Path(default_tokenizer()).with_name(request.param)
    return str(path), Encoder(path.read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None)
@given(TEXTS | st.lists(st.text(), min_size=1) | st.just(EDGE_CASE_TEXTS[:6]))
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    path, encoder = tokenizer
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        plain.token_ids(t, 7, path) for t in texts
    ]


def test_most_frequent_returns_exactly_limit_rows(table):
    counts = table("word INT, n BIGINT", enumerate([100, 50, 50, 9, 1, 1, 1]))
    for limit in (0, 2, 3, 6, 7):
        assert sorted(most_frequent(counts, "n", limit)["word"].to_pylist()) == list(
            range(limit)
        )


def test_unpack_row_struct_preserves_special_column_names(table):
    docs = table("`a.b` INT, row STRING, Score INT", [(1, "r", 2)])
    nested_df = docs.select(struct("*").alias("row"), lit(3).alias("other"))
    assert unpack_row_struct(nested_df, score=col("other")).first().asDict() == {
        "a.b": 1,
        "row": "r",
        "score": 3,
    }
