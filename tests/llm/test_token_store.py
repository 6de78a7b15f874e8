import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from fitloom.llm.token_store import StorageLayout, TokenStore
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_zipf_words, rows_of

ROWS = rows_of(
    [
        " ".join(generate_zipf_words(random.Random(seed), 30, 200))
        for seed in range(2000)
    ]
    + EDGE_CASE_TEXTS
)
ROWS += [ROWS[-1], (None, "no id", None)]
TOKEN_IDS = [plain.token_ids(text, 0) for _, text, _ in ROWS]
ENCODINGS = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}


@pytest.fixture(scope="module", params=ENCODINGS)
def store(request, spark, documents, tmp_path_factory):
    layout = StorageLayout(request.param, row_group_bytes=10_000, page_documents=16)
    store = TokenStore(spark, str(tmp_path_factory.mktemp("stores") / request.param))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        return store.write(documents(ROWS).selectExpr("*", "1 AS shard"), 0, layout)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_documents_round_trip_in_order(store):
    expected = [
        (row[0], start, len(ids), ids)
        for row, ids, start in zip(
            ROWS, TOKEN_IDS, [0, *accumulate(map(len, TOKEN_IDS))]
        )
    ]
    assert store.documents().orderBy("start").collect() == expected
    assert store.manifest().count() > 1


@pytest.mark.parametrize(
    ("start", "stop"), [(0, 1), (1234, 90_000), (50, 50), (10**9, 10**9 + 5)]
)
def test_reads_arbitrary_token_ranges(store, start, stop):
    parts = store.token_range(start, stop).orderBy("start").collect()
    assert [token for part in parts for token in part.ids] == [
        token for ids in TOKEN_IDS for token in ids
    ][start:stop]


def test_parquet_files_use_configured_layout(store):
    footers = [
        pq.ParquetFile(path).metadata
        for path in Path(store.path, "tokens").glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    assert all(
        group.column(0).has_column_index and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(
        ENCODINGS[Path(store.path).name] in group.column(4).encodings
        for group in row_groups
    )


def test_metadata_lookup_uses_predicate_pushdown_and_column_pruning(store, capsys):
    store.documents().filter("doc_id = 30").select("start", "n_tokens").explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,30)" in plan and "ids:array" not in plan


def test_handles_empty_store_and_rejects_overwrite(spark, documents, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store")).write(documents([]), 0)
    assert store.documents().count() == store.token_range(0, 9).count() == 0
    with pytest.raises(AnalysisException):
        store.write(documents([]), 0)


def test_documents_with_same_id_are_ordered_by_text_hash(spark, documents, tmp_path):
    docs = documents([(1, f"text {index}", None) for index in range(9)])
    stored = (
        TokenStore(spark, str(tmp_path / "store"))
        .write(docs, 0)
        .documents()
        .orderBy("start")
        .collect()
    )
    sorted_by_hash = docs.orderBy(xxhash64("text")).collect()
    assert [row.ids for row in stored] == [
        plain.token_ids(row.text, 0) for row in sorted_by_hash
    ]
