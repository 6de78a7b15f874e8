"""Test the built-in jobs and corpus pipeline against reference implementations on the project's documents table."""

import hashlib
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, cycle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.llm.line_frequency import STATISTICS
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS

TABLES = "sf0.01"


def parametrize_job(job):
    return pytest.mark.parametrize("job", [job], ids=[job.__name__])


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def texts_in(path) -> dict[int, str | None]:
    docs = pd.read_parquet(path).sort_values("doc_id")
    return {
        doc_id: text if isinstance(text, str) else None
        for doc_id, text in zip(docs.doc_id, docs.text)
    }


@pytest.fixture(scope="module")
def texts(data_dir):
    return texts_in(f"{data_dir}/documents.parquet")


@pytest.fixture
def found(result, texts):
    result_pdf = result.to_pandas().sort_values("doc_id")
    assert result_pdf.doc_id.unique().tolist() == list(texts)
    return result_pdf


@parametrize_job(jobs.document_quality)
def test_document_quality(found, texts):
    assert list(map(tuple, found[list(STATISTICS)].values)) == [
        plain.text_statistics(text) for text in texts.values()
    ]
    assert found.base_failed.equals(
        (found.n_words < 50) | (2 * found.n_repeat_words > found.n_words)
    )
    assert (
        not found.kept[found.base_failed].any()
        and found.kept[~found.base_failed].mean() > 0.95
    )
    assert found.n_removed_lines.any()


@parametrize_job(jobs.language_model_scores)
def test_language_model_beats_unigram_baseline_on_held_out_texts(found):
    assert found.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in found.doc_id
    ]
    held_out = found[found.held_out]
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2


@parametrize_job(jobs.toxicity_scores)
def test_toxicity_on_held_out_labels(found, data_dir):
    assert found.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in found.doc_id
    ]
    labelled = found[found.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    positive_rates = labelled.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.75


@parametrize_job(jobs.source_mix)
def test_source_mix_meets_targets(found):
    sources = found.groupby("source").agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "first"),
        taken=("taken", "sum"),
    )
    target_per_weight = [
        row.target / w
        for row, w in zip(sources.itertuples(), cycle([1, 2, 3]))
        if row.target < 3 * row.size
    ]
    assert np.ptp(target_per_weight) < 1e-6 and sources.target.sum() == pytest.approx(
        found["size"].sum()
    )
    assert (abs(sources.taken - sources.target) <= sources.longest / 2).all() and (
        found.copies <= 3
    ).all()


@parametrize_job(jobs.near_duplicate_groups)
def test_near_duplicates(found, texts):
    assert dict(zip(found.doc_id, found.component_id)) == plain.components(
        texts, plain.links(texts, 3, "0.9")
    )


@parametrize_job(jobs.packed_pieces)
def test_sequence_packing(found, texts):
    tokens_by_doc = {doc_id: plain.token_ids(text, 1) for doc_id, text in texts.items()}
    assert found.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()
    }
    for chunk in found.itertuples():
        ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            checksum(ids[chunk.start :][: chunk.length]),
            len(ids),
        )
    assert found.length.sum() > 0.99 * found.groupby("sequence_id").tier.first().sum()


@parametrize_job(jobs.stored_tokens)
def test_stored_tokens(found, texts):
    doc_tokens = [plain.token_ids(text, 0) for text in texts.values()]
    expected = [
        [start, len(ids), checksum(ids)]
        for start, ids in zip([0, *accumulate(map(len, doc_tokens))], doc_tokens)
    ]
    assert found[["start", "n_tokens", "ids_crc32"]].values.tolist() == expected


@parametrize_job(jobs.repeated_passages)
def test_repeated_passages(found, texts):
    expected = plain.remove_duplicate_spans(texts, 20).values()
    assert found.kept_sha256.tolist() == [
        hashlib.sha256(" ".join(words).encode()).hexdigest() for words in expected
    ]
    assert (found.n_words - found.n_removed).tolist() == list(map(len, expected))


@parametrize_job(jobs.secret_spans)
def test_secret_spans(found, texts):
    for row, spans in zip(found.itertuples(), map(plain.known_secrets, texts.values())):
        expected_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, *_ in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(","))
    assert found.n_assign.any() and (found.n_random > 0).mean() < 0.005


def test_each_pipeline_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    docs = pd.read_parquet(f"{data_dir}/documents.parquet")
    edge_cases = pd.DataFrame(
        {
            "doc_id": range(-len(EDGE_CASE_TEXTS), 0),
            "text": EDGE_CASE_TEXTS,
            "n_chars": 0,
        }
    )
    docs = pd.concat([docs, edge_cases, docs[:5]]).assign(n_removed="mine", row=1)
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    labels.to_parquet(tmp_path / "labels.parquet")

    chunks_df = corpus_pipeline.run(spark, str(tmp_path))
    stage_dirs = [
        Path(urlparse(chunks_df.inputFiles()[0]).path).parents[1] / name
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(
        list(pd.read_parquet(stage_dir)) == list(docs) for stage_dir in stage_dirs[:-1]
    )
    non_toxic, doc_deduped, span_deduped, mixed = map(texts_in, stage_dirs[:-1])

    retention_rates = labels.doc_id.isin(non_toxic).groupby(labels.toxic).mean()
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.35
    component_ids = plain.components(non_toxic, plain.links(non_toxic, 5, "0.8"))
    assert sorted(pd.read_parquet(stage_dirs[1]).doc_id) == sorted(
        set(component_ids.values())
    )
    expected_words = {
        doc_id: w
        for doc_id, w in plain.remove_duplicate_spans(doc_deduped, 20).items()
        if w or not plain.words(doc_deduped[doc_id])
    }
    assert {
        doc_id: plain.words(text) for doc_id, text in span_deduped.items()
    } == expected_words
    copy_counts = Counter(pd.read_parquet(stage_dirs[3]).doc_id)
    assert mixed.items() < span_deduped.items() and max(copy_counts.values()) > 1
    packed = defaultdict(Counter)
    for chunk in chunks_df.collect():
        packed[chunk.doc_id].update(
            enumerate(np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start)
        )
    assert packed == {
        doc_id: dict.fromkeys(enumerate(plain.token_ids(mixed[doc_id], 1)), n)
        for doc_id, n in copy_counts.items()
    }


def test_remove_repeated_passages_requires_only_id_and_text_columns(spark, table):
    passage = " ".join(f"w{i}" for i in range(20))
    docs_df = table(
        "doc_id BIGINT, text STRING",
        [(1, passage), (2, passage), (3, f"new {passage}"), (4, None)],
    )
    deduped_df = corpus_pipeline.remove_repeated_passages(spark, docs_df, "")
    actual = [
        (doc_id, text and text.strip()) for doc_id, text in sorted(deduped_df.collect())
    ]
    assert actual == [(1, passage), (3, "new"), (4, None)]


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{data_dir}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
