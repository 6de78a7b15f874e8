"""Predefined ``(spark, data_dir) -> DataFrame`` jobs over the ``documents`` and ``labels`` tables.

Each job reports on every document, with checksums in place of texts and token ids, so that runs can be compared.
"""

import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from fitloom.cluster import repartition_if_small
from fitloom.functions.arrays import map_batches, to_vector
from fitloom.llm.language_model import score_documents
from fitloom.llm.line_frequency import STATISTICS, flag_boilerplate
from fitloom.llm.mixing import plan_mix
from fitloom.llm.packing import pack_documents, explode_pieces
from fitloom.llm.secret_scan import KNOWN_SECRETS, RANDOM, fit_secret_scanner
from fitloom.llm.similarity.join import find_similar_groups
from fitloom.llm.similarity.sets import Similarity
from fitloom.llm.substrings import remove_repeats
from fitloom.llm.token_store import TokenStore
from fitloom.llm.toxicity import fit_toxicity
from fitloom.llm.words import WHITE_SPACE
from fitloom.operators.ranking import number_rows
from fitloom.sources.workspace import Workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TOXIC_THRESHOLD = 0.7
PACKING_END_ID = 1
STORE_END_ID = 0

# On-disk text size needed to keep one core busy. Smaller tables are first repartitioned across all cores.
TEXT_BYTES_PER_CORE = 4 * 2**20


def toxicity_hold_out() -> Column:
    """Return a predicate for the third of the documents held out from training to evaluate the model."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def rotating_weights(sources: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to sources ordered by name, nulls last."""
    numbered = number_rows(sources, [sources["source"].asc_nulls_last()]).rows
    return numbered.withColumn("weight", col("position") % 3 + 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass the minimum length, repetition and boilerplate filters."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return flag_boilerplate(docs, host="source").select(
        "doc_id",
        *STATISTICS,
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a recurrent model trained on 90% of the documents."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    scores = score_documents(
        docs, training=crc32(col("doc_id").cast("string")) % 10 != 0
    )
    return scores.withColumn("training", ~col("training")).withColumnRenamed(
        "training", "held_out"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~toxicity_hold_out()))
    return model.score(docs).select(
        "doc_id",
        toxicity_hold_out().alias("held_out"),
        "score",
        (col("score") >= TOXIC_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a corpus-sized mix, with at most three copies of each."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    plan = plan_mix(docs, rotating_weights, share=1.0, max_copies=3)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that are connected by a Jaccard similarity of 0.9 or more between three-word shingles."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    return find_similar_groups(docs, Similarity(width=3, threshold=0.9))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences of 128, 512 and 2,048 tokens, and report each piece's position."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    pieces = explode_pieces(pack_documents(docs, PACKING_END_ID))
    placement_cols = (
        "doc_tokens",
        "sequence_id",
        "offset",
        "tier",
        "step_id",
        "replica",
    )
    return pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), *placement_cols
    )


def _with_checksums(batches):
    for batch in batches:
        ids = to_vector(batch["ids"].flatten())
        offsets = np.append(0, np.cumsum(to_vector(batch["ids"].value_lengths())))
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store, then read them back to report each document's offset, length and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    store = TokenStore(spark, Workspace.fresh(spark, "stored_tokens").root)
    tokenized_docs = store.write(docs, STORE_END_ID).documents()
    return map_batches(
        tokenized_docs,
        _with_checksums,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word passages; report words removed per document and a checksum of the rest."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )
    deduplicated = remove_repeats(docs.select("doc_id", "text"), window=20)
    whitespace_pattern = rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]"
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), whitespace_pattern, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials and random-looking strings in each document, with a checksum of the pattern-matched spans."""
    docs = repartition_if_small(
        spark.read.parquet(f"{data_dir}/documents.parquet"), TEXT_BYTES_PER_CORE
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    scanned = fit_secret_scanner(docs).scan(docs.select("doc_id", "text"))
    return scanned.select(
        "doc_id",
        *(count_spans(rule.kind) for rule in KNOWN_SECRETS),
        sha2(
            serialize_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM)),
            256,
        ).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        count_spans(RANDOM),
    )
