"""Store token ids as Parquet list columns that support selective reads.

A store is a directory with two tables. ``tokens`` has one row per document, range-partitioned into shards by
``doc_id``. ``manifest`` has one row per shard and is written last, so its presence marks the store as complete. Row
groups and pages are small, and Parquet page indexes record their value ranges: reads by id or token position decode
only the pages they need, and metadata reads never scan the token ids.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    xxhash64,
)

from fitloom.errors import require_choice
from fitloom.functions.arrays import map_batches
from fitloom.llm.frames import broadcast_or_salted_join, iter_text_batches
from fitloom.llm.tokenizer import make_encode_function
from fitloom.operators.ranking import with_running_totals

ENCODINGS = ("dictionary", "delta")

_TOKEN_SCHEMA = (
    "doc_id BIGINT, shard INT, shard_offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout options. ``encoding`` applies to the token ids; the sorted metadata is always delta-encoded."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 2**20
    page_documents: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        use_dictionary = (
            require_choice("encoding", self.encoding, ENCODINGS) == "dictionary"
        )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integer columns that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store in the directory ``path``. Positions are corpus-wide token offsets in ``doc_id`` order."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
        tokenizer_file: str | None = None,
    ) -> "TokenStore":
        """Tokenize every row, append ``end_id`` and write the store, which must not already exist.

        Null or empty texts encode to just ``end_id``. Duplicate rows are preserved; rows sharing an id are ordered by
        text hash, and null ids sort last. Empty input produces an empty store, and other columns are ignored.
        """
        encode = make_encode_function(self.spark, tokenizer_file, end_id)

        def encode_partition(batches):
            shard = TaskContext.get().partitionId()
            shard_offset = 0
            for batch in iter_text_batches(batches):
                ids, offsets = encode(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), ids.view(np.int32)
                    ),
                }
                yield pa.record_batch(columns)
                shard_offset += len(ids)

        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
        texts = docs.select(
            col("doc_id").cast("long").alias("doc_id"),
            coalesce(col("text").cast("string"), lit("")).alias("text"),
        )
        texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        map_batches(texts, encode_partition, _TOKEN_SCHEMA).write.options(
            **layout.writer_options()
        ).parquet(f"{self.path}/tokens")

        tokens = self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")
        shards = tokens.groupBy("shard").agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        manifest = with_running_totals(shards, [], "shard", ["shard_tokens"]).select(
            *shards.columns,
            (col("shard_tokens_so_far") - col("shard_tokens")).alias("shard_start"),
        )
        manifest.write.parquet(f"{self.path}/manifest")
        return self

    def manifest(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed(
            self.spark.read.schema(_TOKEN_SCHEMA).parquet(f"{self.path}/tokens")
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the document slices in the token range ``[start, stop)``."""
        shard = col("shard")
        shard_start = col("shard_start")
        shards = self.manifest().filter(
            (shard_start < stop) & (shard_start + col("shard_tokens") > start)
        )
        first_shard, last_shard, last_shard_start = shards.agg(
            F.min(shard), F.max(shard), F.max(shard_start)
        ).first()
        predicate = lit(False)
        if first_shard is not None and start < stop:
            predicate = shard.between(first_shard, last_shard) & (
                (shard < last_shard) | (col("shard_offset") < stop - last_shard_start)
            )
        tokens = (
            self.spark.read.schema(_TOKEN_SCHEMA)
            .parquet(f"{self.path}/tokens")
            .filter(predicate)
        )
        slice_start = greatest("start", lit(start))
        doc_end = col("start") + col("n_tokens")
        offset = (slice_start - col("start")).cast("int")
        length = (least(doc_end, lit(stop)) - slice_start).cast("int")
        overlapping = self._placed(tokens).filter(doc_end > start)
        return overlapping.select(
            "doc_id",
            slice_start.alias("start"),
            F.slice("ids", offset + 1, length).alias("ids"),
        )

    def _placed(self, tokens: DataFrame) -> DataFrame:
        rows = broadcast_or_salted_join(
            tokens, self.manifest().select("shard", "shard_start"), ["shard"]
        )
        return rows.select(
            "doc_id",
            (col("shard_start") + col("shard_offset")).alias("start"),
            "n_tokens",
            "ids",
        )
