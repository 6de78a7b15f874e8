"""Shuffle small per-word records as batched binary payloads.

With one Spark row per record, row overhead would dominate the shuffle. Instead, the fixed-width records from each
input batch are serialized into one binary payload per bucket. Spark groups the payloads by bucket, and the bucket
count is chosen so that each bucket fits in a single task.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from fitloom.functions.arrays import map_groups
from fitloom.functions.randomness import splitmix64
from fitloom.llm.words import unpack_binary_array, pack_binary_array, run_starts

PAYLOAD_SCHEMA = "bucket BIGINT, records BINARY"
RECORDS_PER_BUCKET = 2**19
RECORDS_PER_PAYLOAD = 256
BUCKETS_PER_PARTITION = 4
BYTES_PER_WORD = 6


def choose_bucket_count(spark: SparkSession, n_records: int) -> int:
    """Choose enough buckets to bound their size, adding more to balance shuffle partitions if payloads stay large."""
    n_balanced_buckets = BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        n_records // RECORDS_PER_BUCKET + 1,
        min(n_balanced_buckets, math.isqrt(n_records // RECORDS_PER_PAYLOAD)),
    )


def choose_word_bucket_count(texts: DataFrame, waves: int) -> int:
    """Apply ``choose_bucket_count`` to the estimated word count of ``text``, split across ``waves`` shuffle passes."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    return choose_bucket_count(texts.sparkSession, n_bytes // (BYTES_PER_WORD * waves))


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (splitmix64(keys.astype(np.uint64)) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def to_records(record_dtype: np.dtype, **fields) -> np.ndarray:
    """Build a structured array from ``fields``. The first must be an array; the rest may be arrays or scalars."""
    records = np.empty(len(next(iter(fields.values()))), record_dtype)
    for name in record_dtype.names:
        records[name] = fields[name]
    return records


def serialize_buckets(records: np.ndarray, buckets: np.ndarray) -> dict:
    """Return ``bucket`` and ``records`` columns with one binary payload per non-empty bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_starts(buckets[order]))
    payloads = pack_binary_array(records.take(order), np.append(starts, len(order)))
    return {"bucket": buckets[order[starts]].astype(np.int64), "records": payloads}


def deserialize_records(payloads: pa.Table, record_dtype: np.dtype) -> np.ndarray:
    buffers = [
        unpack_binary_array(chunk)[0]
        for chunk in payloads["records"].chunks
        if len(chunk)
    ]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(record_dtype)


def map_buckets(
    payloads: DataFrame,
    record_dtype: np.dtype,
    func: Callable[[np.ndarray], dict],
    schema: str = PAYLOAD_SCHEMA,
):
    """Apply ``func`` to each bucket's deserialized records. It must return a dict of output column arrays."""
    return map_groups(
        payloads,
        ["bucket"],
        lambda group: pa.table(func(deserialize_records(group, record_dtype))),
        schema,
    )
