"""Score documents with a gated recurrent language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words plus an end token. The network predicts output units: each of the most
frequent words has a dedicated unit, and the remaining words are bucketed into shared units by prefix. Within a shared
unit, a word's probability is its smoothed relative training frequency, with one extra pseudocount reserved for unknown
words. The probabilities therefore cover a vocabulary of any size and sum to 1.

Training uses every training token. Documents are hash-partitioned into fixed-size shards. All shards in a round start
from the same weights and are combined by parameter averaging (McDonald, Hall and Mann, 2010). Rounds grow
geometrically, so the number of rounds is logarithmic in the corpus size.
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import (
    map_batches,
    map_groups,
    to_ragged_list_array,
    to_vector,
)
from fitloom.llm.frames import map_texts, most_frequent, stored
from fitloom.llm.recurrent import END, Network, log_likelihoods, train
from fitloom.llm.words import LOWER_CASE, Words, unpack_binary_array, pack_binary_array
from fitloom.operators.joins import salted_join

SMOOTHING = 0.1
PREFIX_BYTES = 2
ROUND_GROWTH = 8

_END_TOKEN = 0
_SUMS_SCHEMA = "n_tokens BIGINT, n_listed BIGINT, log_counts DOUBLE, log_shares DOUBLE"
_ENCODED_SCHEMA = f"doc_id BIGINT, training BOOLEAN, draw BIGINT, {_SUMS_SCHEMA}, units BINARY, unlisted ARRAY<BIGINT>"


@dataclass(frozen=True)
class RecurrentSettings:
    """Network dimensions and training hyperparameters.

    There are ``n_classes * class_size`` output units, of which ``n_shared_units`` are shared by rare words. Each shard
    has about ``shard_tokens`` tokens and runs ``n_updates`` updates, with backpropagation truncated to ``window``
    steps. Counts for up to ``max_listed_words`` words are broadcast; the rest are looked up with a join.
    """

    width: int = 16
    n_classes: int = 32
    class_size: int = 32
    n_shared_units: int = 256
    window: int = 16
    shard_tokens: int = 2**20
    n_updates: int = 128
    learning_rate: float = 0.02
    passes: int = 1
    max_listed_words: int = 2**19
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.n_shared_units < self.n_classes * self.class_size <= 2**16:
            raise InputError(
                "There must be at most 65,536 units, and some but not all of them shared"
            )

    @property
    def n_own_units(self) -> int:
        return self.n_classes * self.class_size - self.n_shared_units


@dataclass
class Vocabulary:
    """The top training tokens (end token first, then by descending frequency) and each unit's smoothed count."""

    tokens: np.ndarray
    counts: np.ndarray
    unit_counts: np.ndarray
    n_tokens: int
    n_distinct: int

    @cached_property
    def index(self) -> pd.Index:
        return pd.Index(self.tokens)


def _hash_tokens(
    texts: pa.Array, n_groups: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, each token's prefix group, and the token offsets of the texts."""
    words = Words(texts, LOWER_CASE)
    groups = (words.beginnings(PREFIX_BYTES) % np.uint64(n_groups)).astype(np.int32)
    tokens = np.insert(words.hashes.view(np.int64), words.first[1:], _END_TOKEN)
    return (
        tokens,
        np.insert(groups, words.first[1:], 0),
        words.first + np.arange(len(words.first)),
    )


def _count_batch_tokens(batch: pa.RecordBatch, n_groups: int) -> dict:
    tokens, groups, _ = _hash_tokens(batch["text"], n_groups)
    codes, unique_tokens = pd.factorize(tokens)
    token_groups = np.empty(len(unique_tokens), np.int32)
    token_groups[codes] = groups
    return {"token": unique_tokens, "grp": token_groups, "n": np.bincount(codes)}


def _build_vocabulary(counts: DataFrame, settings: RecurrentSettings) -> Vocabulary:
    top_words = most_frequent(
        counts.where(col("token") != _END_TOKEN), "n", settings.max_listed_words
    )
    top_words = top_words.sort_by([("n", "descending"), ("token", "ascending")])
    group_totals = counts.groupBy("grp").agg(
        F.sum("n").alias("n"),
        count("*").alias("kinds"),
        F.sum(when(col("token") == _END_TOKEN, col("n")).otherwise(0)).alias("ends"),
    )
    group_ids, n_tokens, n_distinct, n_ends = map(
        to_vector, group_totals.toArrow().columns
    )
    vocab_counts = np.append(n_ends.sum(), to_vector(top_words["n"]))
    dedicated_counts = vocab_counts[: settings.n_own_units]
    dedicated_groups = to_vector(top_words["grp"])[: settings.n_own_units - 1]

    def sum_by_shared_unit(
        group_weights: np.ndarray, dedicated_weights: np.ndarray | None
    ) -> np.ndarray:
        size = settings.n_shared_units
        return np.bincount(group_ids, group_weights, size) - np.bincount(
            dedicated_groups, dedicated_weights, size
        )

    shared_counts = sum_by_shared_unit(
        n_tokens - n_ends, dedicated_counts[1:]
    ) + SMOOTHING * sum_by_shared_unit(n_distinct - (n_ends > 0), None)
    unit_counts = (
        np.concatenate(
            [
                dedicated_counts,
                np.zeros(settings.n_own_units - len(dedicated_counts)),
                shared_counts,
            ]
        )
        + SMOOTHING
    )
    tokens = np.append(_END_TOKEN, to_vector(top_words["token"]))
    return Vocabulary(
        tokens, vocab_counts, unit_counts, int(n_tokens.sum()), int(n_distinct.sum())
    )


def _encode(
    batch: pa.RecordBatch, vocabulary: Vocabulary, settings: RecurrentSettings
) -> dict:
    """Encode each text as unit ids and sum its log10 counts and within-unit probabilities.

    The sums omit the counts of out-of-vocabulary (OOV) tokens, which are returned for a later join.
    """
    tokens, groups, offsets = _hash_tokens(batch["text"], settings.n_shared_units)
    ranks = vocabulary.index.get_indexer(tokens)
    is_oov = ranks < 0
    is_shared = is_oov | (ranks >= settings.n_own_units)
    units = np.where(is_shared, settings.n_own_units + groups, END + ranks).astype(
        np.uint16
    )
    counts = vocabulary.counts[ranks]
    log_counts = np.where(is_oov, 0, np.log10(counts + SMOOTHING))
    row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
    return {name: batch[name] for name in ("doc_id", "training", "draw")} | {
        "n_tokens": np.diff(offsets),
        "n_listed": np.add.reduceat(
            ~is_oov & (counts > 0), offsets[:-1], dtype=np.int64
        ),
        "log_counts": np.add.reduceat(log_counts, offsets[:-1]),
        "log_shares": np.add.reduceat(
            is_shared * (log_counts - np.log10(vocabulary.unit_counts)[units]),
            offsets[:-1],
        ),
        "units": pack_binary_array(units, offsets),
        "unlisted": to_ragged_list_array(
            row_indices[is_oov], pa.array(tokens[is_oov]), len(batch)
        ),
    }


def plan_training_rounds(n_shards: int) -> list[tuple[int, int]]:
    """Return the half-open shard range for each training round."""
    bounds = [n_shards]
    while bounds[0] > 1:
        bounds.insert(0, max(bounds[0] // ROUND_GROWTH, 1))
    return list(pairwise([0, *bounds])) if n_shards else []


def _train_shard(
    shard: pa.Table, network: Network, settings: RecurrentSettings, learning_rate: float
) -> pa.Table:
    units = unpack_binary_array(shard.sort_by("draw")["units"].combine_chunks())[
        0
    ].view(np.uint16)
    weights = train(
        network, units, settings.window, settings.n_updates, learning_rate
    ).flat()
    return pa.table(
        {
            "n": [len(units)],
            "weights": pa.ListArray.from_arrays([0, len(weights)], weights),
        }
    )


def _train_network(
    encoded: DataFrame, vocabulary: Vocabulary, settings: RecurrentSettings
) -> Network:
    network = Network.initial(
        vocabulary.unit_counts, settings.n_classes, settings.width, settings.seed
    )
    n_shards = math.ceil(vocabulary.n_tokens / settings.shard_tokens)
    shard = pmod("draw", lit(max(n_shards, 1)))
    examples = encoded.where(col("training")).select(
        "draw", "units", shard.alias("shard")
    )
    for round_number, (start, stop) in enumerate(
        plan_training_rounds(n_shards) * settings.passes, start=1
    ):
        train_fn = partial(
            _train_shard,
            network=network,
            settings=settings,
            learning_rate=settings.learning_rate / round_number,
        )
        round_examples = examples.where(col("shard").between(start, stop - 1))
        mean_weights = (
            map_groups(
                round_examples, ["shard"], train_fn, "n BIGINT, weights ARRAY<FLOAT>"
            )
            .select("n", posexplode("weights").alias("place", "weight"))
            .groupBy("place")
            .agg(
                (F.sum(col("n") * col("weight").cast("double")) / F.sum("n"))
                .cast("float")
                .alias("weight")
            )
            .toArrow()
        )
        if len(mean_weights):
            network = network.shaped(to_vector(mean_weights.sort_by("place")["weight"]))
    return network


def _with_network_scores(encoded: DataFrame, network: Network) -> DataFrame:
    def score_batches(batches):
        for batch in batches:
            data, byte_offsets = unpack_binary_array(batch["units"])
            scores = log_likelihoods(
                network, data.view(np.uint16), byte_offsets // 2
            ) / math.log(10)
            yield batch.drop_columns("units").append_column(
                "log_units", pa.array(scores)
            )

    inputs = encoded.drop("draw", "unlisted")
    return map_batches(
        inputs,
        score_batches,
        f"{inputs.drop('units').schema.toDDL()}, log_units DOUBLE",
    )


def _aggregate_oov_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    oov_tokens = encoded.select("serial", explode("unlisted").alias("token"))
    log_count = log10(coalesce("n", lit(0)) + SMOOTHING)
    return stored(
        salted_join(oov_tokens, counts.select("token", "n"), ["token"])
        .groupBy("serial")
        .agg(count("n").alias("n_found"), F.sum(log_count).alias("log_found"))
    )


def score_documents(
    docs: DataFrame,
    training: Column | bool = True,
    settings: RecurrentSettings = RecurrentSettings(),
) -> DataFrame:
    """Train on the rows matching the ``training`` predicate, then score every row.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 probabilities of the full text: ``score`` from the model and ``base_score`` from a smoothed unigram
    baseline. Sharding depends on the data, not on the cluster or row order.

    A null or empty text is encoded as just the end token. Duplicate rows are each trained on and scored, ids may be
    null, and a null predicate counts as false. With no training rows, the untrained network is used. Other columns are
    ignored. When assigning dedicated units, frequency ties are broken in favour of the lower hash.
    """
    doc_id = col("doc_id").cast("long")
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        doc_id.alias("doc_id"),
        lit(training).eqNullSafe(True).alias("training"),
        xxhash64(lit(settings.seed), doc_id, text).alias("draw"),
        text.alias("text"),
    )
    count_tokens = partial(_count_batch_tokens, n_groups=settings.n_shared_units)
    counts = stored(
        map_texts(
            texts.where(col("training")).select("text"),
            count_tokens,
            "token BIGINT, grp INT, n BIGINT",
        )
        .groupBy("token")
        .agg(F.min("grp").alias("grp"), F.sum("n").alias("n"))
    )
    vocabulary = _build_vocabulary(counts, settings)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = map_texts(
        texts,
        lambda batch: _encode(batch, broadcast_vocab.value, settings),
        _ENCODED_SCHEMA,
    )
    encoded = stored(encoded.withColumn("serial", monotonically_increasing_id()))

    scored = _with_network_scores(
        encoded, _train_network(encoded, vocabulary, settings)
    )
    log_total = math.log10(
        vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)
    )
    oov_log_counts = coalesce("log_found", lit(0.0))
    return scored.join(
        _aggregate_oov_tokens(encoded, counts).hint("merge"), "serial", "left"
    ).select(
        "doc_id",
        "training",
        "n_tokens",
        (col("n_listed") + coalesce("n_found", lit(0))).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (col("log_counts") + oov_log_counts - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (col("log_units") + col("log_shares") + oov_log_counts).alias("score"),
    )
