"""Two Kneser-Ney bigram models, one per text class, over the full vocabulary with a shared backoff distribution.

For a class with bigram counts n, and discounts D and d::

    P(w | h) = max(n(h, w) - D, 0) / n(h) + backoff(h) * Q(w)
    Q(w)     = max(k(w) - d, 0) / k + rest * S(w)        k(w) = sum over h of min(n(h, w), D)
    S(w)     = s(w) / (s + 1)                            s(w) = sum over both classes of min(k(w), d)

Each level counts the mass discounted by the level above (Kneser and Ney, 1995); for D <= 1 this amounts to counting
the distinct words preceding w. ``backoff`` and ``rest`` normalize the distributions, and an unseen word has s(w) = 1.
An n-gram unseen in one class thus gets a small nonzero probability, and if it is rare in both, S cancels out of the
ratio. A word's log ratio is therefore a constant plus up to three weights: for the word, its history (the previous
word), and the bigram. The weights are kept in a distributed table, so no counts are pruned to fit in memory.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import to_list_array, to_vector
from fitloom.functions.randomness import splitmix64
from fitloom.llm.frames import (
    broadcast_or_salted_join,
    map_texts,
    most_frequent,
    stored,
    apply_text_udf,
    materialize_as_table,
)
from fitloom.llm.parcels import (
    PAYLOAD_SCHEMA,
    assign_buckets,
    map_buckets,
    serialize_buckets,
    to_records,
    choose_word_bucket_count,
)
from fitloom.llm.words import LOWER_CASE, Words

# ANY is a wildcard marking a sum over all histories or words. START is the history of a text's first word.
ANY, START = 0, 1
FILTER_BITS_PER_WEIGHT = 32
MAX_FILTER_BITS = 2**28

_COUNT = np.dtype([("history", "<i8"), ("word", "<i8"), ("n", "<f4"), ("cell", "u1")])


@dataclass(frozen=True)
class KneserNeySettings:
    """Discounts for bigram and continuation counts, and the number of ``folds`` for held-out likelihoods.

    The other settings do not affect results. Bigrams are counted in ``waves`` passes to reduce peak shuffle size.
    Weights for the ``max_broadcast`` most frequent features are broadcast, and the rest are looked up with a join.
    """

    discount: float = 4.0
    word_discount: float = 1.0
    folds: int = 3
    waves: int = 2
    max_broadcast: int = 2**21

    def __post_init__(self):
        if (
            min(self.discount, self.word_discount) <= 0
            or not 2 <= self.folds < 128
            or self.waves < 1
        ):
            raise InputError(
                "Discounts and waves must be positive, and there must be from 2 to 127 folds"
            )


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, history hash and word hash of each word, after ASCII lowercasing."""
    words = Words(texts, LOWER_CASE)
    histories = np.roll(splitmix64(words.hashes), 1).view(np.int64)
    histories[words.first[:-1][words.counts > 0]] = START
    return words.owners, histories, words.hashes.view(np.int64)


def _count_batch_bigrams(
    batch: pa.RecordBatch, wave: int, waves: int, n_buckets: int
) -> dict:
    """Compute weighted bigram counts for one wave, or the word and history marginals when ``wave == waves``."""
    doc_idx, histories, words = _hash_bigrams(batch["text"])
    bigram_hashes = histories ^ words
    positions = np.flatnonzero((bigram_hashes % waves == wave) | (wave == waves))
    positions = positions[
        ~pd.Index(bigram_hashes[positions] + doc_idx[positions]).duplicated()
    ]
    cells, weights = (
        to_vector(batch[name])[doc_idx[positions]] for name in ("cell", "weight")
    )

    def aggregate_counts(histories: np.ndarray, words: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize((histories ^ words) + cells)
        unique_idx = np.empty(len(unique_keys), np.intp)
        unique_idx[codes] = np.arange(len(codes))
        n = np.bincount(codes, weights, len(unique_idx))
        return to_records(
            _COUNT,
            history=histories[unique_idx],
            word=words[unique_idx],
            n=n,
            cell=cells[unique_idx],
        )

    histories, words, wildcards = (
        histories[positions],
        words[positions],
        np.full(len(positions), ANY),
    )
    grouping_sets = (
        [(histories, words)]
        if wave < waves
        else [(wildcards, words), (histories, wildcards)]
    )
    records = np.concatenate([aggregate_counts(*keys) for keys in grouping_sets])
    return serialize_buckets(
        records, assign_buckets(records["history"] ^ records["word"], n_buckets)
    )


def _aggregate_bucket_counts(records: np.ndarray, settings: KneserNeySettings) -> dict:
    """Aggregate per-class counts ``n_<model>``: out-of-fold counts for each fold, then totals over all folds.

    Fully discounted counts only contribute through sums. For bigrams, those marginals are counted separately. Fully
    discounted words are summed into a single row whose history and word are both ``ANY``.
    """
    codes, unique_keys = pd.factorize(records["history"] ^ records["word"])
    histories = np.empty(len(unique_keys), np.int64)
    histories[codes] = records["history"]
    n_cells = 2 * settings.folds + 2
    counts = np.bincount(
        codes * n_cells + records["cell"], records["n"], len(unique_keys) * n_cells
    )
    counts = counts.reshape(len(unique_keys), -1, 2)
    above_discount = counts.sum(axis=(1, 2)) > np.where(
        histories == ANY, settings.word_discount, settings.discount
    )
    counts = np.concatenate(
        [
            counts[above_discount],
            counts[~above_discount & (histories == ANY)].sum(axis=0, keepdims=True),
        ]
    )
    out_of_fold = (counts.sum(axis=1, keepdims=True) - counts).reshape(
        len(counts), n_cells
    )
    keys = {
        "history": np.append(histories[above_discount], ANY),
        "word": np.append((unique_keys ^ histories)[above_discount], ANY),
    }
    return keys | {f"n_{model}": column for model, column in enumerate(out_of_fold.T)}


def _count_bigrams(examples: DataFrame, settings: KneserNeySettings) -> DataFrame:
    n_buckets = choose_word_bucket_count(examples, settings.waves)
    texts = examples.select(
        "text", "weight", (2 * col("fold") + col("label")).cast("long").alias("cell")
    )
    schema = ", ".join(
        [
            "history BIGINT, word BIGINT",
            *(f"n_{m} DOUBLE" for m in range(2 * settings.folds + 2)),
        ]
    )

    def count_wave(wave: int) -> DataFrame:
        count_batch = partial(
            _count_batch_bigrams, wave=wave, waves=settings.waves, n_buckets=n_buckets
        )
        payloads = map_texts(texts, count_batch, PAYLOAD_SCHEMA)
        return stored(
            map_buckets(
                payloads,
                _COUNT,
                partial(_aggregate_bucket_counts, settings=settings),
                schema,
            )
        )

    return reduce(DataFrame.union, map(count_wave, range(settings.waves + 1)))


def _weights(
    counts: DataFrame, settings: KneserNeySettings
) -> tuple[np.ndarray, DataFrame]:
    """Return each fold's log-ratio intercept and a table of ``feature``, count ``n`` and per-fold ``weights``."""
    models = range(2 * settings.folds + 2)
    history = col("history")
    word = col("word")
    n = [col(f"n_{model}") for model in models]
    bigrams = counts.where((history != ANY) & (word != ANY))
    discounted = [greatest(count - settings.discount, lit(0.0)) for count in n]

    # The backoff mass of a word or history is its total count minus its bigram counts after discounting.
    wildcard = lit(ANY).cast("long")
    marginals = array(
        struct(wildcard.alias("history"), word), struct(history, wildcard.alias("word"))
    )
    discounted_df = bigrams.select(
        inline(marginals),
        *(discounted[model].alias(f"kept_{model}") for model in models),
    )
    totals = (
        counts.where((history == ANY) | (word == ANY))
        .unionByName(discounted_df, allowMissingColumns=True)
        .fillna(0.0)
    )
    totals = totals.groupBy(history, word).agg(
        *(F.sum(name).alias(name) for name in totals.columns[2:])
    )
    has_bigram_mass = col(f"kept_{models[-2]}") + col(f"kept_{models[-1]}") > 0
    totals = materialize_as_table(totals.where((history == ANY) | has_bigram_mass))
    min_mass = [least(count, lit(settings.discount)) for count in n]
    backoff_mass = [
        greatest(n[model] - col(f"kept_{model}"), min_mass[model]) for model in models
    ]

    words = totals.where(history == ANY)
    histories = totals.where(history != ANY)
    shared_mass = [
        when(word == ANY, k).otherwise(least(k, lit(settings.word_discount)))
        for k in backoff_mass
    ]
    marginals = words.agg(
        *(coalesce(F.sum(mass), lit(0.0)) for mass in (*backoff_mass, *shared_mass))
    ).first()
    total_backoff, total_shared = np.reshape(marginals, (2, -1))
    shared_weight = np.divide(
        total_shared, total_backoff, out=np.ones(len(models)), where=total_backoff > 0
    )

    def compute_shared_prob(model: int) -> Column:
        return (shared_mass[model] + shared_mass[model ^ 1]) * float(
            shared_weight[model] / (total_shared[[model, model ^ 1]].sum() + 1)
        )

    def compute_weights(df: DataFrame, factor: Callable[[int], Column]) -> DataFrame:
        log_factors = [coalesce(log(factor(model)), lit(0.0)) for model in models]
        fold_weights = array(
            *(
                (pos - neg).cast("float")
                for neg, pos in zip(log_factors[0::2], log_factors[1::2])
            )
        )
        return df.select(history.bitwiseXOR(word), n[-2] + n[-1], fold_weights).toDF(
            "feature", "n", "weights"
        )

    def join_marginals(
        df: DataFrame, table: DataFrame, key: str, values: list[Column]
    ) -> DataFrame:
        lookup = stored(
            table.where(has_bigram_mass).select(key, array(*values).alias(f"of_{key}"))
        )
        return broadcast_or_salted_join(
            df, lookup, [key], "inner", row_bytes=8 * len(values)
        )

    continuation_probs = [
        (backoff_mass[model] - shared_mass[model]) / float(total_backoff[model] or 1)
        for model in models
    ]
    bigrams = join_marginals(
        bigrams,
        words,
        "word",
        [continuation_probs[model] + compute_shared_prob(model) for model in models],
    )
    bigrams = join_marginals(bigrams, histories, "history", backoff_mass)
    tables = (
        compute_weights(
            words.where(word != ANY),
            lambda model: 1
            + try_divide(continuation_probs[model], compute_shared_prob(model)),
        ),
        compute_weights(
            histories, lambda model: try_divide(backoff_mass[model], n[model])
        ),
        compute_weights(
            bigrams,
            lambda m: 1
            + try_divide(discounted[m], col("of_history")[m] * col("of_word")[m]),
        ),
    )
    return np.log(shared_weight[1::2] / shared_weight[0::2]), stored(
        reduce(DataFrame.union, tables)
    )


@dataclass
class _BroadcastWeights:
    """Broadcast weights for the most frequent features, plus a single-hash Bloom filter of any remaining features."""

    constants: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    others: np.ndarray | None

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)

    def read(
        self, texts: pa.Array, folds: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return each word's document index, partial log ratio and three features (0 where no lookup is needed)."""
        doc_idx, histories, words = _hash_bigrams(texts)
        folds = to_vector(folds)[doc_idx]
        log_ratios, unresolved = self.constants[folds], []
        for features in (words, histories, histories ^ words):
            feature_idx = self._index.get_indexer(features)
            log_ratios += self.weights.take(feature_idx * len(self.constants) + folds)
            if self.others is not None:
                may_exist = (
                    self.others[(features >> 6) % len(self.others)] >> (features & 63)
                    & 1
                )
                unresolved.append(features * ((feature_idx < 0) * may_exist))
        return doc_idx, log_ratios, unresolved


class LikelihoodRatios:
    """Fitted models for labels 0 and 1: an out-of-fold pair per fold, plus a pair fit on all data as the last fold."""

    def __init__(
        self, examples: DataFrame, settings: KneserNeySettings = KneserNeySettings()
    ):
        """Fit on materialized rows of ``text``, ``label``, ``fold`` and ``weight``. A bigram counts once per text."""
        self.n_folds = settings.folds
        intercepts, self._table = _weights(_count_bigrams(examples, settings), settings)
        frequent = most_frequent(self._table, "n", settings.max_broadcast)
        n_rare = self._table.count() - len(frequent)
        bloom_filter = None
        if n_rare:
            bloom_filter = np.zeros(
                min(FILTER_BITS_PER_WEIGHT * n_rare, MAX_FILTER_BITS) // 64 + 1,
                np.int64,
            )
            rare = self._table.where(
                col("n") <= float(to_vector(frequent["n"]).min(initial=np.inf))
            )
            bit = call_function(
                "shiftleft",
                lit(1).cast("long"),
                col("feature").bitwiseAND(63).cast("int"),
            )
            bitmasks = (
                rare.groupBy(pmod(shiftright("feature", 6), lit(len(bloom_filter))))
                .agg(bit_or(bit))
                .toArrow()
            )
            bloom_filter[to_vector(bitmasks[0])] = to_vector(bitmasks[1])
        weights = np.append(
            to_vector(frequent["weights"].combine_chunks().flatten()),
            np.zeros_like(intercepts, "f4"),
        )
        self._has_others = bloom_filter is not None
        self._common = examples.sparkSession.sparkContext.broadcast(
            _BroadcastWeights(
                intercepts, to_vector(frequent["feature"]), weights, bloom_filter
            )
        )

    def compare(self, df: DataFrame, penalty: float) -> DataFrame:
        """Add two per-word mean scores for each row's ``text``, using its ``fold``'s models; null if it has no words.

        ``margin`` is the log-likelihood under label 1 minus that under label 0. ``excess`` is the same difference when
        each word uses whichever model is more likely, after applying a ``penalty`` in nats to the label 1 model.
        """
        broadcast_weights = self._common

        def sum_log_ratios(texts: pa.Array, folds: pa.Array) -> pa.Array:
            doc_idx, log_ratios, _ = broadcast_weights.value.read(texts, folds)
            bin_weights = (None, log_ratios, np.maximum(log_ratios - penalty, 0))
            return to_list_array(
                np.column_stack(
                    [np.bincount(doc_idx, w, len(texts)) for w in bin_weights]
                ).astype(float)
            )

        scored = df.withColumn(
            "sums",
            apply_text_udf(sum_log_ratios, "ARRAY<DOUBLE>", col("text"), col("fold")),
        )
        n_words, *totals = (col("sums")[i] for i in range(3))
        if self._has_others:
            content_hash = xxhash64(col("text").cast("string"), "fold").alias("content")
            texts = df.select(
                col("text").cast("string"), col("fold").cast("int"), content_hash
            )
            rare_sums = self._rarer_sums(texts, penalty)
            scored = broadcast_or_salted_join(
                scored.withColumn("content", content_hash), rare_sums, ["content"]
            )
            totals = [
                total + coalesce(name, lit(0.0))
                for total, name in zip(totals, rare_sums.columns[1:])
            ]
        means = (
            try_divide(total, n_words).alias(name)
            for total, name in zip(totals, ("margin", "excess"))
        )
        return scored.select(*df.columns, *means)

    def _rarer_sums(self, texts: DataFrame, penalty: float) -> DataFrame:
        """Compute the non-broadcast weights' contribution to the margin and excess sums for each ``content`` hash."""
        broadcast_weights = self._common

        def build_lookups(batch: pa.RecordBatch) -> dict:
            doc_idx, log_ratios, unresolved = broadcast_weights.value.read(
                batch["text"], batch["fold"]
            )
            feature_types, word_idx = np.nonzero(unresolved)
            doc_cols = {
                name: batch[name].take(doc_idx[word_idx])
                for name in ("content", "fold")
            }
            positions = word_idx - doc_idx.searchsorted(doc_idx[word_idx])
            return doc_cols | {
                "place": positions,
                "known": log_ratios[word_idx],
                "feature": np.array(unresolved)[feature_types, word_idx],
            }

        lookups = map_texts(
            texts,
            build_lookups,
            "content BIGINT, fold INT, place BIGINT, known DOUBLE, feature BIGINT",
        )
        matched = broadcast_or_salted_join(
            stored(lookups.distinct()), self._table, ["feature"], "inner"
        )
        partial_ratio = col("known")
        delta = col("more")
        words = matched.groupBy("content", "place", partial_ratio).agg(
            F.sum(col("weights")[col("fold")]).alias("more")
        )
        excess_delta = greatest(partial_ratio + delta, lit(penalty)) - greatest(
            partial_ratio, lit(penalty)
        )
        sums = F.sum(delta).alias("more_margin"), F.sum(excess_delta).alias(
            "more_excess"
        )
        return stored(words.groupBy("content").agg(*sums))
