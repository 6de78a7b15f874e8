"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.3 contributes two copies of every document, plus a sample for the remainder. Each
document's inclusion probability is proportional to its priority. Documents are ranked by the odds of a uniform random
value divided by the odds of that probability, and a fixed number of the lowest-ranked documents is selected.

Sampling is stratified by document length, so a fixed document count gives a nearly fixed word count and the mix
preserves each source's length distribution. No step collects a whole source or stratum into a single task.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnan,
    least,
    lit,
    log2,
    nanvl,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fitloom.errors import InputError
from fitloom.llm.frames import (
    broadcast_or_salted_join,
    map_texts,
    stored,
    unpack_row_struct,
)
from fitloom.llm.words import Words
from fitloom.operators.ranking import number_rows
from fitloom.sources.tables import small_table

STRATA_PER_DOUBLING = 2

Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_DOC_KEY = ["doc_id", "content"]
_STRATUM_KEY = ["source", "size_class"]
_DOC_SIZE_SCHEMA = (
    "doc_id BIGINT, content BIGINT, source STRING, priority DOUBLE, size BIGINT"
)


def _doc_key_columns() -> list[Column]:
    text = coalesce(col("text").cast("string"), lit(""))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("source", text).alias("content"),
    ]


def _build_sampling_units(docs: DataFrame, priority: Column | None) -> DataFrame:
    """Return one sampling unit per distinct document, with word counts summed across its duplicate rows."""

    def count_words(batch) -> dict:
        return {name: batch[name] for name in batch.schema.names[:-1]} | {
            "size": Words(batch["text"]).counts
        }

    clamped_priority = lit(None).cast("double")
    if priority is not None:
        clamped_priority = least(
            greatest(nanvl(priority.cast("double"), lit(0.0)), lit(1e-12)), lit(1e12)
        )
    texts = docs.select(
        *_doc_key_columns(),
        col("source").cast("string").alias("source"),
        clamped_priority.alias("priority"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    return stored(
        map_texts(texts, count_words, _DOC_SIZE_SCHEMA)
        .groupBy(*_DOC_KEY, "source", "size")
        .agg(F.sum("size").alias("words"), F.max("priority").alias("priority"))
        .withColumn("priority", coalesce("priority", "words"))
        .withColumn("size_class", floor(STRATA_PER_DOUBLING * log2("words")))
    )


def _add_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if callable(weights):
        return weights(sources)
    rows = [(source, float(weight)) for source, weight in weights.items()]
    weight_lookup = small_table(
        sources.sparkSession, rows, "source STRING, weight DOUBLE"
    )
    weighted = broadcast_or_salted_join(sources, weight_lookup, ["source"])
    return weighted.withColumn("weight", coalesce("weight", lit(0.0)))


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` words, to a DataFrame of ``source_size`` and ``weight``.

    Targets are capped at ``max_copies`` times the source size; the excess is redistributed to the other sources.
    """
    weight = col("weight").cast("double")
    size = col("source_size")
    if not sources.filter(weight.isNull() | (weight < 0) | isnan(weight)).isEmpty():
        raise InputError("Source weights must be numbers from 0 up")
    max_target = size * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_target
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(is_capped, 0).otherwise(weight)),
        ).first()
        next_words_per_weight = (
            (budget - max_copies * capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(max_target, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _allocate_sample_sizes(units: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the sample size of each stratum. A source has at most about a hundred strata.

    Strata are processed in descending order of document length, carrying the rounding error forward.
    """

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        n_docs = stratum["n"]
        n_words = stratum["words"]
        words_per_draw = stratum["words_per_draw"]
        target_words = acc["owed"] + col("rate") % 1 * n_words
        rounded_size = greatest(
            lit(0), F.round(target_words / words_per_draw).cast("long")
        )
        sample_size = when(
            target_words + words_per_draw / 2 > n_words, n_docs
        ).otherwise(least(n_docs, rounded_size))
        remainder = target_words - when(sample_size == n_docs, n_words).otherwise(
            sample_size * words_per_draw
        )
        return struct(
            remainder.alias("owed"),
            array_append(acc["sizes"], sample_size).alias("sizes"),
        )

    stratum_stats = struct("size_class", "n", "words", "priorities", "words_per_draw")
    strata_by_source = (
        units.filter(col("words") > 0)
        .groupBy(*_STRATUM_KEY)
        .agg(
            count("*").alias("n"),
            F.sum("words").alias("words"),
            F.sum("priority").alias("priorities"),
            (F.sum(col("priority") * col("words")) / F.sum("priority")).alias(
                "words_per_draw"
            ),
        )
        .groupBy("source")
        .agg(sort_array(collect_list(stratum_stats), asc=False).alias("strata"))
    )
    initial_state = struct(
        lit(0.0).alias("owed"), array().cast("array<bigint>").alias("sizes")
    )
    sample_sizes = aggregate(
        "strata", initial_state, allocate_stratum, lambda acc: acc["sizes"]
    )
    allocations = zip_with(
        "strata", sample_sizes, lambda stratum, n: stratum.withField("sample_size", n)
    )
    return stored(
        broadcast_or_salted_join(strata_by_source, sources, ["source"])
        .select("source", inline(allocations))
        .select(*_STRATUM_KEY, "priorities", "sample_size")
    )


def _pareto_sample(units: DataFrame, strata: DataFrame, seed: int) -> DataFrame:
    """Add ``inclusion`` and ``drawn``. Documents with inclusion probability 1 get rank 0 and are always selected."""
    uniform = col("draw")
    inclusion_prob = col("inclusion")
    sample_size = col("sample_size")
    expected_count = coalesce(
        sample_size * col("priority") / col("priorities"), lit(0.0)
    )
    random_bits = xxhash64(lit("pareto"), lit(seed), *_DOC_KEY)
    with_ranks = (
        broadcast_or_salted_join(units, strata, _STRATUM_KEY)
        .withColumn("inclusion", least(lit(1.0), expected_count))
        .withColumn("draw", shiftrightunsigned(random_bits, 11) / 2.0**53)
        .withColumn(
            "rank",
            coalesce(
                try_divide(
                    uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob
                ),
                uniform,
            ),
        )
    )
    ranked = number_rows(with_ranks, [*_STRATUM_KEY, "rank", *_DOC_KEY]).rows
    stratum_offsets = stored(
        ranked.groupBy(*_STRATUM_KEY).agg(F.min("position").alias("opening"))
    )
    with_offsets = broadcast_or_salted_join(ranked, stratum_offsets, _STRATUM_KEY)
    return with_offsets.withColumn(
        "drawn", col("position") - col("opening") < coalesce(sample_size, lit(0))
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Compute ``copies`` per document for a mix of ``share`` times the total word count, split by source weight.

    ``weights`` is either a mapping from ``source`` to weight (0 if absent) or a function that adds ``weight`` to a
    DataFrame of ``source`` and ``source_size``. ``priority`` is a column such as a quality score and defaults to
    document size. Sizes are in words. The plan also includes ``size``, ``source_size``, ``target``, ``inclusion``
    and ``taken`` (total words across all copies). It is deterministic for a given set of rows and seed.

    A null source is treated as a regular source. Rows with the same id, source and text are sampled together and share
    one plan row. A document with no words gets only the integer part of its source's sampling rate. A missing or
    negative priority is clamped to the minimum. Other columns are ignored, and empty input returns an empty plan.
    """
    units = _build_sampling_units(docs, priority)
    sources = stored(
        _add_source_weights(
            units.groupBy("source").agg(F.sum("words").alias("source_size")), weights
        )
    )
    n_words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = compute_source_targets(sources, share * n_words, max_copies).select(
        "source",
        "source_size",
        "target",
        coalesce(try_divide("target", "source_size"), lit(0.0)).alias("rate"),
    )
    sampled = _pareto_sample(units, _allocate_sample_sizes(units, sources), seed)
    return (
        broadcast_or_salted_join(sampled, sources, ["source"])
        .withColumn("copies", floor("rate") + col("drawn").cast("int"))
        .withColumn("taken", col("copies") * col("words"))
        .select(
            *_DOC_KEY,
            "source",
            "size",
            "source_size",
            "target",
            "inclusion",
            "copies",
            "taken",
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame, seed: int = 42) -> DataFrame:
    """Replicate rows of ``docs`` according to ``plan``. A seeded shuffle interleaves sources and spreads out copies."""
    copy_counts = stored(plan.filter(col("copies") > 0).select(*_DOC_KEY, "copies"))
    rows = docs.select(struct("*").alias("row"), *_doc_key_columns())
    return unpack_row_struct(
        broadcast_or_salted_join(rows, copy_counts, _DOC_KEY, "inner")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "row", xxhash64(lit("order"), lit(seed), *_DOC_KEY, "copy").alias("place")
        )
        .repartition("place")
        .sortWithinPartitions("place")
    )
