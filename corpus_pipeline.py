"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage, and its result is written to Parquet and read back. All
stages except the last preserve the ``documents`` schema. Null and empty texts pass the filters, other columns are
nullable, extra columns are passed through, and empty input produces empty output. Duplicate rows are deduplicated
by the near-duplicate stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from fitloom.cluster import repartition_if_small
from fitloom.llm import jobs
from fitloom.llm.frames import unpack_row_struct, use_small_batches
from fitloom.llm.mixing import apply_mix, plan_mix
from fitloom.llm.packing import pack_documents, explode_pieces
from fitloom.llm.similarity.join import drop_near_duplicates
from fitloom.llm.similarity.sets import Similarity
from fitloom.llm.substrings import remove_repeats
from fitloom.llm.toxicity import fit_toxicity
from fitloom.session import build_session
from fitloom.sources.workspace import OUTPUT_SETTING, Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Texts that are null or have no words are kept, and duplicate rows are kept or dropped together. If there are no
    labels, nothing is dropped.
    """
    use_small_batches(spark)
    training_docs = repartition_if_small(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), jobs.TEXT_BYTES_PER_CORE
    )
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~jobs.toxicity_hold_out()
    )
    return fit_toxicity(training_docs, labels).remove_toxic(docs, jobs.TOXIC_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each connected group of near-duplicates (five-word shingle similarity >= 0.8).

    Texts that are null or have no words never match and are kept. Rows with the same id and text are deduplicated.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs, Similarity(width=5, threshold=0.8))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20 or more words, and drop documents that have every word removed.

    Texts that are null or have no words are unchanged. ``n_chars``, if present, is recomputed for modified texts.
    """
    use_small_batches(spark)
    deduplicated_df = remove_repeats(
        docs.select(struct("*").alias("row"), "doc_id", "text"), window=20
    )
    is_unchanged = col("n_removed") == 0
    retained_df = deduplicated_df.filter(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text").cast("long")
        )
    return unpack_row_struct(retained_df, **updates)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights 1, 2, 3, 1, ...; copies keep their ``doc_id``.

    Null is treated as a separate source, and duplicate rows are sampled together.
    """
    use_small_batches(spark)
    return apply_mix(
        docs, plan_mix(docs, jobs.rotating_weights, share=1.0, max_copies=3)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a training sequence.

    ``copy`` distinguishes upsampled copies. A null or empty text yields one piece containing the end token id.
    """
    return explode_pieces(pack_documents(docs, jobs.PACKING_END_ID))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing their outputs to a new workspace."""
    output_dir = Workspace.fresh(spark, "corpus_pipeline").root
    docs = repartition_if_small(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), jobs.TEXT_BYTES_PER_CORE
    )
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
        # Drop the reference to the stage's plan so Spark can clean up its shuffle files and broadcasts.
        del result
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages; nothing in it is overwritten",
    )
    options = parser.parse_args()
    spark = build_session("corpus-pipeline", settings={OUTPUT_SETTING: options.output})
    run(spark, options.input).groupBy("tier").sum("length").show()


if __name__ == "__main__":
    main()
