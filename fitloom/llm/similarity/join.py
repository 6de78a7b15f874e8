"""Find similar document pairs, group near duplicates, and deduplicate each group.

A text with fewer words than the shingle size yields one shingle of all its words. A null or wordless text has no
shingles and matches nothing. Repeated rows are treated as duplicates. Rows with a null id take part in the join, but
never supply a group's id.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from fitloom.llm.frames import broadcast_or_salted_join, stored, unpack_row_struct
from fitloom.llm.similarity.crowds import HotShingleGroups
from fitloom.llm.similarity.prefixes import (
    JoinPlan,
    build_adaptive_prefixes,
    find_candidate_pairs,
    verify_candidates,
)
from fitloom.llm.similarity.sets import Similarity, shingle_sets
from fitloom.operators.components import connected_components

_DOC_KEY = ["doc_id", "content"]


class SimilarPairs(NamedTuple):
    """``pairs`` links representatives ``a`` <= ``b``; ``members`` maps each row's ``doc_id`` to its ``representative``.

    A representative is the smallest id among documents with identical shingle sets.
    """

    pairs: DataFrame
    members: DataFrame


def _search(
    docs: DataFrame, similarity: Similarity, plan: JoinPlan
) -> tuple[DataFrame, DataFrame, HotShingleGroups]:
    """Return each row's node, the links found via rare shingles, and the hot-shingle groups covering the rest."""
    doc_nodes, sets = shingle_sets(docs, similarity, plan.waves)
    prefixes = build_adaptive_prefixes(sets, similarity, plan)
    links = verify_candidates(
        find_candidate_pairs(prefixes, similarity), sets, similarity
    )
    return doc_nodes, links, HotShingleGroups(prefixes, sets, similarity, plan)


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), plan: JoinPlan = JoinPlan()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets.

    Near duplicates produce one row per pair, which ``find_similar_groups`` avoids.
    """
    doc_nodes, links, hot_groups = _search(docs, similarity, plan)
    representatives = stored(
        doc_nodes.groupBy("node").agg(F.min("doc_id").alias("representative"))
    )
    pairs = links.union(hot_groups.all_links()).distinct()
    for side in "ab":
        pairs = pairs.join(representatives.toDF(side, f"id_{side}"), side)
    a, b = col("id_a"), col("id_b")
    ordered_pairs = pairs.select(
        when(b < a, b).otherwise(a).alias("a"), when(b < a, a).otherwise(b).alias("b")
    )
    return SimilarPairs(
        ordered_pairs,
        broadcast_or_salted_join(doc_nodes, representatives, ["node"]).select(
            "doc_id", "representative"
        ),
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity, plan: JoinPlan
) -> DataFrame:
    doc_nodes, links, hot_groups = _search(docs, similarity, plan)
    components = stored(connected_components(hot_groups.with_spanning_links(links)))
    doc_nodes = broadcast_or_salted_join(doc_nodes, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )
    component_stats = doc_nodes.groupBy("component").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    return broadcast_or_salted_join(
        doc_nodes, stored(component_stats.filter(col("n_rows") > 1)), ["component"]
    ).select(
        *_DOC_KEY,
        col("size").alias("n_shingles"),
        coalesce("first_id", "doc_id").alias("component_id"),
        coalesce("n_rows", lit(1)).alias("component_size"),
    )


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), plan: JoinPlan = JoinPlan()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    Groups are connected components of the similarity graph. A component's id is its smallest ``doc_id``, and its size
    is its row count.
    """
    return _assign_components(docs, similarity, plan).drop("content")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), plan: JoinPlan = JoinPlan()
) -> DataFrame:
    """Keep the rows with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. A component with only null ids keeps one row per distinct text.
    """
    should_keep = col("stays")
    duplicate_keys = stored(
        _assign_components(docs, similarity, plan)
        .groupBy(*_DOC_KEY)
        .agg(
            bool_or(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
            count("*").alias("n_rows"),
        )
        .filter(~should_keep | (col("n_rows") > 1))
        .drop("n_rows")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coalesce(col("text").cast("string"), lit(""))).alias("content"),
    )
    keyed_docs = broadcast_or_salted_join(keyed_docs, duplicate_keys, _DOC_KEY)
    deduplicated = keyed_docs.filter(should_keep.isNull())
    if not duplicate_keys.filter(should_keep).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.filter(should_keep).dropDuplicates(_DOC_KEY)
        )
    return unpack_row_struct(deduplicated)
