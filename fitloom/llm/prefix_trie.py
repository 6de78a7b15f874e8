"""Build a trie of shared conversation prefixes and compute the tokens a prefix cache would save at each node.

A node is keyed by its depth and a hash of all its turns, so the trie is built by one aggregation, with no traversal.
Subtree sums are rolled up in depth bands of a fixed height. A node contributes only to its ancestors within its band.
The band roots then form their own trie, shallower by that factor, which is rolled up recursively, and each completed
total is propagated to the band above. Row replication per node is bounded by the band height, and the number of
rounds is logarithmic in the depth.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    first,
    floor,
    get,
    lead,
    lit,
    md5,
    octet_length,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)

from fitloom.errors import InputError
from fitloom.functions.arrays import map_batches
from fitloom.llm.frames import broadcast_or_salted_join, stored
from fitloom.operators.ranking import number_rows

# Conversations with more turns than this are split across tasks.
TURNS_PER_WINDOW = 2**12
ID_RANGE_BITS = 14
DIGESTS_PER_BATCH = 10_000

_HASH_FIELDS = ("high", "low")
_METRIC_COLUMNS = ("n_leaves", "saved_tokens")


class Trie(NamedTuple):
    """A prefix trie with nodes keyed by ``conv_id`` (the smallest id with that prefix) and ``depth`` in turns.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children`` and two subtree totals that include the node
    itself: ``n_leaves`` and ``saved_tokens``. Each node saves the tokens of its last turn for all but one of its
    conversations. ``ends`` maps each conversation (``member``) to the node of its last turn.
    """

    nodes: DataFrame
    ends: DataFrame


def turns_to_steps(turns: DataFrame, n_tokens: Column | None = None) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to (``conv_id``, ``depth``, ``content``, ``n_tokens``).

    ``depth`` is 1-based, ``content`` is a digest of role and text, and ``n_tokens`` defaults to the UTF-8 byte length.
    Null roles and texts are treated as empty. Null turn numbers sort first, and duplicate rows count as separate turns.
    Ties are broken by role and text, so texts are shuffled only for conversations with ties. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    normalized = turns.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long").alias("conv_id"),
        "turn",
        struct(role, text).alias("said"),
        unhex(sha2(concat_ws(":", octet_length(role), role, text), 256)).alias(
            "content"
        ),
        coalesce(octet_length(text) if n_tokens is None else n_tokens, lit(0))
        .cast("long")
        .alias("n_tokens"),
    )
    is_long = col("is_long")
    has_ties = col("has_ties")
    flags = (F.sum("count") > TURNS_PER_WINDOW).alias("is_long"), (
        F.max("count") > 1
    ).alias("has_ties")
    flagged_convs = stored(
        normalized.groupBy("conv_id", "turn")
        .count()
        .groupBy("conv_id")
        .agg(*flags)
        .filter(is_long | has_ties)
    )
    pruned = broadcast_or_salted_join(
        normalized, flagged_convs, ["conv_id"]
    ).withColumn("said", when(has_ties, col("said")))

    def with_depth(df: DataFrame, depth: Column) -> DataFrame:
        return df.select(
            "conv_id", depth.cast("long").alias("depth"), "content", "n_tokens"
        )

    turn_window = Window.partitionBy("conv_id").orderBy("turn", "said")
    steps = with_depth(
        pruned.filter(~is_long.eqNullSafe(True)), row_number().over(turn_window)
    )
    if flagged_convs.filter(is_long).isEmpty():
        return steps
    numbered = number_rows(pruned.filter(is_long), ["conv_id", "turn", "said"]).rows
    start_positions = stored(
        numbered.groupBy("conv_id").agg(F.min("position").alias("opening"))
    )
    return steps.union(
        with_depth(
            broadcast_or_salted_join(numbered, start_positions, ["conv_id"]),
            col("position") - col("opening") + 1,
        )
    )


def _node_key(depth: Column, *hash_parts: Column) -> Column:
    return struct(
        *(
            part.cast("long").alias(name)
            for part, name in zip((depth, *hash_parts), ("depth", *_HASH_FIELDS))
        )
    )


def _add_segment_context(hashed: DataFrame) -> DataFrame:
    """Add the hash of the conversation's preceding segments (``before``) and whether another follows (``goes_on``)."""
    segment_window = Window.partitionBy("conv_id").orderBy("stretch")
    preceding_window = segment_window.rowsBetween(Window.unboundedPreceding, -1)
    segments = hashed.groupBy("conv_id", "stretch").agg(
        *(bit_xor(field).alias(field) for field in _HASH_FIELDS)
    )
    preceding_hash = struct(
        *(bit_xor(field).over(preceding_window).alias(field) for field in _HASH_FIELDS)
    ).alias("before")
    context = segments.select(
        "conv_id",
        "stretch",
        preceding_hash,
        lead(lit(True)).over(segment_window).alias("goes_on"),
    )
    return broadcast_or_salted_join(
        hashed,
        stored(context.filter((col("stretch") > 0) | col("goes_on"))),
        ["conv_id", "stretch"],
    )


def _band_ancestors(parent: Column, band_turns: int, *within: str) -> Column:
    """Collect a visit's ancestors from its band root down. A band's deepest nodes are the roots of the next bands."""
    band = floor((col("node.depth") - 1) / band_turns)
    return collect_list(parent).over(
        Window.partitionBy("conv_id", *within, band).orderBy("node.depth")
    )


def _build_node_visits(steps: DataFrame, max_depth: int, height: int) -> DataFrame:
    """Return each step's ``node``, its ancestors within the band (``above``), and an ``is_last`` flag.

    A node's hash is the cumulative XOR of 128-bit hashes of each step's content and depth. It can be computed
    independently for segments of whole bands, so a very long conversation is not confined to a single task.
    """
    segment_turns = height * math.ceil(TURNS_PER_WINDOW / height)
    depth = col("depth")
    digest = md5(concat("content", depth.cast("string").cast("binary")))
    hash_columns = {
        field: conv(digest.substr(1 + 16 * i, 16), 16, -10).cast("long")
        for i, field in enumerate(_HASH_FIELDS)
    }
    hashed = steps.withColumns(
        hash_columns | {"stretch": floor((depth - 1) / segment_turns)}
    ).drop("content")

    step_window = Window.partitionBy("conv_id", "stretch").orderBy(depth)
    prefix_hash, is_last = [
        bit_xor(field).over(step_window) for field in _HASH_FIELDS
    ], lead(depth).over(step_window).isNull()
    if max_depth > segment_turns:
        hashed = _add_segment_context(hashed)
        prefix_hash = [
            part.bitwiseXOR(coalesce(f"before.{field}", lit(0)))
            for part, field in zip(prefix_hash, _HASH_FIELDS)
        ]
        is_last &= col("goes_on").isNull()
    visits = hashed.withColumns(
        {"node": _node_key(depth, *prefix_hash), "is_last": is_last}
    )
    parent = _node_key(
        depth - 1,
        *(col("node")[field].bitwiseXOR(col(field)) for field in _HASH_FIELDS),
    )
    return visits.select(
        "conv_id",
        "node",
        _band_ancestors(parent, height, "stretch").alias("above"),
        "is_last",
        "n_tokens",
    )


def _build_root_visits(steps: DataFrame, conversations: DataFrame | None) -> DataFrame:
    root_visits = steps.filter(col("depth") == 1).select(
        "conv_id", lit(False).alias("is_last")
    )
    if conversations is not None:
        listed_convs = conversations.select(
            col("conv_id").cast("long"), lit(True)
        ).dropna()
        root_visits = (
            root_visits.union(listed_convs)
            .groupBy("conv_id")
            .agg(bool_and("is_last").alias("is_last"))
        )
    return root_visits.withColumns(
        {"node": _node_key(*[lit(0)] * 3), "above": array(), "n_tokens": lit(0)}
    )


def _sum_metrics() -> list[Column]:
    return [F.sum(name).alias(name) for name in _METRIC_COLUMNS]


def _roll_up_subtrees(
    node_metrics: DataFrame,
    visits: DataFrame,
    max_depth: int,
    height: int,
    stride: int = 1,
) -> DataFrame:
    """Return partial metrics that give each node's subtree totals when summed by ``node``.

    ``node_metrics`` and ``visits`` hold the nodes at every ``stride``-th depth. ``above`` lists each node's ancestors
    at those depths within its band.
    """
    node = col("node")
    band_ancestors = col("above")

    def explode_to_ancestors(metrics: DataFrame, ancestors: Column) -> DataFrame:
        return metrics.select(
            explode(array_append(ancestors, node)).alias("node"), *_METRIC_COLUMNS
        )

    if max_depth // stride <= height:
        return explode_to_ancestors(node_metrics, band_ancestors)
    is_band_root = node["depth"] % (stride * height) == 0
    root_ancestor = get(band_ancestors, 0)
    root_visits = visits.filter(is_band_root).withColumn(
        "above", _band_ancestors(root_ancestor, stride * height**2)
    )
    band_metrics = stored(
        node_metrics.select(
            when(is_band_root, node).otherwise(root_ancestor).alias("node"),
            *_METRIC_COLUMNS,
        )
        .unionByName(root_visits.select(node, band_ancestors), allowMissingColumns=True)
        .groupBy(node)
        .agg(first(band_ancestors, ignorenulls=True).alias("above"), *_sum_metrics())
    )
    subtree_totals = (
        _roll_up_subtrees(band_metrics, root_visits, max_depth, height, stride * height)
        .groupBy(node)
        .agg(*_sum_metrics())
    )
    band_roots = (
        node_metrics.filter(is_band_root)
        .select(node, band_ancestors)
        .join(subtree_totals.hint("merge"), "node")
    )
    return explode_to_ancestors(
        node_metrics.filter(~is_band_root).unionByName(band_roots),
        F.slice(band_ancestors, 2, height),
    )


def build_prefix_trie(
    steps: DataFrame, conversations: DataFrame | None = None, band_height: int = 8
) -> Trie:
    """Build the prefix trie from the output of ``turns_to_steps``.

    The root has depth 0 and no parent; with no conversations the trie is empty. The ``conv_id`` column of
    ``conversations`` can add conversations with no turns, which end at the root; null and duplicate ids there are
    ignored. ``band_height`` trades row replication against the number of rounds, and does not affect the result.
    """
    if band_height < 2:
        raise InputError("A band must be at least two turns high")
    steps = stored(steps.select("conv_id", "depth", "content", "n_tokens"))
    max_depth = steps.agg(F.max("depth")).first()[0] or 0
    visits = stored(
        _build_node_visits(steps, max_depth, band_height).unionByName(
            _build_root_visits(steps, conversations)
        )
    )
    nodes = stored(
        visits.groupBy("node", "above").agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            bool_and("is_last").cast("long").alias("n_leaves"),
            ((count("*") - 1) * F.max("n_tokens")).alias("saved_tokens"),
        )
    )
    subtree_metrics = _roll_up_subtrees(
        nodes.select("node", "above", *_METRIC_COLUMNS), visits, max_depth, band_height
    )

    # An unshared node takes its conversation's id and has at most one child, so only shared nodes need a lookup.
    is_shared = col("n_convs") > 1
    parent = try_element_at("above", lit(-1))
    shared_node_ids = nodes.filter(is_shared).select(
        "node", col("conv_id").alias("name")
    )
    children = broadcast_or_salted_join(
        nodes.withColumn("parent", parent),
        shared_node_ids.withColumnRenamed("node", "parent"),
        ["parent"],
    )
    resolved_id = coalesce("name", "conv_id")
    node_attributes = children.select(
        "node",
        "conv_id",
        when(col("node.depth") > 0, resolved_id).alias("parent_conv_id"),
        "n_convs",
        when(is_shared, 0).otherwise(1 - col("n_leaves")).alias("n_children"),
    )
    child_counts = children.filter(col("name").isNotNull()).select(
        parent.alias("node"), lit(1).alias("n_children")
    )
    partials = node_attributes.unionByName(
        child_counts, allowMissingColumns=True
    ).unionByName(subtree_metrics, allowMissingColumns=True)
    aggregated = partials.groupBy("node").agg(
        *(F.sum(column).alias(column) for column in partials.columns[1:])
    )
    ends = broadcast_or_salted_join(visits.filter("is_last"), shared_node_ids, ["node"])
    return Trie(
        aggregated.select("conv_id", "node.depth", *partials.columns[2:]),
        ends.select(
            resolved_id.alias("conv_id"), "node.depth", col("conv_id").alias("member")
        ),
    )


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(node: tuple, node_rows: Iterable[tuple]) -> tuple:
        hasher = hashlib.sha256()
        for i, (*_, joined_ids) in enumerate(node_rows):
            hasher.update(f"{',' if i else ''}{joined_ids}".encode())
        return *node, hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for digest_rows in batched(
        (compute_digest(*group) for group in groupby(rows, lambda row: row[:2])),
        DIGESTS_PER_BATCH,
    ):
        yield pa.record_batch(
            list(map(list, zip(*digest_rows))), ["conv_id", "depth", "ends_sha256"]
        )


def with_end_digests(trie: Trie) -> DataFrame:
    """Add ``ends_sha256`` to each node: the SHA-256 of the sorted, comma-joined ids of conversations ending there.

    Many conversations may be identical, so ids are collected per id range and the lists are hashed incrementally.
    """
    id_ranges = trie.ends.groupBy(
        "conv_id", "depth", shiftright("member", ID_RANGE_BITS).alias("range")
    )
    id_lists = id_ranges.agg(
        array_join(sort_array(collect_list("member")).cast("array<string>"), ",").alias(
            "listed"
        )
    )
    ordered = (
        id_lists.repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "range")
        .drop("range")
    )
    digests = map_batches(
        ordered, _compute_digests, "conv_id BIGINT, depth BIGINT, ends_sha256 STRING"
    )
    nodes = trie.nodes.join(digests.hint("merge"), ["conv_id", "depth"], "left")
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})
