"""Format conversations as training text using only native Spark expressions.

Consecutive turns with the same role are merged into one block, in which each turn keeps its own marker::

    <|role|>user<|text|>Hello<|text|>Anyone there?<|end|><|role|>assistant<|text|>Yes.<|end|>

Control strings inside roles and texts are replaced by an escape character and an uppercase letter. This prevents text
from injecting a fake turn and lets the turns be parsed back losslessly.
"""

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    flatten,
    floor,
    get,
    inline,
    length,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from fitloom.errors import InputError
from fitloom.llm.frames import broadcast_or_salted_join, stored
from fitloom.operators.ranking import number_rows

ROLE_MARK = "<|role|>"
TEXT_MARK = "<|text|>"
END_MARK = "<|end|>"
ESCAPE = "\N{SYMBOL FOR ESCAPE}"

_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_BLOCKS_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, length: INT>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format settings: the roles to train on, and the special tokens to escape besides the template's markers.

    With ``learn_end``, the loss mask also includes the end marker of those roles' blocks, so the model learns to stop.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learn_end: bool = False

    def __post_init__(self):
        is_valid = all(
            token and ESCAPE not in token and token[0] not in string.ascii_uppercase
            for token in self.reserved
        )
        if not is_valid or len(self._controls()) > len(string.ascii_uppercase):
            raise InputError(
                "At most 22 strings can be reserved; none may start with a capital or hold the escape"
            )

    def _controls(self) -> tuple[str, ...]:
        return ESCAPE, ROLE_MARK, TEXT_MARK, END_MARK, *self.reserved

    def _codes(self) -> list[tuple[str, str]]:
        return [
            (control, ESCAPE + letter)
            for control, letter in zip(self._controls(), string.ascii_uppercase)
        ]

    def escape(self, text: Column) -> Column:
        for control, code in self._codes():
            text = replace(text, lit(control), lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        for control, code in reversed(self._codes()):
            text = replace(text, lit(code), lit(control))
        return text

    def segments(self, block: Column) -> Column:
        """Render a block as consecutive text segments, each flagged with whether it contributes to the loss."""

        def make_segment(text: Column, in_loss: Column) -> Column:
            return struct(text.alias("text"), in_loss.alias("learned"))

        in_loss = block["role"].isin(*self.learned_roles)
        no_loss = lit(False)
        header = make_segment(
            concat(lit(ROLE_MARK), self.escape(block["role"])), no_loss
        )
        turns = transform(
            block["texts"],
            lambda text: array(
                make_segment(lit(TEXT_MARK), no_loss),
                make_segment(self.escape(text), in_loss),
            ),
        )
        return concat(
            array(header),
            flatten(turns),
            array(make_segment(lit(END_MARK), in_loss & self.learn_end)),
        )

    def read_turns(self, formatted: Column, open_role: Column | None = None) -> Column:
        """Parse formatted text into an array of ``role`` and ``text``. For a single part, pass its ``open_role``."""
        if open_role is not None:
            formatted = coalesce(
                concat(lit(ROLE_MARK), self.escape(open_role), formatted), formatted
            )

        def parse_block(fields: Column) -> Column:
            role = self.unescape(fields[0])
            texts = F.slice(fields, 2, size(fields))
            return transform(
                texts,
                lambda text: struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        blocks = split(replace(formatted, lit(END_MARK)), re.escape(ROLE_MARK))
        fields = transform(blocks, lambda block: split(block, re.escape(TEXT_MARK)))
        return flatten(transform(fields, parse_block))

    def read_learned(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        span_texts = transform(
            loss_spans, lambda span: formatted.substr(span["start"] + 1, span["length"])
        )
        return self.unescape(array_join(span_texts, ""))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into blocks, starting a new block whenever the role changes."""

    def add_turn(blocks: Column, turn: Column) -> Column:
        last_block = try_element_at(blocks, lit(-1))
        extended_block = last_block.withField(
            "texts", array_append(last_block["texts"], turn["text"])
        )
        merged = array_append(F.slice(blocks, 1, size(blocks) - 1), extended_block)
        appended = array_append(
            blocks,
            struct(turn["role"].alias("role"), array(turn["text"]).alias("texts")),
        )
        return when(last_block["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_BLOCKS_TYPE), add_turn)


def _loss_spans(segments: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.alias("position"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        span = struct(
            acc["position"].alias("start"), length(segment["text"]).alias("length")
        )
        spans = when(segment["learned"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return make_state(acc["position"] + span["length"], spans)

    return aggregate(
        segments,
        make_state(lit(0), array().cast(_SPANS_TYPE)),
        add_segment,
        lambda acc: acc["spans"],
    )


def _split_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into parts, returning each turn as the struct ``said`` with its ``part`` and ``n_parts``.

    A turn at a part boundary also emits its role to the adjacent part, as ``role_before`` or ``role_after``.
    Only conversations longer than ``max_turns`` are sorted here, using a distributed sort.
    """

    def make_entry(part: Column, **overrides: Column) -> Column:
        null_role = lit(None).cast("string")
        fields = {
            "said": when(lit(False), turn),
            "role_before": null_role,
            "role_after": null_role,
        } | overrides
        return struct(
            part.cast("long").alias("part"),
            *(value.alias(name) for name, value in fields.items()),
        )

    n_turns = col("n_turns")
    role = col("role")
    turn = struct(*_TURN_ORDER)
    oversized = stored(
        turns.groupBy("conv_id")
        .agg(count("*").alias("n_turns"))
        .filter(n_turns > max_turns)
    )
    single_part_cols = [
        "conv_id",
        lit(1).cast("long").alias("n_parts"),
        inline(array(make_entry(lit(0), said=turn))),
    ]
    if oversized.isEmpty():
        return turns.select(*single_part_cols)
    with_counts = broadcast_or_salted_join(turns, oversized, ["conv_id"])
    numbered = number_rows(
        with_counts.filter(n_turns.isNotNull()), ["conv_id", *_TURN_ORDER]
    ).rows
    start_positions = stored(
        numbered.groupBy("conv_id").agg(F.min("position").alias("opening"))
    )
    turn_idx = col("position") - col("opening")
    part = floor(turn_idx / max_turns)
    entries = array(
        make_entry(part, said=turn),
        when(
            (turn_idx % max_turns == 0) & (turn_idx > 0),
            make_entry(part - 1, role_after=role),
        ),
        when(
            ((turn_idx + 1) % max_turns == 0) & (turn_idx + 1 < n_turns),
            make_entry(part + 1, role_before=role),
        ),
    )
    multi_part = broadcast_or_salted_join(
        numbered, start_positions, ["conv_id"]
    ).select(
        "conv_id",
        ceil(n_turns / max_turns).alias("n_parts"),
        inline(array_compact(entries)),
    )
    return (
        with_counts.filter(n_turns.isNull()).select(*single_part_cols).union(multi_part)
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), max_turns: int = 1024
) -> DataFrame:
    """Build each conversation's ``formatted`` text from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    ``loss_spans`` lists the spans to train on by zero-based ``start`` and ``length``, in code points. A conversation
    longer than ``max_turns`` is split into ``n_parts`` rows, numbered by ``part``, so no row exceeds that many turns.
    The concatenated parts are identical for any ``max_turns``. A part that starts mid-block has ``open_role`` set.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and rows
    are not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    normalized = turns.select(
        "conv_id",
        "turn",
        col("turn").isNull().alias("unnumbered"),
        coalesce("role", lit("")).alias("role"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    groups = _split_into_parts(normalized, max_turns).groupBy(
        "conv_id", "part", "n_parts"
    )
    adjacent_roles = (
        get(collect_list(name), 0).alias(name) for name in ("role_before", "role_after")
    )
    collected = groups.agg(
        sort_array(collect_list("said")).alias("turns"), *adjacent_roles
    )

    starts_mid_block = element_at("turns", 1)["role"].eqNullSafe(col("role_before"))
    ends_mid_block = element_at("turns", -1)["role"].eqNullSafe(col("role_after"))
    n_segments = (
        size("closed") - starts_mid_block.cast("int") - ends_mid_block.cast("int")
    )
    segmented = collected.withColumn(
        "closed",
        flatten(transform(_merge_consecutive_turns(col("turns")), template.segments)),
    )
    return segmented.withColumn(
        "segments", F.slice("closed", 1 + starts_mid_block.cast("int"), n_segments)
    ).select(
        "conv_id",
        "part",
        "n_parts",
        when(starts_mid_block, col("role_before")).alias("open_role"),
        array_join("segments.text", "").alias("formatted"),
        _loss_spans(col("segments")).alias("loss_spans"),
    )


def conversation_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash the output of ``format_conversations`` to verify that turns and loss text round-trip unchanged.

    For each conversation, return ``n_turns``, the SHA-256 of its newline-terminated roles and texts, the length and
    SHA-256 of its loss text, and ``formatted_chars``. Digests cannot be merged, so parts are concatenated first.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_parts(name: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", name)))[name], ""
        ).alias(name)

    parsed = formatted.withColumn(
        "turns", template.read_turns(col("formatted"), col("open_role"))
    )
    parts = parsed.select(
        "conv_id",
        "part",
        "n_parts",
        size("turns").cast("bigint").alias("n_turns"),
        array_join(transform("turns", serialize_turn), "").alias("listing"),
        template.read_learned(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    multi_part = (
        parts.filter(col("n_parts") > 1)
        .groupBy("conv_id")
        .agg(*sums, concat_parts("listing"), concat_parts("learned"))
    )
    single_part = parts.filter(col("n_parts") == 1).drop("part", "n_parts")
    return single_part.unionByName(multi_part).select(
        "conv_id",
        "n_turns",
        sha2("listing", 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
