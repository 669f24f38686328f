"""Format conversations as training windows under a token budget, using only DataFrame functions.

Each turn is rendered as ``<turn ROLE>TEXT</turn>`` followed by a newline. ``&``, ``<`` and ``>``
are escaped in roles and texts, so content cannot be mistaken for a marker and always round-trips.

Prefix sums of the token counts split a conversation into the longest spans of whole turns that fit.
Each window starts with the system turn and a limited amount of history. These repeated turns are
excluded from the loss mask, so every assistant text is a training target exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from fundlens.llm.key_filter import split_by_bloom_filter, anti_join_keys
from fundlens.llm.texts import temp_column_name, normalize_text
from fundlens.operators.ranking import with_running_count
from fundlens.runtime import materialize

OPENING, CLOSING = "<turn ", "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


@dataclass(frozen=True)
class TokenBudget:
    """Size limits for a training window.

    ``tokens`` is the total limit, with each turn costing ``marker_tokens`` on top of its text.
    History is capped at ``history_turns`` turns and ``history_tokens`` tokens. A new window also
    starts every ``segment_turns`` turns, so very long conversations can be split across tasks.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    marker_tokens: int = 4
    segment_turns: int = 256


def estimate_token_count() -> Column:
    """Estimate tokens as one per symbol and one per run of up to eight letters or digits."""
    return regexp_count(normalize_text(), lit(r"[\p{L}\p{N}]{1,8}|\S"))


def build_chat_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    token_count: Column | None = None,
) -> DataFrame:
    """Build one row per window from turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    ``token_count`` is evaluated per turn and defaults to :func:`estimate_token_count`. The output has:

    - ``conv_id``, and ``first_turn``, the zero-based position of the window's first new turn;
    - ``repeated_turns``, the number of leading turns already included in an earlier window;
    - ``n_tokens``. Turns are never truncated or dropped, so one that does not fit alongside the
      system turn gets its own window, flagged ``over_budget``;
    - the formatted ``text``, and ``loss_spans``, the code point ranges of its new assistant texts;
    - ``divided``, whether the conversation has more than one segment.

    Turns are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are separate
    turns. Null roles and texts are treated as empty, and null ids form one conversation. The system
    turn is the first turn, if its role is ``system``. Other columns are ignored.
    """
    text_tokens = coalesce(
        estimate_token_count() if token_count is None else token_count, lit(0)
    )
    entry = struct(
        col("turn").isNull().alias("unnumbered"),
        col("turn").alias("turn"),
        normalize_text("role").alias("role"),
        normalize_text().alias("text"),
        (text_tokens.cast("long") + budget.marker_tokens).alias("tokens"),
    )
    # Wrap the id in a struct to get a null-safe join key.
    key_col = temp_column_name()
    keyed_turns = turns.withColumn(key_col, struct("conv_id"))
    turn_counts = keyed_turns.groupBy(key_col).count()
    long_conv_keys = materialize(
        turn_counts.filter(col("count") > budget.segment_turns).drop("count")
    )

    def build_windows(df: DataFrame, divided: bool) -> DataFrame:
        entries = df.select(col(key_col).alias("conversation"), entry.alias("entry"))
        segments = (
            _split_long_conversations(entries, budget)
            if divided
            else _build_single_segments(entries)
        )
        return _render_windows(
            _split_into_windows(segments, budget), budget
        ).withColumn("divided", lit(divided))

    windows = build_windows(
        anti_join_keys(keyed_turns, long_conv_keys, key_col), divided=False
    )
    if long_conv_keys.isEmpty():
        return windows
    long_conv_turns = split_by_bloom_filter(keyed_turns, long_conv_keys, key_col)[
        0
    ].join(long_conv_keys, key_col, "left_semi")
    return windows.union(build_windows(long_conv_turns, divided=True))


def parse_chat_windows(windows: DataFrame) -> DataFrame:
    """Parse the formatted ``text``, adding its new ``turns`` and its unescaped ``loss_text``."""

    def parse_turn(rendered_turn: Column) -> Column:
        parts = split(substr(rendered_turn, lit(len(OPENING) + 1)), ">")
        return struct(
            _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
        )

    def extract_span_text(span: Column) -> Column:
        return substr("text", span["start"] + 1, span["end"] - span["start"])

    def is_new_turn(rendered_turn: Column, turn_idx: Column) -> Column:
        return (turn_idx >= col("repeated_turns")) & (rendered_turn != "")

    return windows.withColumns(
        {
            "turns": transform(
                F.filter(split("text", CLOSING), is_new_turn), parse_turn
            ),
            "loss_text": _unescape(
                array_join(transform("loss_spans", extract_span_text), "")
            ),
        }
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of the window contents, for auditing.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline, and
    ``loss_sha256`` covers the text in the loss mask. SHA-256 does not support partial aggregation,
    so unlike formatting, this needs each conversation's text in one task. The windows of a
    single-segment conversation are already co-located and are hashed without another shuffle.
    """
    divided = col("divided")
    return _aggregate_digests(windows.filter(~divided)).union(
        _aggregate_digests(windows.filter(divided))
    )


def _aggregate_digests(windows: DataFrame) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    content = struct("first_turn", array_join(lines, "").alias("said"), "loss_text")
    turns_text, loss_text = (
        array_join(f"contents.{name}", "") for name in ("said", "loss_text")
    )
    return (
        parse_chat_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            sort_array(collect_list(content)).alias("contents"),
            F.sum(length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            sha2(turns_text, 256).alias("turns_sha256"),
            length(loss_text).cast("long").alias("loss_chars"),
            sha2(loss_text, 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _build_single_segments(entries: DataFrame) -> DataFrame:
    """Collect each conversation into a single segment, partitioned by ``conv_id``."""
    return (
        entries.groupBy(col("conversation.conv_id").alias("conv_id"))
        .agg(sort_array(collect_list("entry")).alias("turns"))
        .withColumns({"borrowed": lit(0), "offset": lit(0).cast("long")})
    )


def _split_long_conversations(entries: DataFrame, budget: TokenBudget) -> DataFrame:
    """Split long conversations into segments, each a bounded, ordered array of ``turns``.

    Each turn is assigned to one segment and replicated to later ones that may need it as context.
    The first ``borrowed`` turns of an array are such copies; the next is at position ``offset``.
    """
    entries_with_id = materialize(
        entries.withColumn("mark", monotonically_increasing_id())
    )
    ranked_entries = with_running_count(
        entries_with_id, ["conversation"], ["entry", "mark"]
    )
    position = col("preceding")
    last_position = col("total") - 1
    is_system = (position == 0) & (col("entry.role") == "system")
    context_end = when(is_system, last_position).otherwise(
        least(position + budget.history_turns, last_position)
    )
    first_segment, last_segment = (
        floor(pos / budget.segment_turns) for pos in (position, context_end)
    )
    return (
        ranked_entries.withColumn(
            "segment", explode(sequence(first_segment, last_segment))
        )
        .groupBy(col("conversation.conv_id").alias("conv_id"), "segment")
        .agg(
            sort_array(collect_list("entry")).alias("turns"),
            count_if(col("segment") > first_segment).cast("int").alias("borrowed"),
        )
        .withColumn("offset", col("segment") * budget.segment_turns)
    )


def _split_into_windows(segments: DataFrame, budget: TokenBudget) -> DataFrame:
    """Return one row per window with its ``turns``, ``first_turn`` and ``repeated_turns``."""
    turns, token_sums, num_pinned, boundaries = map(
        col, ("turns", "sums", "pinned", "cuts")
    )
    num_replicated = col("borrowed")
    offset = col("offset")

    def fits_budget(history_start: Column, turn_idx: Column) -> Column:
        return (
            token_sums[num_pinned]
            + token_sums[turn_idx + 1]
            - token_sums[history_start]
            <= budget.tokens
        )

    def build_boundary(turn_idx: Column) -> Column:
        def is_valid_start(start: Column) -> Column:
            return fits_budget(start, turn_idx) & (
                token_sums[turn_idx] - token_sums[start] <= budget.history_tokens
            )

        latest_start = greatest(turn_idx, num_pinned)
        candidate_starts = sequence(
            greatest(turn_idx - budget.history_turns, num_pinned), latest_start
        )
        history_start = coalesce(
            get(F.filter(candidate_starts, is_valid_start), 0), latest_start
        )
        return struct(history_start.alias("history"), turn_idx.alias("first"))

    def update_boundaries(acc: Column, turn_idx: Column) -> Column:
        current = element_at(acc, -1)
        in_window = (turn_idx <= greatest(current["first"], num_pinned)) | fits_budget(
            current["history"], turn_idx
        )
        return when(in_window, acc).otherwise(
            concat(acc, array(build_boundary(turn_idx)))
        )

    def build_window(boundary: Column, window_idx: Column) -> Column:
        first_new = boundary["first"]
        history_start = boundary["history"]
        end = coalesce(get(boundaries, window_idx + 1)["first"], size(turns))
        window_turns = concat(
            F.slice(turns, 1, num_pinned),
            F.slice(turns, history_start + 1, end - history_start),
        )
        return struct(
            window_turns.alias("turns"),
            (offset + first_new - num_replicated).alias("first_turn"),
            (num_pinned + first_new - history_start).alias("repeated_turns"),
        )

    # A segment starts at position 0 if it replicates all earlier turns, or history_turns + 1 turns.
    starts_conversation = (num_replicated == offset) | (
        num_replicated > budget.history_turns
    )
    has_system = starts_conversation & (turns[0]["role"] == "system")
    initial = array(build_boundary(num_replicated)).cast(
        "array<struct<history: int, first: int>>"
    )
    return (
        segments.withColumn("sums", _prefix_sums(turns["tokens"]))
        .withColumn("pinned", has_system.cast("int"))
        .withColumn(
            "cuts",
            aggregate(
                sequence(num_replicated, size(turns) - 1), initial, update_boundaries
            ),
        )
        # Unlike inline, explode lets Spark prune a branch that a filter on ``divided`` empties.
        .select("conv_id", explode(transform(boundaries, build_window)).alias("window"))
        .select("conv_id", "window.*")
    )


def _render_windows(windows: DataFrame, budget: TokenBudget) -> DataFrame:
    turns, rendered_turns, offsets = map(col, ("turns", "pieces", "starts"))

    def render_turn(turn: Column) -> Column:
        role = _escape(turn["role"])
        text = _escape(turn["text"])
        return concat(lit(OPENING), role, lit(">"), text, lit(CLOSING))

    def get_loss_span(turn: Column, turn_idx: Column) -> Column:
        start = offsets[turn_idx] + len(f"{OPENING}assistant>")
        end = offsets[turn_idx + 1] - len(CLOSING)
        span = struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        return when(
            (turn["role"] == "assistant") & (turn_idx >= col("repeated_turns")), span
        )

    total_tokens = aggregate(
        turns["tokens"], lit(0).cast("long"), lambda total, n: total + n
    )
    return (
        windows.withColumns(
            {"pieces": transform(turns, render_turn), "n_tokens": total_tokens}
        )
        .withColumn("starts", _prefix_sums(transform(rendered_turns, length)))
        .select(
            "conv_id",
            "first_turn",
            "repeated_turns",
            "n_tokens",
            (col("n_tokens") > budget.tokens).alias("over_budget"),
            array_join(rendered_turns, "").alias("text"),
            array_compact(transform(turns, get_loss_span)).alias("loss_spans"),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Return an array whose element i is the sum of the first i values."""
    return aggregate(
        values,
        array(lit(0)).cast("array<bigint>"),
        lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
    )


def _escape(text: Column) -> Column:
    for plain, escaped in _ESCAPES:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    for plain, escaped in reversed(_ESCAPES):
        text = replace(text, lit(escaped), lit(plain))
    return text
