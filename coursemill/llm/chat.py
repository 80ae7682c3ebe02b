"""Format conversations as training text using only native Spark expressions.

Each turn is rendered as ``<turn>ROLE<text>TEXT</turn>`` followed by a newline. Consecutive messages
with the same role are merged into one turn with one ``<text>`` per message. Control tokens inside a
role or text are escaped by inserting a backslash after ``<``, even if backslashes are already
present. All other text is unchanged, so every message round-trips exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.tables import store
from coursemill.operators.joins import null_safe_join
from coursemill.operators.numbering import add_row_numbers

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_CONTROL_NAME_LOOKAHEAD = r"(?=\\*+(?:turn|text|/turn)>)"
_TURNS_TYPE = "array<struct<role: string, texts: array<string>>>"
_SPANS_TYPE = "array<struct<start: int, length: int>>"
_ADJACENT_ROLE_COLUMNS = ("role_before", "role_after")


def escape(text: Column) -> Column:
    """Escape all control tokens in the text."""
    return F.regexp_replace(text, "<" + _CONTROL_NAME_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Restore the control tokens escaped by :func:`escape`."""
    return F.regexp_replace(text, r"<\\" + _CONTROL_NAME_LOOKAHEAD, "<")


def format_conversations(
    messages: DataFrame, target_role: str = "assistant", piece_rows: int = 512
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, piece, text, loss_spans``.

    Conversations are split into chunks of at most ``piece_rows`` rows to bound task memory.
    ``piece`` is the zero-based chunk index. ``loss_spans`` holds the zero-based ``start`` and the
    ``length``, in code points, of each ``target_role`` message. A final column, ``whole``, flags
    single-chunk conversations so that consumers only need to reassemble the rest.

    A turn may span several chunks, with its header in the first and its end token in the last.
    Concatenating the chunks in order produces the same text regardless of ``piece_rows``.

    Rows are ordered by ``turn`` (nulls last), role and text. Null roles and texts are treated as
    empty. Duplicate rows are kept, texts are never truncated, and rows with a null ``conv_id`` form
    one conversation. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    entries = messages.select(
        "conv_id",
        F.struct(
            F.isnull("turn").alias("unnumbered"),
            "turn",
            escape(F.coalesce("role", F.lit(""))).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("entry"),
    )
    chunks = _split_conversations(entries, piece_rows).groupBy(
        "conv_id", "piece", "whole"
    )
    merged = chunks.agg(
        _merge_consecutive_roles(F.sort_array(F.collect_list("entry"))).alias("turns"),
        F.count("entry").alias("n_rows"),
        *(F.max(name).alias(name) for name in _ADJACENT_ROLE_COLUMNS),
    )
    segments = _build_segments(
        F.col("turns"), target_role, *map(F.col, _ADJACENT_ROLE_COLUMNS)
    )
    with_segments = merged.filter("n_rows > 0").withColumn("parts", segments)
    return with_segments.select(
        "conv_id",
        "piece",
        F.array_join("parts.text", "").alias("text"),
        _compute_loss_spans(F.col("parts")).alias("loss_spans"),
        "whole",
    )


def parse_messages(formatted: Column) -> Column:
    """Parse formatted text back into an ordered array of ``role, text`` structs.

    The role is null for messages that continue the previous chunk's last turn.
    """

    def parse_turn(fields: Column) -> Column:
        role_name = unescape(F.substr(fields[0], F.lit(len(TURN_START) + 1)))
        role = F.when(fields[0] != "", role_name).alias("role")
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    turns = F.transform(
        F.split(formatted, TURN_END), lambda turn: F.split(turn, TEXT_START)
    )
    return F.flatten(F.transform(turns, parse_turn))


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span, in order."""
    return F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )


def _split_conversations(entries: DataFrame, piece_rows: int) -> DataFrame:
    """Assign rows to chunks by adding the ``piece`` and ``whole`` columns.

    Only long conversations need row numbering, which is distributed across tasks. Each row at a
    chunk boundary passes its role to the adjacent chunk in an extra row with a null ``entry``.
    """
    row_counts = entries.groupBy("conv_id").count()
    long_ids = store(row_counts.filter(F.col("count") > piece_rows).select("conv_id"))
    unsplit = entries.selectExpr("*", "0L AS piece", "true AS whole")
    unsplit = unsplit.withColumns(
        dict.fromkeys(_ADJACENT_ROLE_COLUMNS, F.lit(None).cast("string"))
    )
    if long_ids.isEmpty():
        return unsplit
    long_conv_rows = null_safe_join(entries, long_ids, ["conv_id"], "left_semi")
    long_conv_rows = store(
        long_conv_rows.withColumn("tie_break", F.monotonically_increasing_id())
    )
    numbered = add_row_numbers(
        long_conv_rows, ["conv_id", "entry", "tie_break"], "place"
    )
    conv_offsets = numbered.groupBy("conv_id").agg(F.min("place").alias("first_place"))
    with_chunk_index = null_safe_join(numbered, conv_offsets, ["conv_id"]).selectExpr(
        "conv_id",
        "entry AS own",
        f"(place - first_place) div {piece_rows} AS home",
        f"(place - first_place) % {piece_rows} AS rank",
    )
    deltas_sql = (
        f"sequence(if(rank = 0 AND home > 0, -1, 0), if(rank = {piece_rows - 1}, 1, 0))"
    )
    chunked = with_chunk_index.withColumn(
        "side", F.explode(F.expr(deltas_sql))
    ).selectExpr(
        "conv_id",
        "if(side = 0, own, NULL) AS entry",
        "home + side AS piece",
        "false AS whole",
        "if(side = 1, own.role, NULL) AS role_before",
        "if(side = -1, own.role, NULL) AS role_after",
    )
    return null_safe_join(unsplit, long_ids, ["conv_id"], "left_anti").unionByName(
        chunked
    )


def _merge_consecutive_roles(entries: Column) -> Column:
    """Merge consecutive entries with the same role into a single turn."""

    def merge_entry(turns: Column, entry: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        merged = last_turn.withField(
            "texts", F.array_append(last_turn["texts"], entry["text"])
        )
        new_turn = F.struct(
            entry["role"].alias("role"), F.array(entry["text"]).alias("texts")
        )
        with_merged_turn = F.concat(
            F.slice(turns, 1, F.size(turns) - 1), F.array(merged)
        )
        with_new_turn = F.concat(turns, F.array(new_turn))
        return F.when(last_turn["role"] == entry["role"], with_merged_turn).otherwise(
            with_new_turn
        )

    return F.aggregate(entries, F.array().cast(_TURNS_TYPE), merge_entry)


def _build_segments(
    turns: Column, target_role: str, role_before: Column, role_after: Column
) -> Column:
    """Build the output text segments, flagging those that contribute to the loss."""

    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return F.array(F.struct(text.alias("text"), F.lit(in_loss).alias("trained")))

    def render_turn(turn: Column, index: Column) -> Column:
        in_loss = turn["role"] == target_role
        texts = F.transform(
            turn["texts"],
            lambda text: F.concat(
                make_segment(F.lit(TEXT_START)), make_segment(text, in_loss)
            ),
        )
        is_continuation = (index == 0) & role_before.eqNullSafe(turn["role"])
        has_continuation = role_after.eqNullSafe(turn["role"]) & (
            index == F.size(turns) - 1
        )
        header = F.when(is_continuation, "").otherwise(
            F.concat(F.lit(TURN_START), turn["role"])
        )
        footer = F.when(has_continuation, "").otherwise(TURN_END)
        return F.concat(make_segment(header), F.flatten(texts), make_segment(footer))

    return F.flatten(F.transform(turns, render_turn))


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(offset: Column, spans: Column) -> Column:
        return F.struct(offset.alias("reached"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        spans = acc["spans"]
        span = F.struct(acc["reached"].alias("start"), length.alias("length"))
        spans = F.when(segment["trained"], F.concat(spans, F.array(span))).otherwise(
            spans
        )
        return make_state(acc["reached"] + length, spans)

    return F.aggregate(
        segments, make_state(F.lit(0), F.array().cast(_SPANS_TYPE)), add_segment
    )["spans"]
