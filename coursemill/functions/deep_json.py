"""Parse JSON nested beyond the Spark parser's limit of 1,000 levels.

Containers nested beyond ``MAX_PARSE_DEPTH`` are *folded*: hex-encoded as strings wrapped in
markers. To traverse deeper, callers decode and reparse the current subtree, which makes the depth
limit relative to that subtree. This fallback applies only to input that the parser has rejected.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.functions.values import bind

MAX_PARSE_DEPTH = 400
# Above this size the parser may reject valid JSON because its VARIANT would exceed 128 MiB.
MAX_SAFE_BYTES = 64 * 1024 * 1024

_FOLD_START = '"coursemill-fold<'
_FOLD_END = '>coursemill-fold"'
_NEXT_BRACKET_PATTERN = r"""\G(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")*+[\[\]{}]"""


def parse_any_depth(text: Column) -> Column:
    """Parse JSON text into a VARIANT, returning null if it is invalid.

    Unparseable text over ``MAX_SAFE_BYTES`` raises an error, since it may be valid but too large.
    """
    size_error = F.raise_error(
        f"A JSON text of over {MAX_SAFE_BYTES} bytes could not be parsed."
    )
    size_check = F.when(F.octet_length(text) > MAX_SAFE_BYTES, size_error)
    return F.coalesce(
        F.try_parse_json(text),
        size_check.otherwise(F.try_parse_json(_encode_deep_nesting(text))),
    )


def restore_json_text(value: Column) -> Column:
    """Serialize a VARIANT to JSON, decoding any hex-encoded subtrees."""

    def decode_segment(segment: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, segment).otherwise(
            F.unhex(segment).cast("string")
        )

    def decode_subtrees(text: Column) -> Column:
        segments = F.split(
            F.replace(text, F.lit(_FOLD_END), F.lit(_FOLD_START)), _FOLD_START
        )
        decoded = F.array_join(F.transform(segments, decode_segment), "")
        return F.when(text.contains(_FOLD_END), decoded).otherwise(text)

    return bind(F.to_json(value), decode_subtrees)


def refolded(value: Column) -> Column:
    """Reparse a VARIANT so any encoded subtrees start ``MAX_PARSE_DEPTH`` levels below its root."""
    parse_error = F.raise_error(
        "A JSON text is invalid far below the depth that was checked."
    )
    return F.coalesce(
        bind(F.coalesce(restore_json_text(value), F.lit("null")), parse_any_depth),
        parse_error,
    )


def _encode_deep_nesting(text: Column) -> Column:
    def scan_token(acc: Column, token: Column) -> Column:
        offset = acc["reached"] + F.length(token)
        is_open = token.substr(-1, 1).isin("[", "{").cast("int")
        at_limit = acc["depth"] + is_open == MAX_PARSE_DEPTH
        bounds = acc["cuts"]
        return F.struct(
            offset.alias("reached"),
            (acc["depth"] + 2 * is_open - 1).alias("depth"),
            F.when(at_limit, F.array_append(bounds, offset - is_open))
            .otherwise(bounds)
            .alias("cuts"),
        )

    def encode_subtrees(acc: Column) -> Column:
        def encode_segment(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(acc["cuts"], index + 1), F.length(text))
            segment = F.substr(text, start + 1, end - start)
            encoded = F.concat(F.lit(_FOLD_START), F.hex(segment), F.lit(_FOLD_END))
            return F.when(index % 2 == 0, segment).otherwise(encoded)

        return F.array_join(F.transform(acc["cuts"], encode_segment), "")

    initial = F.expr(
        "(0, 0, array(0))::struct<reached int, depth int, cuts array<int>>"
    )
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(_NEXT_BRACKET_PATTERN), 0),
        initial,
        scan_token,
        encode_subtrees,
    )
