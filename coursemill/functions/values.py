"""Scalar and array expressions shared across jobs."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in exports.
NULL_SENTINELS = ("", "None", "nan")
# Formats for the date in daily snapshot names and for load timestamps.
DATE_LABEL_FORMAT = "dd_MM_yyyy"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quoted(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return F.transform(F.array(value), func)[0]


def decode(code: Column, labels: Mapping, default: object = None) -> Column:
    """Map a code to its label, using ``default`` for unknown and null codes."""
    cases = (F.when(code == value, label) for value, label in labels.items())
    return F.coalesce(*cases, F.lit(default))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose conditions are true as a comma-separated string, in input order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def concat_with_spaces(columns: Sequence[str]) -> Column:
    """Concatenate string columns with spaces, treating nulls as empty and keeping separators."""
    return F.array_join(F.array(*columns), " ", "")


def join_non_null(values: Column, separator: str = ",") -> Column:
    """Join an array's non-null elements into a string. Returns null for a null array."""
    return F.array_join(values.cast("array<string>"), separator)


def extract_ids(entities: Column) -> Column:
    """Extract ids from an array of structs. Returns null if it is null, empty or missing any id."""
    ids = entities["id"]
    return F.when(
        (F.size(ids) > 0) & (F.size(F.array_compact(ids)) == F.size(ids)), ids
    )


def array_literal(values: Iterable, ddl: str = "array<string>") -> Column:
    """Build a single typed array literal from a short, possibly empty, Python list."""
    return F.from_json(F.lit(json.dumps(list(values), default=str)), ddl)


def parse_integer(text: Column) -> Column:
    """Parse a string such as ``5`` or ``5.0`` as an integer. Raises on invalid non-null input."""
    parsed = F.regexp_extract(text, r"\A\s*([+-]?\d+)(\.0*)?\s*\z", 1).try_cast(
        "bigint"
    )
    parse_error = F.raise_error(F.concat(F.lit("Not a whole number: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def format_timestamp_ntz(ts: Column, pattern: str) -> Column:
    """Format a ``timestamp_ntz``. Unlike ``date_format``, this ignores the session time zone."""
    return F.when(
        ts.isNotNull(), F.to_csv(F.struct(ts), {"timestampNTZFormat": pattern})
    )


def parse_utc_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 string as a UTC ``timestamp_ntz``, regardless of the session time zone.

    Strings without an offset are assumed to be UTC. Unparseable input returns null.
    """
    has_offset = text.rlike(r":\d\d(\.\d*)?\s*(Z|[+-]\d\d(:?\d\d)?)\s*\z")
    epoch_micros = F.unix_micros(text.try_cast("timestamp_ltz"))
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    utc_ts = F.timestamp_add("MICROSECOND", epoch_micros, epoch)
    return F.when(has_offset, utc_ts).otherwise(text.try_cast("timestamp_ntz"))


def words(text: Column) -> Column:
    """Tokenize text in any Unicode script into lowercase words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def word_bigrams(tokens: Column) -> Column:
    """Build space-separated bigrams from an array of words."""
    shifted = F.slice(tokens, 2, F.size(tokens))
    return F.array_compact(
        F.zip_with(tokens, shifted, lambda a, b: F.concat(a, F.lit(" "), b))
    )


def set_fingerprint(element_col: str) -> Column:
    """Aggregate distinct elements into a 128-bit set fingerprint without collecting them."""
    return F.struct(
        F.bit_xor(F.xxhash64(F.lit(1), element_col)).alias("left_half"),
        F.bit_xor(F.xxhash64(F.lit(2), element_col)).alias("right_half"),
    )
