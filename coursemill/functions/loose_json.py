"""Permissive access to JSON with an inconsistent schema.

Text is parsed once into a VARIANT. Each value is then cast to the requested type, or to null if the
cast fails. Numbers may be quoted and codes may be unquoted numbers. Non-arrays have no elements and
non-objects have no fields. A malformed value never affects other values.

Numbers read as strings are normalized, so ``10.10`` becomes ``10.1``. Objects and arrays read as
strings are serialized to JSON.
"""

from dataclasses import dataclass
from functools import cache
from typing import Self
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from coursemill.functions.deep_json import parse_any_depth, restore_json_text
from coursemill.functions.values import quoted


@cache
def data_type(ddl: str) -> DataType:
    """Parse a DDL string, such as ``"id bigint, tags array<string>"``, into a data type."""
    return DataType.fromDDL(ddl)


def aliased_field(name: str, field_type: DataType, json_key: str) -> StructField:
    """Build a field mapped to a differently named JSON key, stored in the field's DDL comment."""
    metadata = {} if name == json_key else {"comment": quote(json_key, safe="")}
    return StructField(name, field_type, metadata=metadata)


def _get_json_key(field: StructField) -> str:
    return (
        unquote(field.metadata["comment"])
        if "comment" in field.metadata
        else field.name
    )


def _with_string_leaves(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(_get_json_key(f), _with_string_leaves(f.dataType))
                for f in dtype
            ]
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_string_leaves(dtype.elementType))
    return dtype if isinstance(dtype, VariantType) else StringType()


@dataclass(frozen=True)
class Json:
    """A lazy reference to a JSON path within a VARIANT.

    Indexing by key or position only extends the path. This avoids extracting intermediate
    VARIANTs, for which Spark rebuilds the entire subtree each time.
    """

    root: Column
    path: str | Column = "$"

    @classmethod
    def parsed(cls, result: Column) -> Self:
        """Return a reference to the value in a :func:`parse` result."""
        return cls(result, "$[0]")

    def __getitem__(self, key: str | Column) -> "Json":
        """Select an object field by name, or an array element by an index column."""
        if isinstance(key, Column):
            return Json(self.root, F.format_string("%s[%d]", F.lit(self.path), key))
        suffix = f"['{key}']" if '"' in key else f'["{key}"]'
        is_literal = isinstance(self.path, str)
        return Json(
            self.root,
            self.path + suffix if is_literal else F.concat(self.path, F.lit(suffix)),
        )

    def read(self, dtype: DataType | str) -> Column:
        """Cast the value to ``dtype``.

        Scalars are cast via string, so for an integer type ``"7"`` yields 7 and ``1.5`` null.
        """
        dtype = data_type(dtype) if isinstance(dtype, str) else dtype
        return F.try_variant_get(
            self.root, self.path, _with_string_leaves(dtype).json()
        ).try_cast(dtype)

    def records(self, fields_ddl: str) -> Column:
        """Read an array of structs with the given fields. Returns null for non-arrays."""
        return self.read(f"array<struct<{fields_ddl}>>")

    def elements(self) -> Column:
        """Return the array elements as VARIANTs, or null for non-arrays."""
        return F.try_variant_get(self.root, self.path, "array<variant>")

    def length(self) -> Column:
        """Return the array length without reading nested objects, or null for non-arrays."""
        return F.array_size(F.try_variant_get(self.root, self.path, "array<boolean>"))

    def has_content(self) -> Column:
        """Check whether the value is an object with a non-null field. Null counts as false."""
        fields = F.try_variant_get(self.root, self.path, "map<string,string>")
        return F.size(F.array_compact(F.map_values(fields))) > 0


@cache
def parse(column: str) -> Column:
    """Parse a string column for :meth:`Json.parsed`. Returns null unless it is all valid JSON.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array followed by its checksum, which is the second element only for valid input.
    """
    checksum = F.xxhash64(quoted(column))

    def verify_checksum(parsed: Column) -> Column:
        return F.when(F.try_variant_get(parsed, "$[1]", "bigint") == checksum, parsed)

    wrapped = F.concat(F.lit("["), quoted(column), F.lit(","), checksum, F.lit("]"))
    return F.transform(F.transform(F.array(wrapped), parse_any_depth), verify_checksum)[
        0
    ]


def parse_json_column(column: str) -> Json:
    """Parse a string column into a :class:`Json` reference. Invalid JSON reads as null."""
    return Json.parsed(parse(column))


def json_text(value: Column) -> Column:
    """Serialize a VARIANT to JSON, keeping null fields. A top-level JSON null becomes SQL null."""
    return F.when(~F.is_variant_null(value), restore_json_text(value))


def is_empty_list(column: str) -> Column:
    """Check whether a string column equals ``[]``, ignoring JSON whitespace."""
    return F.col(column).rlike(r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z")
