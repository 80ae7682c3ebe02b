"""Transformations for struct and array columns."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from coursemill.functions.loose_json import json_text
from coursemill.functions.values import column, extract_ids, quoted


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is an array, map or struct."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def _is_array_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, ArrayType)


def _leaf_paths(
    struct: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in struct:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names. Arrays are left unchanged."""
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('.'.join(path))}"
            for path in _leaf_paths(df.schema)
        )
    )


def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Select the columns that start with ``prefix`` and strip it from their names."""
    prefixed_cols = [name for name in df.columns if name.startswith(prefix)]
    return df.select(
        *(column(name).alias(name.removeprefix(prefix)) for name in prefixed_cols)
    )


def explode_each(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each column in turn, keeping rows with null or empty arrays. Skip non-arrays."""
    for name in columns:
        if _is_array_column(df, name):
            df = df.withColumn(name, F.explode_outer(column(name)))
    return df


def replace_with_ids(
    df: DataFrame, columns: Sequence[str], drop: bool = True
) -> DataFrame:
    """Add ``<column>_id``: a struct's id, or :func:`extract_ids` of an array of structs."""
    id_cols = {
        f"{name}_id": (
            extract_ids(column(name))
            if _is_array_column(df, name)
            else column(name)["id"]
        )
        for name in columns
    }
    return df.withColumns(id_cols).drop(*(columns if drop else ()))


def variants_to_json(df: DataFrame) -> DataFrame:
    """Serialize every VARIANT column to a JSON string."""
    json_cols = {
        name: json_text(column(name)) for name, dtype in df.dtypes if dtype == "variant"
    }
    return df.withColumns(json_cols) if json_cols else df


def cast_all_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, serializing nested types as JSON. Nulls are preserved."""

    def to_string(field: StructField) -> Column:
        if is_nested(field.dataType):
            return F.to_json(column(field.name), {"ignoreNullFields": "false"})
        return column(field.name).cast("string")

    return df.withColumns({field.name: to_string(field) for field in df.schema})


def zip_arrays(arrays: Mapping[str, Column]) -> Column:
    """Zip named arrays by position into an array of structs, padding shorter ones with nulls."""
    return F.arrays_zip(
        *(F.coalesce(arr, F.array()).alias(name) for name, arr in arrays.items())
    )
