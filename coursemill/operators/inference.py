"""Schema inference for shredding JSON documents that have no declared schema."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from itertools import chain, count
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.values import quoted
from coursemill.operators.joins import skew_join
from coursemill.operators.shredding import Entity
from coursemill.runtime import materialize

# Objects with more distinct keys than this are assumed to have dynamic keys and are not flattened.
MAX_MEMBERS = 500
MAX_FIELDS = 10_000

Path = tuple[str, ...]
FieldTypes = Mapping[tuple[Path, int], set[str]]


def infer_entities(
    profile: DataFrame, root_table: str, nested_in: str
) -> Entity | None:
    """Infer a collection's entities from the ``field_census`` of all its documents.

    An array of objects with ids becomes an entity whose table is named after its path. Any other
    member becomes a column. Mixed types fall back to string, as do objects with too many keys and
    then the widest remaining objects, until at most ``MAX_FIELDS`` fields are left to collect.
    Returns None if the whole document falls back to string or there are no documents.
    """
    fields = profile.selectExpr(
        "path", "listed", "if(whole, 'integer', json_type) AS kind"
    )
    fields = materialize(fields.distinct())
    paths = fields.select("path").distinct()
    parents = paths.selectExpr("slice(path, 1, size(path) - 1) AS holder")
    ancestors = F.expr(
        "explode(transform(path, (_, steps) -> slice(path, 1, steps))) AS holder"
    )
    joined = skew_join(
        fields.select("*", ancestors), parents.groupBy("holder").count(), ["holder"]
    )
    widths = joined.groupBy(*fields.columns).agg(F.max("count").alias("width"))
    field_rows = (
        widths.filter(F.col("width") <= MAX_MEMBERS)
        .orderBy("width")
        .take(MAX_FIELDS + 1)
    )

    types = defaultdict(set)
    for path, array_depth, json_type, width in field_rows:
        if len(field_rows) <= MAX_FIELDS or width < field_rows[-1].width:
            types[tuple(path), array_depth] |= {json_type} - {"null"}
    return _infer_entity(dict(types), (), root_table, nested_in) if types else None


def _get_member_names(types: FieldTypes, path: Path) -> list[str]:
    return sorted(
        {field_path[-1] for field_path, _ in types if field_path[:-1] == path}
    )


def _assign_column_names(
    members: Iterable[str], id_lists: Collection[str] = ()
) -> dict[str, str]:
    """Assign each member a column name that is unique under Spark's case-insensitive resolution.

    Dots are reserved for flattened objects. An id list also reserves its name suffixed by ``_id``.
    """
    names, used = {}, set()
    for member in sorted(
        members, key=lambda name: (name != name.lower(), name in id_lists, name)
    ):
        base_name = member.replace(".", "_") or "_"
        suffixes = ("", "_id") if member in id_lists else ("",)
        candidates = chain(
            [base_name], (f"{base_name}_{number}" for number in count(2))
        )
        name = next(
            n for n in candidates if used.isdisjoint(n.casefold() + s for s in suffixes)
        )
        used.update(name.casefold() + s for s in suffixes)
        names[member] = name
    return names


def _is_entity_list(types: FieldTypes, path: Path) -> bool:
    """Check whether ``path`` is an array of objects with integer ids.

    A JSON path cannot express a name containing both quote characters, so its array stays a column.
    """
    has_ids = "integer" in types.get(((*path, "id"), 0), ())
    return (
        "object" in types.get((path, 1), ())
        and has_ids
        and not {'"', "'"} <= set(path[-1])
    )


def _infer_entity(types: FieldTypes, path: Path, table: str, nested_in: str) -> Entity:
    members = [name for name in _get_member_names(types, path) if name != "id"]
    is_recursive = bool(path) and nested_in in members
    children = [name for name in members if _is_entity_list(types, (*path, name))]
    id_lists = (*children, nested_in) if is_recursive else tuple(children)
    names = _assign_column_names(["id", *members], id_lists)
    columns = [
        _column(types, (*path, m), names[m]) for m in members if m not in id_lists
    ]
    return Entity(
        table,
        path[-1] if path else "",
        ", ".join(["id bigint", *columns]),
        id_lists,
        tuple(
            _infer_entity(types, (*path, m), f"{table}.{names[m]}", nested_in)
            for m in children
        ),
        nested_in=nested_in if is_recursive else None,
        renamed=tuple((member, names[member]) for member in id_lists),
    )


def _column(types: FieldTypes, path: Path, name: str) -> str:
    comment = "" if name == path[-1] else f" COMMENT '{quote(path[-1], safe='')}'"
    return f"{quoted(name)} {_infer_data_type(types, path, 0)}{comment}"


def _infer_data_type(types: FieldTypes, path: Path, array_depth: int) -> str:
    observed_types = types.get((path, array_depth), set())
    if observed_types == {"array"}:
        return f"array<{_infer_data_type(types, path, array_depth + 1)}>"
    if observed_types == {"object"} and (members := _get_member_names(types, path)):
        names = _assign_column_names(members)
        return f"struct<{', '.join(_column(types, (*path, m), names[m]) for m in members)}>"
    if observed_types == {"boolean"}:
        return "boolean"
    if observed_types == {"integer"}:
        return "bigint"
    return (
        "double"
        if observed_types and observed_types <= {"integer", "number"}
        else "string"
    )
