"""Shred nested documents into one table per entity type.

An entity can occur in multiple documents with different values. The first occurrence of each id is
retained, and only its children are processed. There are two stages:

* :func:`pack` prunes each parsed document, within its row, to the columns of the target tables and
  the ids of their ancestors. No other data is shuffled.
* :func:`shred` traverses the hierarchy with one explode and one deduplication per level.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType, VariantType

from coursemill.functions.loose_json import Json, data_type, json_text, aliased_field
from coursemill.functions.trees import flatten_tree
from coursemill.functions.values import bind, extract_ids, quoted
from coursemill.operators.dedupe import first_per_key
from coursemill.runtime import checkpoint


@dataclass(frozen=True)
class Entity:
    """Mapping from one level of a nested document to an output table.

    Attributes:
        table: The output table name.
        member: The field of the parent that contains the entities.
        columns: The fields to keep, as DDL. Must include ``id``.
        id_lists: Array fields to convert to ``<member>_id``, an array of their elements' ids.
        children: The direct child entities.
        held_as: Whether the field is an array, an array of which only the first element is used,
            or a single object.
        nested_in: For a recursive entity, the field containing children of the same type. All
            depths are flattened before deduplication, which keeps the shallowest occurrence.
        first_per_id: Whether to keep only the first occurrence of each id. Null ids form one group.
        keep_blank: Whether to emit a row for an empty element or a parent with no elements.
        renamed: ``(field, alias)`` pairs for array fields whose names would otherwise collide.
        keep_lists: Whether to also keep the original ``id_lists`` fields as JSON strings.
    """

    table: str
    member: str
    columns: str
    id_lists: tuple[str, ...] = ()
    children: tuple["Entity", ...] = ()
    held_as: Literal["list", "first", "object"] = "list"
    nested_in: str | None = None
    first_per_id: bool = True
    keep_blank: bool = False
    renamed: tuple[tuple[str, str], ...] = ()
    keep_lists: bool = False

    def name_of(self, member: str) -> str:
        """Return the column name for a source field, applying its alias if it has one."""
        return dict(self.renamed).get(member, member)

    def list_columns(self) -> dict[str, str]:
        """Return the names and types of the columns derived from ``id_lists``."""
        names = list(map(self.name_of, self.id_lists))
        json_cols = dict.fromkeys(names if self.keep_lists else (), "string")
        return {f"{name}_id": "array<bigint>" for name in names} | json_cols

    def walk(self) -> Iterator["Entity"]:
        """Yield this entity and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def table_schema(self) -> StructType:
        """Return the schema of the entity's table."""
        list_fields = (
            f"{quoted(name)} {dtype}" for name, dtype in self.list_columns().items()
        )
        return data_type(", ".join([self.columns, *list_fields]))

    def children_towards(self, targets: Collection[str]) -> list["Entity"]:
        """Return the children that are target tables or ancestors of one."""
        return [
            child
            for child in self.children
            if any(e.table in targets for e in child.walk())
        ]


def pack(node: Json, entity: Entity, targets: Collection[str]) -> Column:
    """Pack an entity occurrence into a struct of its ``row``, id lists and required children.

    Each child is an array of ``struct<depth, pack>`` in which empty elements are null. Recursive
    entities are flattened.
    """
    value = node.read(_build_read_schema(entity, targets))
    return bind(value, lambda parsed: _pack_entity(parsed, node, entity, targets))


def _get_entity_fields(
    entity: Entity, targets: Collection[str]
) -> tuple[StructType, tuple[str, ...]]:
    """Return the columns and id lists to read: all for a target table, otherwise only the id."""
    if entity.table in targets:
        return data_type(entity.columns), entity.id_lists
    return data_type("id bigint"), ()


def _build_read_schema(entity: Entity, targets: Collection[str]) -> StructType:
    """Build one read schema for an entity and its descendants, stopping at recursive entities."""
    columns, id_lists = _get_entity_fields(entity, targets)
    field_types = dict.fromkeys(id_lists, data_type("array<struct<id bigint>>"))
    for child in entity.children_towards(targets):
        child_type = (
            VariantType() if child.nested_in else _build_read_schema(child, targets)
        )
        field_types[child.member] = (
            child_type if child.held_as == "object" else ArrayType(child_type)
        )
    nested_fields = (
        aliased_field(entity.name_of(name), dtype, name)
        for name, dtype in field_types.items()
    )
    return StructType(
        list({field.name: field for field in (*columns, *nested_fields)}.values())
    )


def _pack_entity(
    value: Column, node: Json, entity: Entity, targets: Collection[str]
) -> Column:
    columns, id_lists = _get_entity_fields(entity, targets)
    children = entity.children_towards(targets)
    name_of = entity.name_of
    nested_fields = {
        *map(name_of, id_lists),
        *(name_of(c.member) for c in children),
    } - set(columns.names)
    recursive_fields = {child.member for child in children if child.nested_in}
    fields = {
        "row": (
            value.dropFields(*map(quoted, sorted(nested_fields)))
            if nested_fields
            else value
        )
    }
    for name in id_lists:
        items = (
            node[name].records("id bigint")
            if name in recursive_fields
            else value[name_of(name)]
        )
        fields[f"{name_of(name)}_id"] = extract_ids(items)
        if entity.keep_lists:
            fields[name_of(name)] = bind(node[name].read("variant"), json_text)
    for index, child in enumerate(children):
        child_value = value[name_of(child.member)]
        fields[f"child_{index}"] = _extract_occurrences(
            child_value, node[child.member], child, targets
        )
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _extract_occurrences(
    field_value: Column, field_node: Json, entity: Entity, targets: Collection[str]
) -> Column:
    def pack_occurrence(value: Column, node: Json, depth: Column | int = 0) -> Column:
        packed = _pack_entity(value, node, entity, targets)
        occurrence = F.struct(F.lit(depth).alias("depth"), packed.alias("pack"))
        if entity.keep_blank:
            return occurrence
        return F.when(value["id"].isNotNull() | node.has_content(), occurrence)

    def pack_tree_node(entry: Column) -> Column:
        node = Json(entry["node"])
        value = node.read(_build_read_schema(entity, targets))
        return bind(value, lambda parsed: pack_occurrence(parsed, node, entry["depth"]))

    if entity.nested_in:
        return F.transform(flatten_tree(field_value, entity.nested_in), pack_tree_node)
    if entity.held_as == "object":
        return F.array(pack_occurrence(field_value, field_node))
    items = F.slice(field_value, 1, 1) if entity.held_as == "first" else field_value
    return F.transform(
        items, lambda value, position: pack_occurrence(value, field_node[position])
    )


def shred(
    packed_df: DataFrame,
    entity: Entity,
    targets: Collection[str],
    scope_cols: Sequence[str] = (),
    stored: bool = False,
    every_copy: bool = False,
) -> dict[str, DataFrame]:
    """Build the target tables for ``entity`` and its descendants, with ``scope_cols`` first.

    ``packed_df`` contains the entity's deduplicated occurrences: the fields from :func:`pack`, an
    integer array ``place`` used as the sort key, and the ``scope_cols`` within which deduplication
    applies (such as a crawl date). A level read by multiple tables is checkpointed unless it is
    already ``stored``. With ``every_copy``, descendant tables also include the duplicates and a
    ``precedence`` column that is lowest for the occurrence deduplication would keep.
    """
    children = entity.children_towards(targets)
    if len(children) + (entity.table in targets) > 1 and not stored:
        packed_df = checkpoint(packed_df)
    tables = (
        {entity.table: _select_entity_table(packed_df, entity, scope_cols)}
        if entity.table in targets
        else {}
    )
    for index, child in enumerate(children):
        child_df = _explode_child_entities(
            packed_df, f"child_{index}", child, scope_cols
        )
        keys = ["row.id", *scope_cols]
        deduped_df = (
            first_per_key(child_df, keys, "place") if child.first_per_id else child_df
        )
        tables |= shred(deduped_df, child, targets, scope_cols, every_copy=every_copy)
        if every_copy and child.table in targets:
            tables[child.table] = _select_entity_table(
                child_df, child, [*scope_cols, "struct(place) AS precedence"]
            )
    return tables


def _select_entity_table(
    packed_df: DataFrame, entity: Entity, leading_cols: Sequence[str]
) -> DataFrame:
    return packed_df.selectExpr(
        *leading_cols, "row.*", *map(quoted, entity.list_columns())
    )


def _explode_child_entities(
    parent_df: DataFrame, array_col: str, entity: Entity, scope_cols: Sequence[str]
) -> DataFrame:
    child_df = parent_df.selectExpr(
        *scope_cols, "place", f"posexplode_outer({array_col}) AS (position, copy)"
    )
    if not entity.keep_blank:
        child_df = child_df.filter("copy IS NOT NULL")
    sort_prefix = "array_prepend(place, copy.depth)" if entity.nested_in else "place"
    return child_df.selectExpr(
        *scope_cols, f"array_append({sort_prefix}, position) AS place", "copy.pack.*"
    )
