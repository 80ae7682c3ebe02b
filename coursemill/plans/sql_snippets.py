"""DuckDB SQL snippets shared by the ``*_sql`` modules."""


def value(json: str, path: str, sql_type: str = "VARCHAR") -> str:
    """Extract a JSON field as ``sql_type``, or null if it is missing or the cast fails."""
    return f"TRY_CAST(json_extract_string({json}, '$.{path}') AS {sql_type})"


def values(json: str, columns: str) -> str:
    """Build a select list of JSON fields from ``name [type], ...``. Types default to VARCHAR."""
    column_specs = (column.split() for column in columns.split(","))
    return ", ".join(f'{value(json, *spec)} AS "{spec[0]}"' for spec in column_specs)


def items(json: str, field: str) -> str:
    """Extract the elements of a JSON array field, or no elements if it is not an array."""
    return f"json_extract({json}, '$.{field}[*]')"


def length(json: str, field: str) -> str:
    """Get the length of a JSON array field, or null if it is not an array."""
    return f"if(json_type({json}, '$.{field}') = 'ARRAY', len({items(json, field)})::INT, NULL)"


def json_text(json: str, field: str) -> str:
    """Serialize a field as compact JSON with sorted keys. Null or missing fields yield null."""
    return f"nullif(json_normalize(json_extract({json}, '$.{field}'))::VARCHAR, 'null')"


def extract_ids(elements: str) -> str:
    """Extract the id of each list element, using null for missing ids."""
    return f"list_transform({elements}, lambda x: {value('x', 'id', 'BIGINT')})"


def join_list(elements: str, separator: str = ",") -> str:
    """Join a list's non-null elements into a string, which is empty if there are none."""
    return f"coalesce(list_aggregate({elements}, 'string_agg', '{separator}'), '')"


def join_json_array(json: str, field: str, separator: str = ",") -> str:
    """Join a JSON array of scalars into a string. Non-array fields yield null."""
    scalars = f"json_extract_string({json}, '$.{field}[*]')"
    return f"if(json_type({json}, '$.{field}') = 'ARRAY', {join_list(scalars, separator)}, NULL)"


def answers(table: str, request_keys: str) -> str:
    """Build a query for the latest HTTP 200 response with valid JSON per logged request."""
    return f"""
        SELECT * FROM {table} WHERE http_status = 200 AND json_valid(body)
        QUALIFY row_number() OVER (PARTITION BY {request_keys} ORDER BY fetch_id DESC) = 1"""


def nullify_missing(column: str) -> str:
    """Cast a column to VARCHAR and replace missing-value placeholders with null."""
    return (
        f"""if("{column}"::VARCHAR IN ('', 'None', 'nan'), NULL, "{column}"::VARCHAR)"""
    )


def status_code_to_label(code: str) -> str:
    """Map a portal status code to its label."""
    return f"""
        CASE {code} WHEN 'AC' THEN 'одобрено' WHEN 'AR' THEN 'архив' WHEN 'EX' THEN 'на экспертизе'
                    WHEN 'RE' THEN 'на доработке' ELSE 'в работе' END"""


def union(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


STATES = """(VALUES (1, 'в работе'), (2, 'на экспертизе'), (3, 'на доработке'), (4, 'одобрено'),
                    (5, 'архив')) states(state_id, state_name)"""
LEVELS = """(VALUES (1, 'бакалавриат'), (2, 'магистратура'),
                    (3, 'специалитет')) levels(level_id, level_name)"""
CURRENT_TOOLS = """(
    SELECT * FROM tool_records
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_id DESC) = 1)"""
