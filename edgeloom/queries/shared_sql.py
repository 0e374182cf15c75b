"""DuckDB SQL fragments shared by the expected-result queries."""


def edge_id_sql(
    src: str = "fromid", label: str = "relationtype", dst: str = "toid"
) -> str:
    """Build the expression for an edge's document id."""
    return f"url_encode(concat_ws('_', {src}, {label}, {dst}))"


def string_field_sql(path: str, document: str = "doc") -> str:
    """Build an expression that returns a JSON field if it is a string, and null otherwise."""
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {document} ->> '$.{path}' END"


def json_object_sql(text: str) -> str:
    """Build an expression that returns ``text`` if it is a JSON object, and null otherwise."""
    return f"CASE WHEN json_type(try_cast({text} AS JSON)) = 'OBJECT' THEN {text} END"


def members_sql(path: str, field: str) -> str:
    """Build an expression that extracts the non-null ``field`` values from a JSON array in ``settings``."""
    return f"list_filter(json_extract_string(settings, '$.{path}[*].{field}'), lambda x: x IS NOT NULL)"


def exposure_sql(source: str) -> str:
    """Build a subquery that adds ``settings``, the exposure flags and ``verdict`` to resources or requests."""
    return f"""(
        SELECT *, CASE WHEN type <> 'database' THEN 'not_applicable' WHEN settings IS NULL THEN 'unreadable'
                       WHEN is_public AND (unfiltered OR lists_address) THEN 'exposed' ELSE 'compliant' END AS verdict
        FROM (SELECT *, coalesce(settings ->> '$.publicNetworkAccess', 'Enabled') = 'Enabled' AS is_public,
                     coalesce(settings ->> '$.isVirtualNetworkFilterEnabled', 'false') = 'false' AS unfiltered,
                     len({members_sql("ipRules", "ipAddressOrRange")}) > 0 AS lists_address
              FROM (SELECT *, {json_object_sql("coalesce(properties, '{}')")} AS settings FROM {source})))"""


EDGE_FIELDS = f"""relationtype AS label, {edge_id_sql()} AS id, true AS _isEdge,
    url_encode(fromid) AS _vertexId, url_encode(toid) AS _sink"""

STORED_CTE = f"""stored AS (
    SELECT *, coalesce(json_type(doc, '$._isEdge') = 'BOOLEAN' AND (doc ->> '$._isEdge') = 'true', false) AS is_edge,
           {string_field_sql("entity")} AS entity, {string_field_sql("label")} AS label,
           {string_field_sql("age")} AS age, {string_field_sql("_vertexId")} AS _vertexId,
           {string_field_sql("_sink")} AS _sink, {string_field_sql("_sinkPartition")} AS _sinkPartition
    FROM (SELECT *, {json_object_sql("body")} AS doc FROM stored_documents))"""

LAST_PERSON_CHANGE_CTE = """last_change AS (
    SELECT * FROM person_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""

UNIQUE_PERSONS_CTE = """people AS (
    SELECT * FROM persons WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST, age DESC NULLS LAST) = 1)"""

TOPOLOGY_CTES = """vertices AS (SELECT DISTINCT id FROM persons WHERE id IS NOT NULL),
    edges AS (
        SELECT DISTINCT fromid AS src, toid AS dst, relationtype AS label FROM relations
        WHERE fromid IN (SELECT id FROM vertices) AND toid IN (SELECT id FROM vertices) AND fromid <> toid),
    links AS (SELECT DISTINCT src, dst FROM edges),
    neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
    contacts AS (
        SELECT src, dst FROM edges WHERE label = 'knows' UNION SELECT dst, src FROM edges WHERE label = 'knows')"""

FIELD_PATTERN = r'(?:"(?:[^"\\]|\\.)*"|[^,"]*)'


def field_values_sql(record: str) -> str:
    """Build an expression that parses a delimited record into field values, or null if its quoting is malformed."""
    return rf"""CASE WHEN regexp_full_match({record}, '(?s){FIELD_PATTERN}(,{FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all({record} || ',', '(?s){FIELD_PATTERN},'),
        lambda f: CASE WHEN f[1] = '"' THEN regexp_replace(f[2:-3], '\\(["\\])', '\1', 'g')
                       WHEN f <> ',' THEN f[1:-2] END) END"""


def split_lines_sql(files: str, skip_lines: int = 0) -> str:
    """Build a subquery that splits archived files into non-empty lines."""
    return rf"""(
        SELECT * FROM (
            SELECT file_path, modified_at, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
            FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS parts
                  FROM {files}))
        WHERE line <> '' AND line_no > {skip_lines})"""


def records_sql(lines: str) -> str:
    """Build the ``headers``, ``records`` and ``good`` CTEs from the given lines."""
    return f"""parsed AS (
        SELECT *, split_part(split_part(file_path, '/', -1), '.', 1) AS table_name, {field_values_sql("line")} AS cells,
               line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header
        FROM {lines}),
    headers AS (
        SELECT file_path, table_name,
               CASE WHEN list_unique(list_filter(cells, lambda c: c <> '')) = len(cells) THEN cells END AS names
        FROM parsed WHERE is_header),
    records AS (
        SELECT parsed.*, names,
               CASE WHEN names IS NULL THEN 'bad_header' WHEN cells IS NULL THEN 'broken_quoting'
                    WHEN len(cells) < len(names) THEN 'too_few_fields'
                    WHEN len(cells) > len(names) THEN 'too_many_fields' END AS reason
        FROM parsed JOIN headers USING (file_path) WHERE NOT is_header),
    good AS (SELECT * FROM records WHERE reason IS NULL)"""


def cells_sql(*column_names: str) -> str:
    """Build a select list that extracts columns from the ``good`` CTE by header name."""
    return ", ".join(
        f"cells[list_position(names, '{name}')] AS {name}" for name in column_names
    )


RAW_RECORDS_CTES = f"""{records_sql(split_lines_sql("raw_files"))},
    raw_person AS (
        SELECT file_path, modified_at, line_no, {cells_sql("id", "name", "age", "town")}
        FROM good WHERE table_name = 'person'),
    raw_relation AS (
        SELECT file_path, modified_at, line_no, {cells_sql("fromid", "toid", "relationtype", "since")}
        FROM good WHERE table_name = 'relation')"""
