"""Expected results of the curation queries, in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from edgeloom.queries.shared_sql import UNIQUE_PERSONS_CTE, edge_id_sql


def _column_profile_sql(table: str, name: str) -> str:
    top_value_sql = f"FROM {table} WHERE {name} IS NOT NULL GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1"
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(*) FILTER ({name} = '') AS empty_count,
           count(DISTINCT {name}) AS distinct_count, CAST(max(length({name})) AS INT) AS max_length,
           count(*) FILTER (regexp_matches({name}, '[^A-Za-z0-9._~-]')) AS unsafe_count,
           (SELECT {name} {top_value_sql}) AS top_value, coalesce((SELECT count(*) {top_value_sql}), 0) AS top_count
    FROM {table}"""


def _normalize_text_sql(expr: str) -> str:
    return f"translate(trim({expr}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def _partition_key_stats_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS candidate, count(*) AS partition_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS documents,
           coalesce(max(size), 0) AS largest_partition,
           coalesce(max(size) FILTER (home IS NULL), 0) AS null_key_documents,
           CAST(coalesce(sum(crossing), 0) AS BIGINT) AS crossing_edges
    FROM (SELECT s.{name} AS home, count(*) AS size, count(*) FILTER (s.{name} IS DISTINCT FROM d.{name}) AS crossing
          FROM placed JOIN people s ON s.id = fromid JOIN people d ON d.id = toid GROUP BY ALL)"""


CURATED_COLUMN_PROFILE = " UNION ALL ".join(
    [_column_profile_sql("persons", name) for name in ("id", "name", "age")]
    + [
        _column_profile_sql("relations", name)
        for name in ("fromid", "toid", "relationtype")
    ]
)

GRAPH_INTEGRITY_REPORT = f"""
WITH findings AS (
    SELECT 'missing_vertex' AS finding, subject, count(*) AS occurrences
    FROM (SELECT fromid AS subject FROM relations
          UNION ALL SELECT toid FROM relations WHERE toid IS DISTINCT FROM fromid)
    WHERE subject IS NOT NULL AND NOT EXISTS (FROM persons WHERE id = subject) GROUP BY subject
    UNION ALL SELECT 'duplicate_vertex', id, count(*) FROM persons WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL SELECT 'edge_id_collision', {edge_id_sql()}, count(*)
              FROM (SELECT DISTINCT * FROM relations) GROUP BY 2 HAVING count(*) > 1
    UNION ALL SELECT 'null_vertex_id', NULL, count(*) FROM persons WHERE id IS NULL
    UNION ALL SELECT 'null_endpoint', NULL, count(*) FROM relations WHERE fromid IS NULL OR toid IS NULL)
SELECT * FROM findings WHERE occurrences > 0
"""

DOCUMENT_ID_VALIDATION = f"""
WITH ids AS (SELECT 'vertex' AS kind, id FROM persons UNION ALL SELECT 'edge', {edge_id_sql()} FROM relations),
problems AS (
    SELECT *, 'missing' AS problem FROM ids WHERE coalesce(id, '') = ''
    UNION ALL SELECT *, 'too_long' FROM ids WHERE length(id) > 255
    UNION ALL SELECT *, 'unencoded' FROM ids WHERE kind = 'vertex' AND url_encode(id) <> id)
SELECT *, count(*) AS documents FROM problems GROUP BY ALL
"""

DANGLING_EDGE_REPAIR = f"""
WITH alike AS (
    SELECT {_normalize_text_sql("id")} AS folded, min(id) AS meant FROM persons GROUP BY 1 HAVING count(DISTINCT id) = 1),
fixes AS (
    SELECT given, coalesce(meant, given) AS fixed,
           CASE WHEN given IN (SELECT id FROM persons) THEN 'none'
                WHEN meant IS NULL THEN 'placeholder' ELSE 'matched' END AS fix
    FROM (SELECT fromid AS given FROM relations UNION SELECT toid FROM relations)
    LEFT JOIN alike ON folded = {_normalize_text_sql("given")})
SELECT fromid, toid, relationtype, count(*) AS copies,
       s.fix AS from_fix, s.fixed AS new_fromid, d.fix AS to_fix, d.fixed AS new_toid
FROM relations JOIN fixes s ON s.given = fromid JOIN fixes d ON d.given = toid
WHERE s.fix <> 'none' OR d.fix <> 'none' GROUP BY ALL
"""

PARTITION_KEY_CANDIDATES = f"""
WITH {UNIQUE_PERSONS_CTE},
placed AS (SELECT fromid, toid FROM (SELECT DISTINCT * FROM relations) UNION ALL SELECT id, id FROM people)
{" UNION ALL ".join(map(_partition_key_stats_sql, ("id", "name", "age")))}
"""

FEED_DELIVERY_REPORT = """
WITH deliveries AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 AS delay
    FROM (SELECT 'person_changes' AS feed, * FROM person_changes
          UNION ALL BY NAME SELECT 'relation_changes' AS feed, * FROM relation_changes))
SELECT feed, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS arrival_date, count(DISTINCT change_id) AS changes,
       count(*) - changes AS repeats, count(DISTINCT change_id) FILTER (delay < 0) AS early,
       count(DISTINCT change_id) FILTER (delay > 7200) AS late, max(delay) AS longest_delay_seconds
FROM deliveries GROUP BY feed, arrival_date
"""

RELATION_CHANGES_MERGE = """
WITH latest AS (
    SELECT * FROM relation_changes WHERE fromid IS NOT NULL AND toid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fromid, toid, relationtype ORDER BY changed_at DESC, change_id DESC) = 1),
known AS (SELECT DISTINCT * FROM relations WHERE fromid IS NOT NULL AND toid IS NOT NULL)
SELECT coalesce(k.fromid, c.fromid) AS fromid, coalesce(k.toid, c.toid) AS toid,
       coalesce(k.relationtype, c.relationtype) AS relationtype,
       CASE WHEN op IS NULL THEN 'unchanged' WHEN k.fromid IS NULL THEN 'added' ELSE 'restated' END AS origin,
       changed_at
FROM known k FULL JOIN latest c
  ON k.fromid = c.fromid AND k.toid = c.toid AND k.relationtype IS NOT DISTINCT FROM c.relationtype
WHERE op IS DISTINCT FROM 'delete'
"""

PERSON_HISTORY = f"""
WITH {UNIQUE_PERSONS_CTE},
moments AS (
    SELECT id, changed_at, name, age, op <> 'delete' AS present FROM person_changes WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT id, NULL, name, age, true FROM people),
turns AS (
    SELECT * FROM moments WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER w
         OR present AND (name IS DISTINCT FROM lag(name) OVER w OR age IS DISTINCT FROM lag(age) OVER w))
SELECT id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST) AS valid_to,
       name, age
FROM turns QUALIFY present
"""

EDGE_KEYS_AS_OF = """
WITH ends AS (
    SELECT change_id, changed_at, true AS is_source, fromid AS id FROM relation_changes
    UNION SELECT change_id, changed_at, false, toid FROM relation_changes),
states AS (
    SELECT id, changed_at, op <> 'delete' AS present, name FROM person_changes
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT id, TIMESTAMPTZ '0001-01-01 00:00:00+00', true, max(name) FROM persons GROUP BY id)
SELECT change_id, max(name) FILTER (is_source AND present) AS name,
       max(name) FILTER (NOT is_source AND present) AS _sinkPartition, count(*) FILTER (present) = 2 AS routable
FROM ends ASOF LEFT JOIN states ON ends.id = states.id AND ends.changed_at >= states.changed_at GROUP BY change_id
"""
