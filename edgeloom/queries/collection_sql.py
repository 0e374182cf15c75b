"""Expected results of the collection queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import (
    LAST_PERSON_CHANGE_CTE,
    STORED_CTE,
    edge_id_sql,
    string_field_sql,
)


def _url_decode_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '([^%]|%[0-9a-fA-F]{{2}})*') THEN try(url_decode({expr})) END"


_OWNER_ID = "CASE WHEN is_edge THEN _vertexId WHEN entity IS NULL THEN stored.id ELSE url_encode(stored.id) END"

COLLECTION_KEYED_READ = "SELECT * FROM stored_documents WHERE name IN ('Velmo', 'Greeter', 'Orvane Bulletin')"

COLLECTION_TO_TABLES = f"""
WITH {STORED_CTE}
SELECT doc_no, 'person' AS table_name, CASE WHEN entity IS NULL THEN {_url_decode_sql("id")} ELSE id END AS id, name,
       coalesce(age, {_url_decode_sql(string_field_sql("age[0]._value"))}) AS age
FROM stored WHERE doc IS NOT NULL AND NOT is_edge
UNION ALL BY NAME
SELECT doc_no, 'relation' AS table_name, {_url_decode_sql("_vertexId")} AS fromid, {_url_decode_sql("_sink")} AS toid,
       label AS relationtype
FROM stored WHERE is_edge
"""

COLLECTION_LINK_CHECK = f"""
WITH {STORED_CTE},
vertices AS (SELECT name, id FROM stored WHERE NOT is_edge),
states AS (
    SELECT doc_no, id,
        CASE WHEN EXISTS (FROM vertices v WHERE v.id = e._vertexId AND v.name IS NOT DISTINCT FROM e.name) THEN 'ok'
             WHEN _vertexId IN (SELECT id FROM vertices) THEN 'wrong_partition' ELSE 'missing' END AS source_state,
        CASE WHEN EXISTS (FROM vertices v WHERE v.id = _sink AND v.name IS NOT DISTINCT FROM _sinkPartition) THEN 'ok'
             WHEN _sink IN (SELECT id FROM vertices) THEN 'wrong_partition' ELSE 'missing' END AS sink_state
    FROM stored e WHERE is_edge)
SELECT * FROM states WHERE source_state <> 'ok' OR sink_state <> 'ok'
"""

COLLECTION_FIELD_CENSUS = f"""
WITH {STORED_CTE},
found AS (
    SELECT CASE WHEN is_edge THEN 'edge' ELSE 'vertex' END AS kind, field.key AS field_name,
           CASE WHEN field.type = 'VARCHAR' THEN 'string'
                WHEN field.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(field.type)
                ELSE 'number' END AS json_type
    FROM stored, json_each(doc) AS field
    UNION ALL SELECT 'unreadable', NULL, NULL FROM stored WHERE doc IS NULL)
SELECT *, count(*) AS documents FROM found GROUP BY ALL
"""

COLLECTION_DIFF = f"""
WITH {STORED_CTE},
latest AS (
    SELECT * FROM stored QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY written_at DESC, doc_no DESC) = 1),
wanted AS (
    SELECT name, url_encode(id) AS id, 'person' AS label, age, NULL AS _sinkPartition FROM persons WHERE id IS NOT NULL
    UNION ALL SELECT s.name, {edge_id_sql()}, relationtype, NULL, d.name
    FROM relations JOIN persons s ON fromid = s.id JOIN persons d ON toid = d.id),
compared AS (
    SELECT coalesce(w.name, l.name) AS name, coalesce(w.id, l.id) AS id,
           CASE WHEN l.id IS NULL THEN 'add' WHEN w.id IS NULL THEN 'remove' ELSE 'update' END AS action, doc_no,
           bool_or(w.label IS NOT DISTINCT FROM l.label AND w.age IS NOT DISTINCT FROM l.age
                   AND w._sinkPartition IS NOT DISTINCT FROM l._sinkPartition) AS matches
    FROM wanted w FULL JOIN latest l ON w.id = l.id AND w.name IS NOT DISTINCT FROM l.name GROUP BY ALL)
SELECT name, id, action, doc_no FROM compared WHERE action <> 'update' OR NOT matches
"""

PARTITION_KEY_SKEW = f"""
WITH {STORED_CTE}
SELECT name, count(*) FILTER (NOT is_edge) AS vertices, count(*) FILTER (is_edge) AS edges,
       CAST(sum(strlen(body)) AS BIGINT) AS body_bytes, count(*) / (SELECT count(*) FROM stored) AS document_share,
       rank() OVER (ORDER BY sum(strlen(body)) DESC) AS size_rank
FROM stored GROUP BY name
"""

COLLECTION_COMPACTION = """
SELECT name, id, doc_no, written_at, body, count(*) OVER (PARTITION BY name, id) AS versions
FROM stored_documents QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY written_at DESC, doc_no DESC) = 1
"""

COLLECTION_KEY_BACKFILL = f"""
WITH {STORED_CTE},
people AS (SELECT url_encode(id) AS person, max(name) AS home FROM persons GROUP BY id)
SELECT doc_no, id, s.person IS NOT NULL AND d.person IS NOT NULL AS resolved,
       CASE WHEN resolved THEN s.home END AS name, CASE WHEN resolved THEN d.home END AS _sinkPartition
FROM stored LEFT JOIN people s ON s.person = _vertexId LEFT JOIN people d ON d.person = _sink
WHERE is_edge AND stored.name IS NULL AND stored._sinkPartition IS NULL
"""

PERSON_RENAME_PROPAGATION = f"""
WITH {STORED_CTE}, {LAST_PERSON_CHANGE_CTE},
renamed AS (SELECT url_encode(id) AS person, name AS new_name FROM last_change WHERE op <> 'delete'),
moved AS (
    SELECT doc_no, id, stored.name AS old_name, CASE WHEN is_edge THEN stored._sinkPartition END AS old_sink,
           CASE WHEN s.person IS NULL THEN stored.name ELSE s.new_name END AS name,
           CASE WHEN NOT is_edge THEN NULL WHEN d.person IS NULL THEN stored._sinkPartition ELSE d.new_name END
               AS _sinkPartition
    FROM stored LEFT JOIN renamed s ON s.person = {_OWNER_ID} LEFT JOIN renamed d ON d.person = _sink
    WHERE NOT (is_edge AND stored.name IS NULL AND stored._sinkPartition IS NULL))
SELECT doc_no, id, old_name, name, _sinkPartition FROM moved
WHERE name IS DISTINCT FROM old_name OR _sinkPartition IS DISTINCT FROM old_sink
"""

PERSON_ERASURE_CASCADE = f"""
WITH {STORED_CTE}, {LAST_PERSON_CHANGE_CTE},
erased AS (SELECT url_encode(id) FROM last_change WHERE op = 'delete'),
marked AS (SELECT *, {_OWNER_ID} IN (FROM erased) AS owned, is_edge AND _sink IN (FROM erased) AS aimed FROM stored)
SELECT doc_no, name, id, CASE WHEN NOT is_edge THEN 'vertex' WHEN owned AND aimed THEN 'both'
                              WHEN owned THEN 'source' ELSE 'sink' END AS reason
FROM marked WHERE owned OR aimed
"""
