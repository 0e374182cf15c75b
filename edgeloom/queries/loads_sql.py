"""Expected results of the load queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import (
    EDGE_FIELDS,
    RAW_RECORDS_CTES,
    STORED_CTE,
    edge_id_sql,
)

FILES_TO_GRAPH_LOAD = f"""
WITH {RAW_RECORDS_CTES}
SELECT id, name, age, town, entity, label, since, _isEdge, _vertexId, _sink
FROM (SELECT id, name, age, town, 'person' AS entity FROM raw_person
      UNION ALL BY NAME SELECT since, {EDGE_FIELDS} FROM raw_relation)
"""

CURATED_TO_GRAPH_LOAD = f"""
SELECT id, name, age, 'person' AS entity FROM persons UNION ALL BY NAME SELECT {EDGE_FIELDS} FROM relations
"""

PARTITIONED_GRAPH_LOAD = f"""
SELECT name, id, label, age, _isEdge, _vertexId, _sink, _sinkPartition
FROM (SELECT name, url_encode(id) AS id, 'person' AS label, age FROM persons WHERE id IS NOT NULL
      UNION ALL BY NAME
      SELECT s.name, d.name AS _sinkPartition, {EDGE_FIELDS}
      FROM relations JOIN persons s ON fromid = s.id JOIN persons d ON toid = d.id)
QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY _isEdge NULLS FIRST, age DESC NULLS LAST,
    label DESC NULLS LAST, _vertexId DESC, _sink DESC, _sinkPartition DESC NULLS LAST) = 1
"""

COLLECTION_UPSERT = f"""
WITH {STORED_CTE},
writes AS (
    SELECT true AS is_new, id, name, age, 'person' AS entity FROM persons WHERE id IS NOT NULL
    UNION ALL BY NAME SELECT true AS is_new, {EDGE_FIELDS} FROM relations WHERE fromid IS NOT NULL AND toid IS NOT NULL
    UNION ALL BY NAME SELECT false AS is_new, * FROM stored)
SELECT name, id,
       CASE WHEN NOT is_new THEN 'kept' WHEN bool_and(is_new) OVER (PARTITION BY name, id) THEN 'inserted'
            ELSE 'replaced' END AS action,
       entity, age, label, _vertexId, _sink
FROM writes
QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY is_new DESC, written_at DESC, doc_no DESC,
    entity DESC NULLS LAST, age DESC NULLS LAST, label DESC NULLS LAST, _vertexId DESC, _sink DESC) = 1
"""

GRAPH_LOAD_RESTART = f"""
SELECT name, id, count(*) FILTER (origin = 'earlier') AS earlier_copies,
       count(*) FILTER (origin = 'vertex') AS vertex_copies, count(*) FILTER (origin = 'edge') AS edge_copies
FROM (SELECT name, id, 'earlier' AS origin FROM stored_documents
      UNION ALL SELECT name, id, 'vertex' FROM persons
      UNION ALL SELECT NULL, {edge_id_sql()}, 'edge' FROM relations)
GROUP BY ALL
"""

KEYED_COLLECTION_REFRESH = f"""
WITH people AS (
    SELECT id, name, age FROM (FROM persons UNION ALL BY NAME FROM person_changes) WHERE id IS NOT NULL
    QUALIFY op IS DISTINCT FROM 'delete' AND row_number() OVER (PARTITION BY id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC, name DESC NULLS LAST, age DESC NULLS LAST) = 1),
links AS (
    SELECT fromid, toid, relationtype FROM (FROM relations UNION ALL BY NAME FROM relation_changes)
    QUALIFY op IS DISTINCT FROM 'delete' AND row_number() OVER (PARTITION BY fromid, toid, relationtype
        ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
SELECT name, id, label, age, _isEdge, _vertexId, _sink, _sinkPartition
FROM (SELECT name, url_encode(id) AS id, 'person' AS label, age FROM people
      UNION ALL BY NAME
      SELECT s.name, d.name AS _sinkPartition, {EDGE_FIELDS}
      FROM links JOIN people s ON fromid = s.id JOIN people d ON toid = d.id)
QUALIFY row_number() OVER (PARTITION BY name, id
    ORDER BY _isEdge NULLS FIRST, label DESC NULLS LAST, _vertexId DESC, _sink DESC) = 1
"""

STORAGE_TO_CONNECTOR_LOAD = f"""
WITH {RAW_RECORDS_CTES}
SELECT id, label, name, age, town, since, _isEdge, _vertexId, _sink, _sinkPartition
FROM (SELECT url_encode(id) AS id, 'person' AS label, url_encode(name) AS name, url_encode(age) AS age,
             url_encode(town) AS town
      FROM raw_person WHERE id IS NOT NULL
      UNION ALL BY NAME
      SELECT url_encode(s.name) AS name, url_encode(d.name) AS _sinkPartition, since, {EDGE_FIELDS}
      FROM raw_relation JOIN raw_person s ON fromid = s.id JOIN raw_person d ON toid = d.id)
"""
