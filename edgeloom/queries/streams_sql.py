"""Expected final results of the streaming queries, as batch queries in DuckDB SQL."""

from edgeloom.queries.shared_sql import (
    EDGE_FIELDS,
    LAST_PERSON_CHANGE_CTE,
    RAW_RECORDS_CTES,
    UNIQUE_PERSONS_CTE,
    exposure_sql,
)

STREAM_FILES_TO_GRAPH = f"""
WITH {RAW_RECORDS_CTES}
SELECT name, id, age, entity, label, _isEdge, _vertexId, _sink, file_path
FROM (SELECT *, 'person' AS entity FROM raw_person WHERE id IS NOT NULL
      UNION ALL BY NAME SELECT *, {EDGE_FIELDS} FROM raw_relation WHERE fromid IS NOT NULL AND toid IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY modified_at DESC, file_path DESC, line_no DESC) = 1
"""

STREAM_VERTEX_UPSERT = f"""
WITH {UNIQUE_PERSONS_CTE}, {LAST_PERSON_CHANGE_CTE}
SELECT url_encode(id) AS id, 'person' AS label, name, age, change_id
FROM (FROM last_change WHERE op <> 'delete' UNION ALL BY NAME FROM people ANTI JOIN last_change USING (id))
"""

STREAM_EDGE_UPSERT = f"""
WITH homes AS (SELECT id AS person, max(name) AS home FROM persons GROUP BY id)
SELECT name, id, label, _isEdge, _vertexId, _sink, _sinkPartition, change_id
FROM (SELECT relation_changes.*, s.home AS name, d.home AS _sinkPartition, {EDGE_FIELDS}
      FROM relation_changes JOIN homes s ON s.person = fromid JOIN homes d ON d.person = toid)
QUALIFY row_number() OVER (PARTITION BY name, id ORDER BY changed_at DESC, change_id DESC) = 1 AND op <> 'delete'
"""

STREAM_EDGES_AWAIT_VERTEX = """
WITH arrivals AS (SELECT id AS fromid, min(arrived_at) AS known_at FROM person_changes WHERE op <> 'delete' GROUP BY id)
SELECT DISTINCT change_id, fromid,
       CASE WHEN known_at <= arrived_at THEN 'ready'
            WHEN epoch_us(known_at) - epoch_us(arrived_at) <= 3600000000 THEN 'waited' ELSE 'expired' END AS status,
       CASE WHEN status <> 'expired' THEN greatest(known_at, arrived_at) END AS released_at
FROM relation_changes LEFT JOIN arrivals USING (fromid) ANTI JOIN persons ON id = fromid
WHERE op <> 'delete' AND fromid IS NOT NULL
"""

STREAM_RELATION_ACTIVITY = """
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS window_start, relationtype,
       count(*) FILTER (NOT late AND op <> 'delete') AS upserts,
       count(*) FILTER (NOT late AND op = 'delete') AS deletes,
       count(*) FILTER (late) AS late_changes
FROM (SELECT DISTINCT *, epoch_us(arrived_at) - epoch_us(changed_at) > 7200000000 AS late FROM relation_changes)
GROUP BY ALL
"""

STREAM_FOLLOWER_COUNTS = """
WITH events AS (
    SELECT * FROM (SELECT *, 'start' AS op, true AS at_start FROM relations UNION ALL BY NAME FROM relation_changes)
    WHERE relationtype = 'follows' AND fromid <> toid),
follows AS (
    SELECT toid, bool_or(at_start) AS held,
           first(op ORDER BY changed_at DESC NULLS LAST, change_id DESC) <> 'delete' AS holds
    FROM events GROUP BY fromid, toid)
SELECT toid AS id, count(*) FILTER (held) AS followers_before, count(*) FILTER (holds) AS followers_now
FROM follows GROUP BY toid
"""

STREAM_WRITE_BURSTS = """
WITH gaps AS (
    SELECT *, epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w) >= 300000000 AS after_gap
    FROM (SELECT DISTINCT * FROM relation_changes WHERE fromid IS NOT NULL)
    WINDOW w AS (PARTITION BY fromid ORDER BY changed_at, change_id)),
sessions AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY fromid ORDER BY changed_at, change_id) AS session
    FROM gaps)
SELECT fromid, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS changes,
       count(*) FILTER (op = 'delete') AS deletes
FROM sessions GROUP BY fromid, session HAVING count(*) >= 10
"""

STREAM_EXPOSURE_ALERTS = f"""
WITH latest AS (
    SELECT * FROM {exposure_sql("resource_requests")}
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY requested_at DESC, request_id DESC) = 1),
states AS (
    SELECT coalesce(resource_id, id) AS resource_id, coalesce(latest.verdict, inventory.verdict) AS verdict, request_id,
           inventory.verdict AS first_verdict
    FROM {exposure_sql("resources")} AS inventory FULL JOIN latest ON id = resource_id)
SELECT resource_id, verdict, request_id, verdict IS DISTINCT FROM first_verdict AS is_new
FROM states WHERE verdict IN ('exposed', 'unreadable')
"""
