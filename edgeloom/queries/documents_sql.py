"""Expected results of the document queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import EDGE_FIELDS, edge_id_sql


def _base64url_sql(expr: str) -> str:
    return f"translate(to_base64(encode({expr})), '+/=', '-_')"


VERTEX_DOCUMENTS_PLAIN = "SELECT *, 'person' AS entity FROM persons"

VERTEX_DOCUMENTS_ENCODED = "SELECT url_encode(id) AS id, 'person' AS label, url_encode(name) AS name FROM persons"

VERTEX_PROPERTY_BAGS = """
SELECT url_encode(id) AS id, 'person' AS label, url_encode(name) AS name,
       CASE WHEN age IS NOT NULL THEN 1 END AS bag_size,
       CASE WHEN age IS NOT NULL THEN md5(concat_ws(':', url_encode(persons.id), 'age')) END AS property_id,
       url_encode(age) AS property_value
FROM persons
"""

EDGE_DOCUMENTS_PLAIN = f"SELECT {EDGE_FIELDS} FROM relations"

EDGE_DOCUMENTS_PARTITIONED = f"""
SELECT label, name, _sinkPartition, id, _isEdge, _vertexId, _sink
FROM (SELECT s.name, d.name AS _sinkPartition, {EDGE_FIELDS}
      FROM relations JOIN persons s ON fromid = s.id JOIN persons d ON toid = d.id)
"""

EDGE_DOCUMENTS_CUSTOM_ENCODER = f"""
SELECT relationtype AS label, {_base64url_sql("concat_ws('_', fromid, relationtype, toid)")} AS id, true AS _isEdge,
       {_base64url_sql("fromid")} AS _vertexId, {_base64url_sql("toid")} AS _sink
FROM relations
"""

EDGE_DOCUMENTS_PYTHON_ENCODER = """
SELECT relationtype AS label, lower(hex(concat_ws('_', fromid, relationtype, toid))) AS id, true AS _isEdge,
       lower(hex(fromid)) AS _vertexId, lower(hex(toid)) AS _sink
FROM relations
"""

EDGE_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY id, label NULLS FIRST, _vertexId NULLS FIRST, _sink NULLS FIRST) AS INT)
       AS position, *
FROM (SELECT {EDGE_FIELDS} FROM relations) QUALIFY position <= 1000
"""

TRADE_GRAPH_DOCUMENTS = f"""
WITH parties AS (
    SELECT 'customer/' || c_custkey AS party, 'customer' AS label, c_name AS name FROM customer
    UNION ALL SELECT 'supplier/' || s_suppkey, 'supplier', s_name FROM supplier)
SELECT url_encode(party) AS id, label, name FROM parties
UNION ALL BY NAME
SELECT {edge_id_sql("c.party", "'buys from'", "s.party")} AS id, 'buys from' AS label, c.name, true AS _isEdge,
       url_encode(c.party) AS _vertexId, url_encode(s.party) AS _sink, s.name AS _sinkPartition,
       l_quantity AS quantity, CAST(l_shipdate AS DATE) AS ship_date
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN parties c ON c.party = 'customer/' || o_custkey JOIN parties s ON s.party = 'supplier/' || l_suppkey
"""

ADJACENCY_DOCUMENTS = """
WITH edges AS (SELECT DISTINCT * FROM relations WHERE fromid IS NOT NULL AND toid IS NOT NULL),
entries AS (SELECT fromid AS id, 'out' AS direction, relationtype AS label, toid AS other FROM edges
            UNION ALL SELECT toid, 'in', relationtype, fromid FROM edges),
paged AS (
    SELECT *, CAST((row_number() OVER (PARTITION BY id, direction, label ORDER BY other) + 999) // 1000 AS INT)
              AS page_no
    FROM entries)
SELECT id, direction, label, page_no, CAST(count(*) AS INT) AS neighbour_count, list_sort(list(other)) AS neighbours
FROM paged GROUP BY ALL
"""
