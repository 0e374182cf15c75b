"""Expected results of the analytics queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import TOPOLOGY_CTES, UNIQUE_PERSONS_CTE

_AGE = r"CASE WHEN regexp_full_match(age, '[0-9]{1,3}') THEN try_cast(age AS INT) END"

_SHARED_CONTACTS_CTE = """shared AS (
    SELECT a.src AS id, b.dst AS other, count(*) AS shared_contacts
    FROM contacts a JOIN contacts b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL)"""


def _pagerank_sql(seeds_sql: str) -> str:
    iteration_ctes = (
        f"""scores_{step + 1} AS MATERIALIZED (
            SELECT id, 0.15 * weight + 0.85 * (coalesce(received, 0) + weight * (
                SELECT coalesce(sum(score), 0) FROM scores_{step} WHERE id NOT IN (SELECT src FROM exits))) AS score
            FROM weights LEFT JOIN (
                SELECT dst, sum(score / n) AS received
                FROM links JOIN exits USING (src) JOIN scores_{step} ON id = src GROUP BY dst) ON id = dst)"""
        for step in range(20)
    )
    return f"""
    WITH {TOPOLOGY_CTES}, starts AS ({seeds_sql}),
    exits AS (SELECT src, count(*) AS n FROM links GROUP BY src),
    weights AS (
        SELECT id, CASE WHEN id IN (FROM starts) THEN 1 / (SELECT count(*) FROM starts) ELSE 0 END AS weight
        FROM vertices),
    scores_0 AS (SELECT id, weight AS score FROM weights), {", ".join(iteration_ctes)}
    FROM scores_20"""


def _label_propagation_step_sql(step: int) -> str:
    return f"""labels_{step + 1} AS MATERIALIZED (
        SELECT dst AS id, community FROM voters JOIN labels_{step} ON id = src GROUP BY dst, community
        QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community) = 1)"""


VERTEX_DEGREES = f"""
WITH {TOPOLOGY_CTES}
SELECT id, (SELECT count(*) FROM relations WHERE fromid = id) AS out_degree,
       (SELECT count(*) FROM relations WHERE toid = id) AS in_degree,
       (SELECT count(*) FROM neighbours WHERE src = id) AS neighbours
FROM vertices
"""

TOP_VERTICES_BY_LABEL = f"""
WITH {TOPOLOGY_CTES}
SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY sources DESC, id) AS INT) AS position,
       id, name, sources
FROM (SELECT label, dst AS id, count(*) AS sources FROM edges GROUP BY ALL)
JOIN (SELECT id, max(name) AS name FROM persons GROUP BY id) USING (id)
QUALIFY position <= 10
"""

MUTUAL_RELATIONS = f"""
WITH {TOPOLOGY_CTES}
SELECT a.src AS id_a, a.dst AS id_b, a.label
FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src AND a.label = b.label WHERE a.src < a.dst
"""

NEIGHBOUR_AGE_SUMMARY = f"""
WITH {TOPOLOGY_CTES},
ages AS (SELECT id AS dst, max({_AGE}) AS years FROM persons WHERE {_AGE} <= 120 GROUP BY id)
SELECT id, count(dst) AS contacts, count(years) AS known_ages, min(years) AS min_age, max(years) AS max_age,
       avg(years) AS mean_age, median(years) AS median_age
FROM vertices LEFT JOIN contacts ON src = id LEFT JOIN ages USING (dst) GROUP BY id
"""

SUBGRAPH_BY_AGE = f"""
WITH {UNIQUE_PERSONS_CTE},
kept AS (SELECT id, name, {_AGE} AS years FROM people WHERE years BETWEEN 30 AND 45)
SELECT DISTINCT fromid AS src, toid AS dst,
       s.name AS src_name, s.years AS src_age, d.name AS dst_name, d.years AS dst_age
FROM relations JOIN kept s ON s.id = fromid JOIN kept d ON d.id = toid WHERE relationtype = 'knows'
"""

CONTACT_SUGGESTIONS = f"""
WITH {TOPOLOGY_CTES}, {_SHARED_CONTACTS_CTE}
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY shared_contacts DESC, other) AS INT) AS position,
       other AS candidate_id, shared_contacts
FROM shared ANTI JOIN contacts ON src = id AND dst = other QUALIFY position <= 5
"""

APPROX_SIMILAR_CONTACTS = f"""
WITH {TOPOLOGY_CTES}, {_SHARED_CONTACTS_CTE},
sizes AS (SELECT src, count(*) AS n FROM contacts GROUP BY src HAVING n >= 3)
SELECT id AS id_a, other AS id_b, shared_contacts, shared_contacts / (a.n + b.n - shared_contacts) AS similarity
FROM shared JOIN sizes a ON a.src = id JOIN sizes b ON b.src = other WHERE id < other AND similarity >= 0.5
"""

TWO_STEP_TRAVERSAL = f"""
WITH {TOPOLOGY_CTES},
follows AS (SELECT src, dst FROM edges WHERE label = 'follows')
SELECT f.dst AS id, count(*) AS paths, count(DISTINCT k.src) AS people
FROM edges k JOIN follows f ON k.dst = f.src ANTI JOIN follows direct ON direct.src = k.src AND direct.dst = f.dst
WHERE k.label = 'knows' AND k.src <> f.dst GROUP BY f.dst
"""

TRIANGLE_COUNTS = f"""
WITH {TOPOLOGY_CTES},
sizes AS (SELECT id, count(src) AS n FROM vertices LEFT JOIN neighbours ON src = id GROUP BY id),
rising AS (
    SELECT src, dst FROM neighbours JOIN sizes s ON s.id = src JOIN sizes d ON d.id = dst
    WHERE (s.n, src) < (d.n, dst)),
forks AS MATERIALIZED (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM rising x JOIN rising y USING (src)),
corners AS (SELECT unnest([a, b, c]) AS corner FROM forks JOIN rising ON src = b AND dst = c)
SELECT id, n AS neighbours, count(corner) AS triangles, count(corner) / nullif(n * (n - 1) / 2, 0) AS clustering
FROM sizes LEFT JOIN corners ON corner = id GROUP BY id, n
"""

PAGERANK = _pagerank_sql("FROM vertices")

PERSONALIZED_PAGERANK = _pagerank_sql(
    "SELECT DISTINCT id FROM persons WHERE name = 'Velmo' AND id IS NOT NULL"
)

LABEL_PROPAGATION_COMMUNITIES = f"""
WITH {TOPOLOGY_CTES},
voters AS (FROM contacts UNION ALL SELECT id, id FROM vertices),
labels_0 AS (SELECT id, id AS community FROM vertices), {", ".join(map(_label_propagation_step_sql, range(10)))}
SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_10
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {TOPOLOGY_CTES},
least_seen(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT dst, min(news.component)
    FROM least_seen news JOIN neighbours ON src = news.id JOIN recurring.least_seen known ON known.id = dst
    WHERE news.component < known.component GROUP BY dst)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM least_seen
"""

LANDMARK_SHORTEST_PATHS = f"""
WITH RECURSIVE {TOPOLOGY_CTES},
landmarks AS (SELECT id FROM vertices LEFT JOIN links ON dst = id GROUP BY id ORDER BY count(src) DESC, id LIMIT 3),
reached(id, landmark, distance, next_id) USING KEY (id, landmark) AS (
    SELECT id, id, 0, CAST(NULL AS VARCHAR) FROM landmarks
    UNION ALL
    SELECT src, frontier.landmark, min(frontier.distance) + 1, min(dst)
    FROM reached frontier JOIN links ON dst = frontier.id
    ANTI JOIN recurring.reached seen ON seen.id = src AND seen.landmark = frontier.landmark
    GROUP BY src, frontier.landmark)
FROM reached
"""
