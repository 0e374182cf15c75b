"""Expected results of the audit queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import exposure_sql, members_sql

NETWORK_EXPOSURE_AUDIT = f"""
SELECT id, verdict, CASE WHEN assessed THEN is_public END AS public_access,
       CASE WHEN assessed THEN unfiltered END AS filter_off, CASE WHEN assessed THEN lists_address END AS has_ip_rule
FROM (SELECT *, verdict IN ('exposed', 'compliant') AS assessed FROM {exposure_sql("resources")})
"""

NETWORK_EXPOSURE_DENY = f"""
SELECT DISTINCT request_id, resource_id, requested_at,
       CASE verdict WHEN 'exposed' THEN 'denied' WHEN 'unreadable' THEN 'unreadable' ELSE 'accepted' END AS decision
FROM {exposure_sql("resource_requests")}
"""

POLICY_EFFECTS_BY_SCOPE = f"""
WITH covered AS (
    SELECT id, verdict, count(assignment_id) AS assignments,
           CASE WHEN count(assignment_id) = 0 THEN NULL
                WHEN bool_or(coalesce(effect, 'Deny') NOT IN ('Audit', 'Disabled')) THEN 'Deny'
                WHEN bool_or(effect = 'Audit') THEN 'Audit' ELSE 'Disabled' END AS effect
    FROM {exposure_sql("resources")} LEFT JOIN policy_assignments ON starts_with(id || '/', scope_path || '/')
    WHERE type = 'database' GROUP BY id, verdict)
SELECT id, assignments, effect,
       CASE WHEN coalesce(effect, 'Disabled') = 'Disabled' THEN 'skipped' WHEN verdict <> 'exposed' THEN verdict
            WHEN effect = 'Deny' THEN 'denied' ELSE 'flagged' END AS outcome
FROM covered
"""

POLICY_ASSIGNMENT_REVIEW = """
WITH ranked AS (
    SELECT assignment_id, scope_path, CASE effect WHEN 'Disabled' THEN 1 WHEN 'Audit' THEN 2 ELSE 3 END AS strictness
    FROM policy_assignments),
reviewed AS (
    SELECT *,
        (SELECT count(*) FROM resources WHERE type = 'database' AND starts_with(id || '/', scope_path || '/')) AS n,
        (SELECT max(strictness) FROM ranked o WHERE starts_with(a.scope_path || '/', o.scope_path || '/')) AS strictest
    FROM ranked a)
SELECT assignment_id, scope_path, ['Disabled', 'Audit', 'Deny'][strictness] AS effect, n AS resources,
       CASE WHEN n = 0 THEN 'unused' WHEN strictest > strictness THEN 'overridden' ELSE 'in_force' END AS status
FROM reviewed
"""

FIREWALL_BASELINE_AUDIT = f"""
WITH covered AS (SELECT * FROM {exposure_sql("resources")} WHERE type IN ('database', 'storage', 'vault')),
readable AS (SELECT * FROM covered WHERE settings IS NOT NULL)
SELECT id, 'unreadable' AS rule, type FROM covered WHERE settings IS NULL
UNION ALL SELECT id, 'network_filter', type FROM readable
    WHERE type = 'database' AND (settings ->> '$.isVirtualNetworkFilterEnabled') IS DISTINCT FROM 'true'
UNION ALL SELECT id, 'subnet_rule', type FROM readable
    WHERE type = 'database' AND len({members_sql("virtualNetworkRules", "id")}) = 0
UNION ALL SELECT id, 'default_deny', type FROM readable
    WHERE type <> 'database' AND (settings ->> '$.networkAcls.defaultAction') IS DISTINCT FROM 'Deny'
UNION ALL SELECT id, 'subnet_rule', type FROM readable
    WHERE type <> 'database' AND len({members_sql("networkAcls.virtualNetworkRules", "id")}) = 0
"""

COMPLIANCE_ROLLUP = f"""
SELECT ['group', 'subscription', 'all'][1 + grouping(subscription) + grouping(resource_group)] AS level,
       subscription, resource_group, count(*) AS databases, count(*) FILTER (verdict = 'exposed') AS exposed,
       count(*) FILTER (verdict = 'unreadable') AS unreadable,
       exposed / nullif(count(*) - unreadable, 0) AS exposed_share
FROM {exposure_sql("resources")} WHERE type = 'database' GROUP BY ROLLUP (subscription, resource_group)
"""

IP_RULE_COVERAGE = rf"""
WITH listed AS (
    SELECT id, unnest({members_sql("ipRules", "ipAddressOrRange")}) AS text
    FROM {exposure_sql("resources")} WHERE type = 'database'),
numbers AS (
    SELECT id, CASE WHEN regexp_full_match(text, '\d{{1,3}}(\.\d{{1,3}}){{3}}(/\d{{1,3}})?')
                    THEN try_cast(regexp_extract_all(text || '/32', '\d+') AS BIGINT[]) END AS n
    FROM listed),
blocks AS (
    SELECT id, CASE WHEN list_max(n[1:4]) <= 255 AND n[5] <= 32 THEN CAST(pow(2, 32 - n[5]) AS BIGINT) END AS size,
           (((n[1] * 256 + n[2]) * 256 + n[3]) * 256 + n[4]) // size * size AS start
    FROM numbers),
outermost AS (
    SELECT DISTINCT * FROM blocks b WHERE NOT EXISTS (
        FROM blocks o WHERE o.id = b.id AND o.size > b.size AND b.start BETWEEN o.start AND o.start + o.size - 1))
SELECT id, count(*) AS rules, count(*) - count(size) AS invalid_rules,
       (SELECT CAST(coalesce(sum(size), 0) AS BIGINT) FROM outermost WHERE outermost.id = blocks.id) AS addresses
FROM blocks GROUP BY id
"""

EXPOSURE_PERIODS = f"""
WITH readable AS (
    SELECT DISTINCT request_id, requested_at, resource_id, verdict = 'exposed' AS exposed
    FROM {exposure_sql("resource_requests")} WHERE verdict <> 'unreadable'),
runs AS (
    SELECT *, row_number() OVER w AS place, count(*) FILTER (NOT exposed) OVER w AS run,
           lead(requested_at) OVER w AS next_at
    FROM readable WINDOW w AS (PARTITION BY resource_id ORDER BY requested_at, request_id))
SELECT first(request_id ORDER BY place) AS opened_by, resource_id, min(requested_at) AS opened_at,
       last(next_at ORDER BY place) AS closed_at, count(*) AS requests
FROM runs WHERE exposed GROUP BY resource_id, run
"""
