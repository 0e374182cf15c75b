"""Expected results of the ingest queries, in DuckDB SQL."""

from edgeloom.queries.shared_sql import (
    RAW_RECORDS_CTES,
    cells_sql,
    records_sql,
    split_lines_sql,
)

RAW_FILE_DISCOVERY = """
WITH files AS (SELECT *, split_part(file_path, '/', -1) AS name FROM raw_files),
matches AS (SELECT '*' AS wildcard, * FROM files
            UNION ALL SELECT 'relation*.txt', * FROM files WHERE name LIKE 'relation%.txt')
SELECT wildcard, file_path, split_part(name, '.', 1) AS table_name,
       CAST(len(string_split(file_path, '/')) - 1 AS INT) AS depth, strlen(content) AS size_bytes
FROM matches
"""

DELIMITED_SCAN = (
    f"WITH {RAW_RECORDS_CTES} SELECT file_path, id, name, age FROM raw_person"
)

_ROSTERS = (
    "(SELECT * FROM legacy_files WHERE split_part(file_path, '/', -1) = 'roster.txt')"
)

DELIMITED_SKIP_LINES = f"""
WITH {records_sql(split_lines_sql(_ROSTERS, skip_lines=2))}
SELECT file_path, {cells_sql("id", "name", "age")} FROM good
"""

_NOTE_FIELD = r'(?:"(?:[^"\\]|\\.)*"|[^,"\n]*)'
_NOTE_RECORD = rf"{_NOTE_FIELD}(?:,{_NOTE_FIELD})*(?:\r?\n|\z)"
_NOTE_RECORDS = rf"""(
    SELECT * FROM (
        SELECT file_path, regexp_replace(unnest(parts), '\r?\n\z', '') AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT file_path, regexp_extract_all(
                  regexp_extract(regexp_replace(content, '^\x{{FEFF}}', ''), '(?s)^(?:{_NOTE_RECORD})*'),
                  '(?s){_NOTE_RECORD}') AS parts
              FROM legacy_files WHERE split_part(file_path, '/', -1) = 'note.txt'))
    WHERE line <> '')"""

DELIMITED_MULTILINE_SCAN = f"""
WITH {records_sql(_NOTE_RECORDS)}
SELECT file_path, {cells_sql("id", "remark")} FROM good
"""

DELIMITED_BAD_LINES = f"""
WITH {RAW_RECORDS_CTES}
SELECT file_path, line_no, reason, line FROM records WHERE reason IS NOT NULL
"""

HEADER_DRIFT_REPORT = f"""
WITH {RAW_RECORDS_CTES},
expected(table_name, wanted) AS (
    VALUES ('person', ['id', 'name', 'age']), ('relation', ['fromid', 'toid', 'relationtype'])),
compared AS (
    SELECT file_path, expected.table_name, names, wanted,
           list_filter(wanted, lambda n: NOT list_contains(names, n)) AS lacking,
           list_filter(names, lambda n: NOT list_contains(wanted, n)) AS added
    FROM raw_files JOIN expected ON split_part(split_part(file_path, '/', -1), '.', 1) = expected.table_name
    LEFT JOIN headers USING (file_path))
SELECT file_path, table_name,
       CASE WHEN names IS NULL THEN 'no_header' WHEN names = wanted THEN 'same'
            WHEN list_sort(names) = list_sort(wanted) THEN 'reordered' ELSE 'changed' END AS status,
       CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(lacking, ','), '') END AS missing,
       CASE WHEN names IS NOT NULL THEN coalesce(array_to_string(added, ','), '') END AS extra
FROM compared
"""

RESENT_FILE_REPORT = f"""
WITH {RAW_RECORDS_CTES},
contents AS (
    SELECT file_path, modified_at, table_name, names, list_sort(list(line)) AS content
    FROM records WHERE names IS NOT NULL GROUP BY ALL)
SELECT file_path, table_name,
       first(file_path) OVER (PARTITION BY table_name, names, content ORDER BY modified_at, file_path) AS first_sent_as,
       len(content) AS lines
FROM contents QUALIFY file_path <> first_sent_as
"""

COPY_RAW_TO_CURATED = f"""
WITH {RAW_RECORDS_CTES},
found AS (SELECT DISTINCT table_name, unnest(names) AS column_name FROM headers),
cell_values AS (
    SELECT table_name, column_name, line_no, cells[list_position(names, column_name)] AS cell
    FROM found LEFT JOIN good USING (table_name))
SELECT table_name, column_name, count(line_no) AS row_count, count(line_no) - count(cell) AS null_count,
       count(*) FILTER (cell = '') AS empty_count, CAST(coalesce(sum(length(cell)), 0) AS BIGINT) AS char_count
FROM cell_values GROUP BY ALL
"""

COPY_NEW_FILES = f"""
WITH {RAW_RECORDS_CTES}
SELECT file_path, split_part(split_part(file_path, '/', -1), '.', 1) AS table_name,
       CASE WHEN raw_files.modified_at < TIMESTAMPTZ '2025-03-16 00:00:00+00' THEN 1 ELSE 2 END AS run_no,
       count(line_no) - count(reason) AS row_count, count(reason) AS bad_count
FROM raw_files LEFT JOIN records USING (file_path) GROUP BY ALL
"""

COPY_CONSISTENCY_CHECK = f"""
WITH {RAW_RECORDS_CTES},
sources AS (SELECT 'person' AS t, id, name, age FROM raw_person
            UNION ALL SELECT 'relation', fromid, toid, relationtype FROM raw_relation),
targets AS (SELECT 'person' AS t, id, name, age FROM persons
            UNION ALL SELECT 'relation', fromid, toid, relationtype FROM relations),
lacking AS (FROM sources EXCEPT ALL FROM targets),
surplus AS (FROM targets EXCEPT ALL FROM sources),
counts AS (
    SELECT table_name,
           (SELECT count(*) FROM sources WHERE t = table_name) AS source_rows,
           (SELECT count(*) FROM targets WHERE t = table_name) AS target_rows,
           (SELECT count(*) FROM lacking WHERE t = table_name) AS missing,
           (SELECT count(*) FROM surplus WHERE t = table_name) AS extra
    FROM (VALUES ('person'), ('relation')) AS checked(table_name))
SELECT *, missing + extra = 0 AS consistent FROM counts
"""
