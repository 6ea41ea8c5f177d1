"""DuckDB SQL reference implementations of the upload jobs, used by the tests to verify job output."""

from chalkline.uploads.parsing import RESULT_COLUMNS

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_NUMBER_PATTERN = r"-?[0-9]{1,8}(\.[0-9]+)?"
_VALUE_EXPRESSIONS = ", ".join(
    f"nullif(trim(lines.fields[list_position(meanings, '{name}')], ' '), '') AS {name}"
    for name in RESULT_COLUMNS
)

_UPLOAD_CTES = rf"""
WITH files AS (SELECT *, nullif(min(file_id) OVER (PARTITION BY body), file_id) AS original FROM extract_files),
split AS (
    SELECT file_id, regexp_split_to_array(regexp_replace(body, '^' || chr(65279), ''), '\r?\n') AS texts FROM files),
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '({_FIELD_PATTERN},)+') THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)] END AS fields
    FROM (SELECT file_id, generate_subscripts(texts, 1)::INT AS line_no, unnest(texts) AS line FROM split)
    WHERE line != ''),
aliases AS (SELECT map(list(header_key), list(column_name)) FROM column_aliases),
headers AS (
    SELECT *, [lookup[lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g'))] FOR name IN fields] AS meanings
    FROM (SELECT *, (FROM aliases) AS lookup FROM lines QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))),
records AS (
    SELECT file_id, lines.line_no, {_VALUE_EXPRESSIONS},
           len(lines.fields) = len(headers.fields) AND lines.line != headers.line
           AND result_id IS NOT NULL AND student_id IS NOT NULL
           AND regexp_full_match(coalesce(scaled_score, '0'), '{_NUMBER_PATTERN}')
           AND regexp_full_match(coalesce(percentile_rank, '0'), '{_NUMBER_PATTERN}') AS is_accepted
    FROM lines JOIN headers USING (file_id) JOIN files USING (file_id)
    WHERE lines.line_no > headers.line_no AND original IS NULL)
"""

ACCEPTED_ROWS = f"""{_UPLOAD_CTES}
SELECT * EXCLUDE (is_accepted) REPLACE (
    scaled_score::DOUBLE AS scaled_score, round(percentile_rank::DECIMAL(38, 29))::INT AS percentile_rank)
FROM records WHERE is_accepted"""

UPLOAD_LEDGER = f"""{_UPLOAD_CTES}
SELECT file_id,
       CASE WHEN headers.line IS NULL THEN 'empty' WHEN original IS NULL THEN 'loaded' ELSE 'duplicate' END AS status,
       if(status = 'duplicate', original, NULL) AS duplicate_of, count(records.line_no) AS n_lines,
       count(*) FILTER (is_accepted) AS n_accepted, n_lines - n_accepted AS n_rejected,
       if(status = 'loaded', n_lines = declared_rows, NULL) AS count_matches
FROM files LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY file_id, headers.line, original, declared_rows"""

HEADER_DRIFT = f"""{_UPLOAD_CTES},
findings AS (
    SELECT file_id, header_name, column_name,
           CASE WHEN column_name IS NULL THEN 'unknown' WHEN list_position(meanings, column_name) < no THEN 'shadowed'
                WHEN header_name != column_name THEN 'renamed' END AS finding
    FROM (SELECT *, unnest(fields) AS header_name, unnest(meanings) AS column_name,
                 generate_subscripts(fields, 1) AS no FROM headers)
    UNION SELECT file_id, wanted, wanted, 'missing'
    FROM (SELECT *, unnest(map_values(lookup)) AS wanted FROM headers) WHERE NOT list_contains(meanings, wanted))
SELECT finding, header_name, column_name, count(*) AS n_files, count(DISTINCT school_id) AS n_schools,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM findings JOIN files USING (file_id) WHERE finding IS NOT NULL GROUP BY ALL"""
