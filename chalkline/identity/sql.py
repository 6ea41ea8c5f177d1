"""The rule-based duplicate searches stated plainly in DuckDB's SQL. The tests hold the jobs to it."""

from chalkline.warehouse.sql import WAREHOUSE

_NORMALIZED_NAMES = """nullif(lower(trim(first_name, ' ')), '') AS given, nullif(lower(trim(last_name, ' ')), '') AS family"""

# DuckDB counts edits in bytes, so each pair of names is first spelt with one byte for each distinct letter.
NEAR_DUPLICATES = f"""{WAREHOUSE},
named AS (SELECT *, {_NORMALIZED_NAMES}, string_split(given || ' ' || family, '') AS letters FROM roster),
pairs AS (
    SELECT a.student_id AS student_id_a, b.student_id AS student_id_b, birth_date,
           a.school_id = b.school_id AS same_school, a.letters AS one, b.letters AS other,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM named a JOIN named b USING (birth_date)
    WHERE a.student_id < b.student_id AND abs(len(a.letters) - len(b.letters)) <= 2)
SELECT student_id_a, student_id_b, birth_date,
       levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
                   array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], ''))::INT
           AS edit_distance,
       same_school
FROM pairs WHERE edit_distance <= 2"""

RESOLVED_IDENTITIES = f"""
WITH RECURSIVE named AS (SELECT *, {_NORMALIZED_NAMES} FROM students),
links AS (
    SELECT a.student_id, b.student_id AS linked_id FROM named a JOIN named b USING (state_ref) WHERE state_ref != ''
    UNION SELECT a.student_id, b.student_id FROM named a JOIN named b USING (birth_date, given, family)),
reached AS (
    SELECT student_id AS origin, student_id FROM students
    UNION SELECT origin, linked_id FROM reached JOIN links USING (student_id))
SELECT origin AS student_id, min(student_id) AS child_id, count(*) AS n_ids FROM reached GROUP BY origin"""
