"""DuckDB reference queries for the analyses with exact results. Tests validate the jobs' output against them."""

from chalkline.warehouse.sql import AT_RISK, CATEGORIES, PROFICIENT, WAREHOUSE, percent

WINDOW_SCORES = f"""{WAREHOUSE},
side_by_side AS (
    SELECT student_id, subject_id, school_id, grade_level,
           max(scaled_score) FILTER (window_id = 'W1') AS fall_score,
           max(scaled_score) FILTER (window_id = 'W2') AS winter_score,
           max(scaled_score) FILTER (window_id = 'W3') AS spring_score,
           last(benchmark_category ORDER BY window_id) AS latest_category
    FROM standing JOIN roster USING (student_id) WHERE window_id IN ('W1', 'W2', 'W3') GROUP BY ALL)
SELECT *, if(spring_score IS NULL, NULL, rank() OVER (classmates ORDER BY spring_score DESC)) AS spring_rank,
       count(spring_score) OVER classmates AS n_ranked
FROM side_by_side WINDOW classmates AS (PARTITION BY school_id, grade_level, subject_id)"""

PEER_GROWTH_PERCENTILES = f"""{WAREHOUSE},
banded AS (
    SELECT student_id, subject_id, grade_level, (floor(fall_score / 50) * 50)::INT AS start_band,
           growth::DOUBLE AS scaled_growth
    FROM standing_growth JOIN roster USING (student_id) WHERE grade_level BETWEEN 0 AND 8)
SELECT *, count(*) OVER peers AS n_peers,
       50 * (rank() OVER (peers ORDER BY scaled_growth) - 1 + count(*) OVER (peers ORDER BY scaled_growth))
           / count(*) OVER peers AS growth_percentile
FROM banded WINDOW peers AS (PARTITION BY subject_id, grade_level, start_band)"""

RISK_STREAKS = f"""{WAREHOUSE},
terms AS (
    SELECT *, 3 * (list_position(['2022-2023', '2023-2024', '2024-2025'], school_year) - 1)
              + list_position(['W1', 'W2', 'W3'], window_id) AS term
    FROM standing_all_years WHERE {AT_RISK} AND term IS NOT NULL),
islands AS (SELECT *, term - rank() OVER (PARTITION BY student_id, subject_id ORDER BY term) AS island FROM terms)
SELECT student_id, subject_id, min(term) AS first_term, max(term) AS last_term, count(*)::INT AS n_terms,
       min(scaled_score) AS lowest_score, max(term) = 9 AS is_ongoing
FROM islands GROUP BY student_id, subject_id, island HAVING count(*) >= 3"""

CASELOADS = f"""{WAREHOUSE},
combined AS (
    SELECT school_id, student_id, max(priority_score) AS priority_score,
           list_sort(list_distinct(list(subject_id))) AS subject_ids
    FROM rpt_at_risk_cohorts JOIN roster USING (student_id) GROUP BY ALL)
SELECT school_id,
       row_number() OVER (PARTITION BY school_id ORDER BY priority_score DESC, len(subject_ids) DESC, student_id)::INT
           AS caseload_rank,
       student_id, priority_score, subject_ids, count(*) OVER (PARTITION BY school_id) AS n_at_risk
FROM combined QUALIFY caseload_rank <= 10"""

BAND_TRANSITIONS = f"""{WAREHOUSE},
banded AS (SELECT *, if(benchmark_category IN {CATEGORIES}, benchmark_category, 'Other') AS band FROM standing),
counted AS (
    SELECT a.test_school_id, a.subject_id, from_window, to_window, a.band AS from_band,
           coalesce(b.band, 'Not Tested') AS to_band, count(*) AS n
    FROM (VALUES ('W1', 'W2'), ('W2', 'W3'), ('W1', 'W3')) AS steps (from_window, to_window)
    JOIN banded a ON a.window_id = from_window
    LEFT JOIN banded b ON b.window_id = to_window AND b.student_id = a.student_id AND b.subject_id = a.subject_id
    GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY test_school_id, subject_id, from_window, to_window, from_band) AS share
FROM counted"""

SPRING_TO_SPRING = f"""{WAREHOUSE},
springs AS (
    SELECT *, CASE school_year WHEN '2022-2023' THEN '2023-2024' WHEN '2023-2024' THEN '2024-2025' END AS next_year
    FROM standing_all_years WHERE window_id = 'W3')
SELECT b.school_year, b.test_school_id, b.subject_id, count(*) AS n_matched,
       avg(b.exact_score - a.exact_score) AS avg_gain,
       {percent("a." + PROFICIENT)} AS pct_proficient_before, {percent("b." + PROFICIENT)} AS pct_proficient_after,
       count(fall.result_id) AS n_with_fall, avg(fall.exact_score - a.exact_score) AS avg_summer_change
FROM springs a
JOIN springs b ON b.student_id = a.student_id AND b.subject_id = a.subject_id AND b.school_year = a.next_year
LEFT JOIN (FROM standing_all_years WHERE window_id = 'W1') fall
    ON fall.student_id = b.student_id AND fall.subject_id = b.subject_id AND fall.school_year = b.school_year
GROUP BY ALL"""

GROWTH_ANOMALIES = f"""{WAREHOUSE},
means AS (
    SELECT test_school_id, subject_id, count(*) AS n, avg(growth) AS avg_growth
    FROM standing_growth WHERE test_school_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
centred AS (SELECT *, median(avg_growth) OVER (PARTITION BY subject_id) AS subject_median FROM means),
scaled AS (
    SELECT *, median(abs(avg_growth - subject_median)) OVER (PARTITION BY subject_id) AS subject_mad FROM centred)
SELECT *, CASE WHEN avg_growth - subject_median > 5 * subject_mad THEN 'high'
               WHEN subject_median - avg_growth > 5 * subject_mad THEN 'low' ELSE 'none' END AS anomaly
FROM scaled"""

RANKINGS = f"""{WAREHOUSE},
by_window AS (
    SELECT school_id, subject_id, district_id, window_id, count(*) AS n, {percent(PROFICIENT)} AS pct,
           median(round(scaled_score * 10)) / 10 AS median_score
    FROM standing JOIN roster USING (student_id) JOIN schools USING (school_id) GROUP BY ALL)
SELECT school_id, subject_id, spring.district_id, spring.n AS n_spring, spring.pct AS pct_proficient,
       fall.pct AS pct_proficient_fall, spring.median_score,
       rank() OVER (PARTITION BY subject_id ORDER BY spring.pct DESC) AS overall_rank,
       rank() OVER (PARTITION BY subject_id, spring.district_id ORDER BY spring.pct DESC) AS district_rank
FROM by_window spring LEFT JOIN (FROM by_window WHERE window_id = 'W1') fall USING (school_id, subject_id)
WHERE spring.window_id = 'W3' AND spring.n >= 10"""

PEER_SCHOOLS = f"""{WAREHOUSE},
profiles AS (
    SELECT school_id, sum(grade_level) / count(*) / 8 AS grade, count(*) FILTER (ell_flag) / count(*) AS ell,
           count(*) FILTER (iep_flag) / count(*) AS iep, count(*) FILTER (frl_flag) / count(*) AS frl
    FROM roster JOIN schools USING (school_id) WHERE grade_level BETWEEN 0 AND 8 GROUP BY ALL HAVING count(*) >= 20),
distances AS (
    SELECT a.school_id, b.school_id AS peer_school_id,
           sqrt((a.grade - b.grade) ** 2 + (a.ell - b.ell) ** 2 + (a.iep - b.iep) ** 2 + (a.frl - b.frl) ** 2)
               AS distance
    FROM profiles a JOIN profiles b ON a.school_id != b.school_id)
SELECT school_id, row_number() OVER (PARTITION BY school_id ORDER BY distance, peer_school_id)::INT AS peer_rank,
       peer_school_id, distance
FROM distances QUALIFY peer_rank <= 5"""

PROFICIENCY_GAPS = f"""{WAREHOUSE},
sides AS (
    SELECT district_id, subject_id, ({PROFICIENT}) IS TRUE AS is_proficient,
           unnest(['ell', 'iep', 'frl']) AS subgroup, unnest([ell_flag, iep_flag, frl_flag]) AS is_in
    FROM standing JOIN roster USING (student_id) JOIN schools USING (school_id) WHERE window_id = 'W3')
SELECT district_id, subject_id, subgroup, count(*) FILTER (is_in) AS n_in, count(*) FILTER (NOT is_in) AS n_out,
       100 * count(*) FILTER (is_in AND is_proficient) / nullif(n_in, 0) AS pct_in,
       100 * count(*) FILTER (NOT is_in AND is_proficient) / nullif(n_out, 0) AS pct_out, pct_out - pct_in AS gap
FROM sides WHERE is_in IS NOT NULL GROUP BY district_id, subject_id, subgroup"""
