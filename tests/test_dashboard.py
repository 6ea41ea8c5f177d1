import json
import random
from pathlib import Path

from chalkline import rules
from chalkline.cli import main
from chalkline.dashboard import datasets, districts, document, queries, sql
from chalkline.insights.queries import school_caseloads
from chalkline.sources.tables import ParquetSources
from chalkline.warehouse.models import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    parametrize_queries,
    result,
    collect_sorted_rows,
    school,
    student,
    write_tables,
)


@parametrize_queries(
    {
        queries.dash_meta: sql.HEADER,
        queries.dash_kpis: sql.HEADLINE,
        queries.dash_slice: sql.HEADLINE_BY_FILTER,
        queries.dash_trends: sql.TRENDS,
        queries.dash_trends_weighted: sql.WEIGHTED_TRENDS,
        queries.dash_benchmark_mix: sql.BENCHMARK_MIX,
        queries.dash_mix_share: sql.MIX_SHARES,
        queries.dash_drill: sql.DRILL,
        queries.dash_drill_rollup: sql.DRILL_LEVELS,
        queries.dash_growth_flags: sql.GROWTH_FLAGS,
        queries.dash_at_risk_top: sql.TOP_AT_RISK,
        queries.dash_at_risk_by_filter: sql.TOP_AT_RISK_BY_FILTER,
        queries.dash_subject_map: sql.SUBJECT_NAMES,
        queries.dashboard_json: sql.DOCUMENT_VALUES,
    }
)
def test_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_unweighted_and_weighted_trends_differ(spark, tmp_path):
    students = [student("1", grade_level=1), student("2", grade_level=2)]
    results = [
        result("1", "W1", percentile_rank=90),
        *(result("2", "W1", percentile_rank=5) for _ in range(3)),
    ]
    data_dir = write_tables(tmp_path, students=students, assessment_results=results)
    assert collect_sorted_rows(
        queries.dash_trends(spark, data_dir), "pct_proficient"
    ) == [(50.0,)]
    assert collect_sorted_rows(
        queries.dash_trends_weighted(spark, data_dir), "pct_proficient"
    ) == [(25.0,)]


def test_filters_dataset_by_district_and_subject(spark, odd_dir):
    mix_df = datasets.apply_filters(
        queries.dash_benchmark_mix(spark, odd_dir), "North", "MTH"
    )
    assert set(collect_sorted_rows(mix_df, *datasets.FILTER_COLUMNS)) == {
        ("North", "MTH")
    }


def test_top_at_risk_is_exact_for_students_with_many_retests(spark, tmp_path):
    rng = random.Random(1)
    results = [
        result(
            student_id,
            window_id,
            rng.choice([None, *map(float, range(90))]),
            rng.choice([None, 1, 2, 45]),
        )
        for student_id in "12"
        for window_id in ("W1", "W3")
        for _ in range(60)
    ]
    data_dir = write_tables(
        tmp_path, students=[student("1"), student("2")], assessment_results=results
    )
    assert_matches_sql(
        queries.dash_at_risk_top(spark, data_dir), data_dir, sql.TOP_AT_RISK
    )


def test_summaries_avoid_join_explosion_on_skewed_student_key(spark, tmp_path):
    n = 100_000
    results = (
        [result("1", "W1", 100.0)] * n
        + [result("1", "W3", 140.0, 5)] * n
        + [result("1", "W3", 90.0, 5)] * n
    )
    data_dir = write_tables(
        tmp_path, students=[student("1")], assessment_results=results
    )
    assert collect_sorted_rows(queries.dash_kpis(spark, data_dir)) == [
        (0.0, 100.0, 15.0, 50.0)
    ]
    flags = collect_sorted_rows(
        queries.dash_growth_flags(spark, data_dir), "growth_flag", "n"
    )
    assert flags == [("Declining", n * n), ("Strong Growth", n * n)]
    assert (
        collect_sorted_rows(
            queries.dash_at_risk_top(spark, data_dir), "spring_score", "priority_score"
        )
        == [(90.0, 60)] * 40
    )
    assert collect_sorted_rows(
        school_caseloads(spark, data_dir), "student_id", "priority_score"
    ) == [("1", 60)]


def test_write_dashboard_overwrites_file_with_compact_json(spark, odd_dir, tmp_path):
    path = tmp_path / document.FILE_NAME
    path.write_text("an earlier document")
    document.write_dashboard(Warehouse.from_parquet(spark, odd_dir), str(path))

    text = path.read_bytes().decode()
    parsed = json.loads(text)
    compact = json.dumps(
        parsed, separators=(",", ":"), ensure_ascii=False, allow_nan=False
    )
    assert text.replace(r"\u007b", "{") == compact
    assert list(parsed) == ["meta", "kpis", *document.LIST_SECTIONS]
    assert parsed["meta"]["subjects"] == dict(
        query_duckdb(odd_dir, "FROM subjects").fetchall()
    )
    assert [tuple(record.values()) for record in parsed["at_risk_top"]] == query_duckdb(
        odd_dir, sql.TOP_AT_RISK
    ).fetchall()
    assert parsed["drill"][-1]["district_name"] is None


def test_warehouse_settings_propagate_to_reports_and_dashboard(spark, tmp_path):
    results = [
        result("1", "W1", 100.0),
        *(result("1", "W3", 102.5, rank) for rank in [5] + [50] * 15),
    ]
    sources = ParquetSources(
        spark,
        write_tables(tmp_path, students=[student("1")], assessment_results=results),
    )
    cutoffs = rules.GrowthCutoffs(strong=2.5, on_track=1)
    points = rules.PriorityPoints(target_percentile=50)
    warehouse = Warehouse(sources, cuts=cutoffs, points=points, half_even=True)
    assert collect_sorted_rows(warehouse["rpt_proficiency_trends"], "pct_at_risk") == [
        (0.0,),
        (6.2,),
    ]
    assert set(
        collect_sorted_rows(
            warehouse["rpt_at_risk_cohorts"], "growth_flag", "priority_score"
        )
    ) == {("Strong Growth", 45)}

    document.write_dashboard(warehouse, str(tmp_path / document.FILE_NAME))
    parsed = json.loads((tmp_path / document.FILE_NAME).read_text())
    top_at_risk = parsed["at_risk_top"][0]
    assert list(parsed["kpis"].values()) == [93.8, 6.2, 2.5, 100.0]
    assert (parsed["drill"][0]["avg_scaled"], parsed["trends"][1]["pct_at_risk"]) == (
        102.0,
        6.2,
    )
    assert (top_at_risk["growth_flag"], top_at_risk["priority_score"]) == (
        "Strong Growth",
        45,
    )


def test_top_40_is_ranked_independently_per_district(spark, tmp_path):
    schools = [school("A"), school("B", district_name="South")]
    students = [
        student(f"{school_id}{i:02}", school_id=school_id)
        for school_id in "AB"
        for i in range(50)
    ]
    results = [
        result(
            row["student_id"], "W3", percentile_rank={"A": 1, "B": 20}[row["school_id"]]
        )
        for row in students
    ]
    data_dir = write_tables(
        tmp_path / "raw", schools=schools, students=students, assessment_results=results
    )
    rankings_df = queries.dash_at_risk_by_filter(spark, data_dir)
    south_df = rankings_df.filter(
        "filter_district = 'South' AND filter_subject IS NULL"
    )
    expected = [(i + 1, f"B{i:02}", 20) for i in range(40)]
    assert (
        collect_sorted_rows(south_df, "list_rank", "student_id", "priority_score")
        == expected
    )
    assert rankings_df.count() == 3 * 2 * 40

    assert (
        main(
            [
                "query",
                "dash_at_risk_top",
                data_dir,
                "--district",
                "South",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "student_id"
    ) == collect_sorted_rows(south_df, "student_id")
    assert collect_sorted_rows(queries.dash_subject_map(spark, data_dir))[-1] == (
        "WRT",
        "Writing",
    )


def test_each_district_document_matches_single_district_dashboard(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables()
    published_df = queries.district_dashboards(spark, odd_dir).cache()
    district_names = {row["district_name"] for row in tables["schools"]} - {None}
    student_versions = sorted(tables["students"], key=lambda row: row["updated_at"])
    school_by_student = {
        row["student_id"]: row["school_id"] for row in student_versions
    }
    assert {
        name for (name,) in collect_sorted_rows(published_df, "district_name")
    } == district_names
    for i, name in enumerate(district_names):
        schools = [row for row in tables["schools"] if row["district_name"] == name]
        school_ids = {row["school_id"] for row in schools}
        district_tables = {
            table: [
                row
                for row in tables[table]
                if school_by_student.get(row["student_id"]) in school_ids
            ]
            for table in ("students", "assessment_results")
        }
        data_dir = write_tables(
            tmp_path / str(i), **tables | district_tables | {"schools": schools}
        )
        district_df = published_df.filter(published_df.district_name == name).drop(
            "district_name"
        )
        assert_matches_sql(district_df, data_dir, sql.DOCUMENT_VALUES)


def test_district_documents_support_arbitrary_names_and_are_replaced_together(
    spark, tmp_path
):
    district_names = ["North", "north ", "", "../é*\n"]
    output_dir = str(tmp_path / "published")
    schools = [
        school(school_id, district_name=name)
        for school_id, name in zip("ABCD", district_names, strict=True)
    ]
    tables = dict(
        students=[student("1")], assessment_results=[result("1", "W3", 300.0, 5)]
    )
    queries.district_dashboards(
        spark,
        write_tables(tmp_path / "all", schools=schools, **tables),
        target=output_dir,
    )
    paths = [
        Path(
            districts.find_document_path(spark, output_dir, name).removeprefix("file:")
        )
        for name in district_names
    ]
    populated_doc, *empty_docs = (json.loads(path.read_text()) for path in paths)
    assert list(populated_doc) == [*document.OBJECT_SECTIONS, *document.LIST_SECTIONS]
    assert (
        populated_doc["kpis"]["pct_at_risk_spring"],
        populated_doc["at_risk_top"][0]["priority_score"],
    ) == (100.0, 35)
    for doc in empty_docs:
        assert (
            set(doc["kpis"].values()) == {None}
            and [doc[name] for name in document.LIST_SECTIONS] == [[]] * 5
        )

    assert queries.district_dashboards(
        spark, write_tables(tmp_path / "none", schools=[]), target=output_dir
    ).isEmpty()
    assert not any(path.exists() for path in paths)
