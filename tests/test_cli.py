import json

import pyarrow.parquet as pq
import pytest

from chalkline.cli import main
from chalkline.sources.store import Store
from chalkline.warehouse.models import TABLES
from tests.support import arrow_table, enrollment_change, collect_sorted_rows

# Minimal synthetic extracts: one file per table, with no timestamp columns.
EXTRACTS = {
    "students": "student_id,first_name,last_name,grade_level,school_id,gender,ell_flag,iep_flag,frl_flag\n"
    "1,avi,tolm,0,A,f,True,False,False\n",
    "schools": "school_id,school_name,district_id,district_name,school_level\nA,School A,D,North,Elementary\n",
    "assessment_results": "result_id,student_id,subject_id,window_id,school_year,scaled_score,percentile_rank,"
    "benchmark_category\nR1,1,RDG,W1,2024-2025,210.5,30,On Watch\nR2,1,RDG,W3,2024-2025,200.0,20,Intervention\n",
    "benchmark_windows": "window_id,window_label,window_sort,test_date\nW1,Fall,1,2024-09-24\nW3,Spring,3,2025-05-13\n",
    "subjects": "subject_id,subject_name\nRDG,Reading\n",
}


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def clean(tmp_path):
    for name, text in EXTRACTS.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return tmp_path


@pytest.fixture
def dirty(clean):
    with (clean / "assessment_results.csv").open("a") as results_file:
        results_file.write("R3,nobody,RDG,W3,2024-2025,200.0,20,Intervention\n")
    return clean


def test_export_succeeds_on_clean_extracts(run, clean):
    assert run("export", clean, clean / "out") == 0
    assert {path.name for path in (clean / "out").iterdir() if path.is_dir()} == set(
        TABLES
    )
    (top_at_risk,) = json.loads((clean / "out" / "dashboard_data.json").read_text())[
        "at_risk_top"
    ]
    assert (
        top_at_risk["student_name"],
        top_at_risk["scaled_growth"],
        top_at_risk["priority_score"],
    ) == ("Avi Tolm", -10.5, 55)


def test_failed_checks_block_export_unless_forced(run, dirty, capsys):
    assert run("export", dirty, dirty / "out") == 1
    assert (
        "relationships(fct_assessment_results.student_id): 1" in capsys.readouterr().err
    )
    assert not (dirty / "out").exists()
    assert run("export", dirty, dirty / "out", "--publish-anyway") == 1
    assert (dirty / "out" / "dashboard_data.json").exists()


@pytest.mark.parametrize(
    ("mode", "status"), [("full", 0), ("gated", 1), ("resume", 0), ("hardened", 0)]
)
def test_only_gated_build_fails_on_dirty_extracts(spark, run, dirty, mode, status):
    assert run("build", dirty, dirty / "out", "--mode", mode) == status
    assert ("rpt_student_growth" in Store(spark, str(dirty / "out"))) == (status == 0)


def test_gated_check_fails_on_dirty_extracts(run, dirty):
    assert run("check", dirty, "--gate") == 1


def test_invalid_input_reports_error_and_exits_with_status_2(
    run, clean, small_dir, capsys
):
    (clean / "students.csv").write_text(EXTRACTS["students"].replace(",0,", ",third,"))
    for args, expected_error in [
        (
            ["build", clean, clean / "out"],
            "column grade_level must be of type int but holds third",
        ),
        (["build", clean / "nowhere", clean / "out"], "Path does not exist"),
        (
            ["query", "dim_subject", small_dir, "--district", "North"],
            "no district_name to filter by",
        ),
        (["inspect", clean / "out"], "Nothing has been published"),
    ]:
        assert run(*args) == 2
        assert expected_error in capsys.readouterr().err


def test_load_and_inspect(run, small_dir, tmp_path, capsys):
    assert run("load", "uploads", small_dir, tmp_path) == 0
    assert (
        run(
            "inspect",
            tmp_path,
            "--sql",
            "SELECT DISTINCT upper(status) FROM upload_ledger",
        )
        == 0
    )
    assert "LOADED" in capsys.readouterr().out


def test_stream(spark, run, small_dir, tmp_path):
    input_dir = tmp_path / "enrollment_changes"
    input_dir.mkdir()
    pq.write_table(
        arrow_table(input_dir.name, [enrollment_change("1", "2024-09-01")]),
        input_dir / "first.parquet",
    )
    assert run("stream", "roster", small_dir, tmp_path, tmp_path / "out") == 0
    assert collect_sorted_rows(
        Store(spark, str(tmp_path / "out")).read("current_roster"), "student_id"
    ) == [("1",)]


def test_query_with_filter(spark, run, small_dir, tmp_path):
    assert (
        run(
            "query",
            "dash_drill",
            small_dir,
            "--subject",
            "MTH",
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert set(
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")), "subject_id")
    ) == {("MTH",)}


def test_build_applies_window_cutoff_and_priority_options(run, clean):
    options = [
        "--baseline",
        "W3",
        "--latest",
        "W3",
        "--growth-cuts",
        0,
        -1,
        -2,
        "--priority-points",
        25,
        0,
        1,
    ]
    assert run("build", clean, clean / "out", "--mode", "dashboard", *options) == 0
    (top_at_risk,) = json.loads((clean / "out" / "dashboard_data.json").read_text())[
        "at_risk_top"
    ]
    assert (
        top_at_risk["scaled_growth"],
        top_at_risk["growth_flag"],
        top_at_risk["priority_score"],
    ) == (0, "Strong Growth", 6)
