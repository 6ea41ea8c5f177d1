"""Test the physical plan properties that jobs rely on for large, skewed data."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from chalkline.operators.combine import skew_join
from chalkline.operators.latest import latest
from chalkline.operators.ranks import top_k_per_group
from chalkline.plans.queries import materialize_table, table_row_counts
from chalkline.quality.queries import dq_suite
from chalkline.sources.store import Store
from chalkline.sources.tables import ParquetSources
from chalkline.warehouse.models import FACT, Warehouse
from chalkline.warehouse.queries import rpt_at_risk_cohorts, rpt_proficiency_trends
from tests.support import (
    configured,
    get_executed_plan,
    result,
    collect_sorted_rows,
    student,
    write_tables,
)

# Simulate large data: disable automatic broadcast joins and lower the AQE partition size and skew thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def hot_rows(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(0, 90_000, 1, 8).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
        )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(hot_rows):
    counts_df = hot_rows.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(hot_rows.join(counts_df, "key", "left"))
    assert "skew=true" in get_executed_plan(
        skew_join(hot_rows, counts_df, ["key"], "left")
    )


def test_skewed_groups_are_reduced_before_shuffle(hot_rows):
    assert (
        "partial_max"
        in get_executed_plan(latest(hot_rows, ["key"], ["value"])).partition(
            "Exchange"
        )[2]
    )
    assert (
        "WindowGroupLimit"
        in get_executed_plan(top_k_per_group(hot_rows, 5, ["key"], "value")).partition(
            "Exchange"
        )[2]
    )


@pytest.mark.parametrize(
    "model", ["fct_assessment_results", "rpt_proficiency_trends", "rpt_student_growth"]
)
def test_skewed_placeholder_student_id_triggers_skew_join(spark, medium_dir, model):
    sources = ParquetSources(spark, medium_dir)
    student_id = expr("if(pmod(xxhash64(result_id), 3) = 0, 'UNMATCHED', student_id)")
    results_df = (
        sources["assessment_results"]
        .repartition(8)
        .withColumn("student_id", student_id)
    )
    with configured(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(
            Warehouse({**sources, "assessment_results": results_df})[model]
        )
    assert re.search(r"Join\(skew=true\) \[coalesce\(student_id", plan)


def test_proficiency_report_pushes_down_filters_and_prunes_columns(
    spark, small_dir, capsys
):
    rpt_proficiency_trends(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    columns_read = " ".join(re.findall("ReadSchema: .*", plan))
    assert "EqualTo(school_year,2024-2025)" in plan
    assert columns_read.count("scaled_score") == 1
    assert not re.search("first_name|result_id|loaded_at|school_level", columns_read)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_at_risk_cohorts_filters_before_joining_and_splits_hot_key(spark, tmp_path):
    students = [student(str(i)) for i in range(100)]
    results = [
        result(row["student_id"], window_id, 300.0, 5)
        for row in students[1:]
        for window_id in ("W1", "W3")
    ]
    hot_key_results = [result("1", "W1", i / 10) for i in range(15_000)]
    never_at_risk = [result("0", "W1"), result("0", "W3")] * 200_000
    data_dir = write_tables(
        tmp_path,
        students=students,
        assessment_results=results + hot_key_results + never_at_risk,
    )
    sources = ParquetSources(spark, data_dir)
    repartitioned_sources = {
        **sources,
        "assessment_results": sources["assessment_results"].repartition(8),
    }
    with configured(spark, LARGE_SCALE_CONF):
        at_risk_df = Warehouse(repartitioned_sources)["rpt_at_risk_cohorts"]
        plan = get_executed_plan(at_risk_df)
    assert (
        at_risk_df.count()
        == rpt_at_risk_cohorts(spark, data_dir).count()
        == 99 + 15_000
    )
    assert plan.count("Join(skew=true)") == plan.count("Join") == 2


def test_row_counts_scan_results_once_without_join_fan_out(spark, tmp_path):
    results = [result("1", "W1"), result("1", "W3", percentile_rank=5)] * 100_000
    counts_df = table_row_counts(
        spark,
        write_tables(tmp_path, students=[student("1")], assessment_results=results),
    )
    row_counts = dict(counts_df.collect())
    assert (row_counts["rpt_student_growth"], row_counts["rpt_at_risk_cohorts"]) == (
        10**10,
        10**15,
    )
    assert (
        len(re.findall(r"FileScan parquet .*school_year", get_executed_plan(counts_df)))
        == 1
    )


def test_dq_suite_scans_results_twice_and_reads_result_id_once(spark, small_dir):
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plans(action):
        def wrapper(df, *args, original=getattr(dataframe_cls, action)):
            plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return original(df, *args)

        return patch.object(dataframe_cls, action, wrapper)

    with capture_plans("collect"), capture_plans("checkpoint"):
        dq_suite(spark, small_dir)
    scans = re.findall(r"FileScan parquet \[[^\]]*school_year", "".join(plans))
    assert ["result_id" in scan for scan in scans] == [False, True]


def test_fact_table_is_partition_pruned_by_year_and_window(spark, tmp_path):
    windows = ["W1", "W3", "w3", "", None, "é/" * 200]
    data_dir = write_tables(
        tmp_path / "raw",
        assessment_results=[result("1", window_id) for window_id in windows],
    )
    materialize_table(spark, data_dir, target=str(tmp_path / "store"))
    fact_df = Store(spark, str(tmp_path / "store")).read(FACT)
    assert {
        window_id for (window_id,) in collect_sorted_rows(fact_df, "window_id")
    } == set(windows)

    spring_df = fact_df.filter("school_year = '2024-2025' AND window_id = 'W3'")
    assert len(spring_df.collect()) == 1
    scan = spring_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
