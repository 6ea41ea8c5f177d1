"""Export the warehouse for reporting tools as CSV tables and a dashboard document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chalkline.dashboard import datasets, document
from chalkline.operators.combine import create_literal_df, union_all
from chalkline.quality.checks import Outcome
from chalkline.quality.suites import evaluate_gate
from chalkline.session import run_in_parallel, map_in_parallel
from chalkline.sources.csv_files import export_tables, read_csv
from chalkline.sources.tables import row_counts
from chalkline.warehouse.models import STUDENT_BUCKETED_TABLES, FACT, TABLES, Warehouse


def export_warehouse(warehouse: Warehouse, export_dir: str) -> None:
    """Write each dimension, fact and report table as CSV to a subdirectory named after the table."""
    export_tables({name: warehouse[name] for name in TABLES}, export_dir)


def read_exported(warehouse: Warehouse, export_dir: str, name: str) -> DataFrame:
    """Read an exported table using its model's schema."""
    return read_csv(warehouse.spark, f"{export_dir}/{name}", warehouse[name].schema)


def run_export(
    warehouse: Warehouse, export_dir: str, publish_anyway: bool = False
) -> Outcome:
    """Evaluate the quality gate, then write the CSV tables and the dashboard document.

    If a check fails, raises ``ChecksFailedError`` without modifying ``export_dir``, unless ``publish_anyway`` is set.
    """
    warehouse.keep_by_student(*STUDENT_BUCKETED_TABLES)
    warehouse.compute_once("dim_student")
    warehouse.compute_once(FACT, "rpt_student_growth", "rpt_at_risk_cohorts")
    outcome = evaluate_gate(warehouse)
    if not publish_anyway:
        outcome.require_passed()
    warehouse.tally_once(*datasets.AGGREGATION_KEY)
    run_in_parallel(
        warehouse.spark,
        lambda: document.write_dashboard(
            warehouse, f"{export_dir}/{document.FILE_NAME}"
        ),
        lambda: export_warehouse(warehouse, export_dir),
    )
    return outcome


def exit_status(outcome: Outcome) -> int:
    return 1 if outcome.failed() else 0


def summarize_export(
    warehouse: Warehouse, export_dir: str, outcome: Outcome
) -> DataFrame:
    """Count the records per table and dashboard list in the exported files, and report the run's status."""
    spark = warehouse.spark
    table_counts = row_counts(
        map_in_parallel(
            spark, lambda name: read_exported(warehouse, export_dir, name), TABLES
        )
    )
    records = document.read_records(spark, f"{export_dir}/{document.FILE_NAME}")
    list_records = records.filter(col("section").isin(*document.LIST_SECTIONS))
    literal_rows = [
        *(("list", name, 0) for name in document.LIST_SECTIONS),
        ("run", "failed_checks", len(outcome.failed())),
        ("run", "exit_status", exit_status(outcome)),
    ]
    items = union_all(
        [
            table_counts.selectExpr(
                "'table' AS item_type", "table_name AS item_name", "n_rows AS n"
            ),
            list_records.selectExpr(
                "'list' AS item_type", "section AS item_name", "1L AS n"
            ),
            create_literal_df(
                spark, literal_rows, "item_type string, item_name string, n bigint"
            ),
        ]
    )
    return items.groupBy("item_type", "item_name").agg(F.sum("n").alias("n"))
