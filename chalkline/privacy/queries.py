"""Reports and extracts for release outside the data team, computed from a directory of raw Parquet tables."""

import datetime
import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.scoring import is_at_risk
from chalkline.operators.combine import skew_join
from chalkline.privacy import erasure, pseudonyms
from chalkline.privacy.access import apply_access_grants
from chalkline.privacy.linked_reports import (
    filter_publishable_cells,
    build_linked_reports,
)
from chalkline.privacy.small_cells import build_grade_report
from chalkline.rules import SCHOOL_YEAR, SUPPORT_FLAGS
from chalkline.session import new_scratch_path, scratch_table
from chalkline.sources.store import Store
from chalkline.sources.tables import read_table, read_tables
from chalkline.warehouse.current import (
    current_roster,
    read_year,
    read_year_with_roster,
    get_roster_with_district,
    get_latest_spring_results,
)

SECRET_ENV_VAR = "CHALKLINE_PSEUDONYM_SECRET"

_EPHEMERAL_SECRET = secrets.token_hex(32)
_log = logging.getLogger(__name__)


def _read_spring_results(
    spark: SparkSession, data_dir: str, school_year: str
) -> DataFrame:
    return get_latest_spring_results(
        read_year(spark, data_dir, school_year), "benchmark_category"
    )


def min_cell_report(
    spark: SparkSession, data_dir: str, school_year: str = SCHOOL_YEAR
) -> DataFrame:
    """Return Spring proficiency by school, subject and grade, with small-cell and complementary suppression."""
    roster = current_roster(
        read_table(spark, data_dir, "students"), "school_id", "grade_level"
    )
    return build_grade_report(
        skew_join(
            _read_spring_results(spark, data_dir, school_year), roster, ["student_id"]
        )
    )


def linked_report_suppression(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    target: str | None = None,
) -> DataFrame:
    """Publish the linked Spring reports' unsuppressed cells and return all cells with their suppression status."""
    students, schools = read_tables(spark, data_dir, "students", "schools")
    roster = get_roster_with_district(students, schools, "grade_level", *SUPPORT_FLAGS)
    results = skew_join(
        _read_spring_results(spark, data_dir, school_year), roster, ["student_id"]
    )
    reports = scratch_table(build_linked_reports(results), "suppression")
    Store(spark, target or new_scratch_path(spark, "public")).replace(
        "public_reports", filter_publishable_cells(reports)
    )
    return reports


def roster_by_grant(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    on: datetime.date = datetime.date(2025, 6, 1),
) -> DataFrame:
    """Return the Spring at-risk students each staff member can access, based on their role and scope."""
    students, schools, grants = read_tables(
        spark, data_dir, "students", "schools", "staff_grants"
    )
    at_risk = (
        _read_spring_results(spark, data_dir, school_year)
        .filter(is_at_risk())
        .drop("school_year")
    )
    at_risk_roster = skew_join(
        at_risk,
        get_roster_with_district(students, schools, "grade_level"),
        ["student_id"],
    )
    return apply_access_grants(at_risk_roster, grants, on).select(
        "staff_id",
        "student_id",
        "subject_id",
        "school_id",
        "benchmark_category",
        "grant_id",
    )


def deidentified_export(
    spark: SparkSession,
    data_dir: str,
    school_year: str = SCHOOL_YEAR,
    secret: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the research extract and return it.

    If neither ``secret`` nor ``CHALKLINE_PSEUDONYM_SECRET`` is set, a random per-process secret is used, so the
    tokens can't be linked to extracts written by another process.
    """
    secret = secret or os.environ.get(SECRET_ENV_VAR) or _EPHEMERAL_SECRET
    store = Store(spark, target or new_scratch_path(spark, "research"))
    sources = read_year_with_roster(spark, data_dir, school_year)
    pseudonyms.publish_research_extract(store, *sources, secret.encode())
    _log.info(
        "Research extract: %d students included, %d withheld",
        *store.read(pseudonyms.SUMMARY_TABLE).first(),
    )
    return store.read(pseudonyms.EXTRACT_TABLE)


def student_erasure(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = datetime.date(2025, 6, 1),
    target: str | None = None,
) -> DataFrame:
    """Load any missing protected tables, erase students who withdrew before ``cutoff`` and return the audit counts."""
    store = Store(spark, target or new_scratch_path(spark, "records"))
    if missing := [name for name in erasure.PROTECTED_TABLES if name not in store]:
        store.publish(
            store.draft_all(
                {name: read_table(spark, data_dir, name) for name in missing}
            )
        )
    return erasure.erase_withdrawn_students(store, cutoff)
