"""Data quality check suites for the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from chalkline import rules
from chalkline.operators.combine import skew_join
from chalkline.quality.checks import (
    IN_SUBSET,
    N_ROWS,
    Check,
    ColumnSource,
    Outcome,
    Tables,
    accepted_range,
    accepted_values,
    evaluate_checks,
    not_null,
    relationships,
    unique,
)
from chalkline.session import checkpoint
from chalkline.warehouse import marts, staging
from chalkline.warehouse.models import FACT, Warehouse


def _primary_key_checks(table: str, column: str) -> tuple[Check, Check]:
    return unique(table, column), not_null(table, column)


# Source, staging and mart checks recorded by every build. Nulls fail only the not-null checks.
DECLARED_CHECKS = (
    *_primary_key_checks("students", "student_id"),
    *_primary_key_checks("schools", "school_id"),
    *_primary_key_checks("assessment_results", "result_id"),
    not_null("assessment_results", "student_id"),
    relationships("assessment_results", "student_id", "students"),
    *_primary_key_checks("stg_students", "student_id"),
    not_null("stg_students", "grade_level"),
    accepted_values("stg_students", "grade_level", rules.GRADES),
    *_primary_key_checks("stg_schools", "school_id"),
    accepted_values("stg_schools", "school_level", rules.SCHOOL_LEVELS),
    *_primary_key_checks("stg_assessments", "result_id"),
    not_null("stg_assessments", "percentile_rank"),
    not_null("stg_assessments", "scaled_score"),
    accepted_values("stg_assessments", "benchmark_category", rules.CATEGORIES),
    *_primary_key_checks("dim_student", "student_id"),
    not_null("dim_student", "grade_label"),
    *_primary_key_checks("dim_school", "school_id"),
    *_primary_key_checks("dim_subject", "subject_id"),
    *_primary_key_checks("dim_window", "window_id"),
    *_primary_key_checks(FACT, "result_id"),
    not_null(FACT, "student_id"),
    not_null(FACT, "scaled_score"),
    accepted_range(FACT, "scaled_score", rules.SCORE_RANGE),
    relationships(FACT, "student_id", "dim_student"),
    relationships(FACT, "school_id", "dim_school"),
    relationships(FACT, "subject_id", "dim_subject"),
    relationships(FACT, "window_id", "dim_window"),
)

# Quality gate that must pass before data is exported. Nulls fail every check in this suite.
GATE_CHECKS = (
    *_primary_key_checks("dim_student", "student_id"),
    unique(FACT, "result_id"),
    not_null(FACT, "scaled_score"),
    accepted_range(FACT, "scaled_score", rules.SCORE_RANGE),
    accepted_values(FACT, "benchmark_category", rules.CATEGORIES),
    relationships(FACT, "student_id", "dim_student"),
    relationships(FACT, "school_id", "dim_school"),
    accepted_values("stg_students", "grade_level", rules.GRADES),
)


def _valid_student_ids(dim_student: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Return the IDs of students whose ``school_id`` is null or exists in ``dim_school``."""
    known_schools = dim_school.select("school_id", lit(True).alias("is_known"))
    joined = skew_join(dim_student, known_schools, ["school_id"], "left")
    return joined.filter("is_known OR school_id IS NULL").select("student_id")


def evaluate_without_build(warehouse: Warehouse) -> Outcome:
    """Evaluate the declared checks as a build would, scanning the results twice instead of once per model.

    The first scan counts the year's results by subject and window, which is enough to derive those two dimensions.
    The second checks the raw, staging and fact rows together. This is only valid if no lookup table has a duplicate
    key that fans out the join; otherwise, fall back to checking each model directly.

    A result inherits its student's school, so the fact's school foreign key is checked by student: violations are
    results of rostered students with an unknown school. Joining to the roster would sort all results in a few tasks.
    """
    results, students, schools = warehouse.star()
    counts = checkpoint(
        results.groupBy("subject_id", "window_id", "school_year").agg(
            count("*").alias(N_ROWS)
        )
    )
    labelled_counts = staging.join_labels(
        counts, warehouse["benchmark_windows"], warehouse["subjects"]
    )
    is_current_year = col("school_year") == warehouse.school_year
    tables = {
        name: warehouse[name] for name in ("students", "schools", "dim_student")
    } | {
        "assessment_results": warehouse["assessment_results"].withColumn(
            IN_SUBSET, is_current_year
        ),
        "admissible_students": _valid_student_ids(students, schools),
        "cells": labelled_counts,
        "dim_subject": marts.subject_dimension(labelled_counts),
        "dim_window": marts.window_dimension(labelled_counts),
    }
    sources = dict.fromkeys(
        ["stg_assessments", FACT], ColumnSource("assessment_results", is_subset=True)
    )
    sources |= {
        "stg_students": ColumnSource("students"),
        "stg_schools": ColumnSource("schools"),
        "dim_school": ColumnSource("schools"),
    }

    def resolve_source(table: str, column: str | None) -> ColumnSource:
        return sources.get(table, ColumnSource(table))

    student_fk_check = relationships(FACT, "student_id", "dim_student")
    school_fk_check = relationships(FACT, "school_id", "dim_school")
    proxy_checks = {check: check for check in DECLARED_CHECKS} | {
        # dim_student has the same IDs as the roster, so the raw and fact checks can be evaluated together.
        student_fk_check: relationships(FACT, "student_id", "students"),
        school_fk_check: relationships(FACT, "student_id", "admissible_students"),
    }
    proxy_violations, n_rows = evaluate_checks(
        tables, list(proxy_checks.values()), also_count=["cells"], origin=resolve_source
    )
    if n_rows.pop("cells") != n_rows[FACT]:
        return evaluate_checks(warehouse, DECLARED_CHECKS)
    violations = {
        check: proxy_violations[proxy] for check, proxy in proxy_checks.items()
    }
    violations[school_fk_check] -= violations[student_fk_check]
    return Outcome(violations, n_rows)


def evaluate_gate(tables: Tables) -> Outcome:
    """Evaluate the quality gate. Call ``require_passed`` on the outcome to abort the run and list any failed checks."""
    return evaluate_checks(tables, GATE_CHECKS, nulls_fail=True)
