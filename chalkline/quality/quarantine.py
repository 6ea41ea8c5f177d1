"""Split the raw extracts into accepted rows and quarantined rows with a rejection reason.

Every input row, including duplicates, appears in exactly one of the two outputs.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)

from chalkline import rules
from chalkline.functions import scoring
from chalkline.operators.combine import skew_join, union_all
from chalkline.operators.latest import latest
from chalkline.operators.repeats import split_duplicate_candidates
from chalkline.quality.checks import Tables
from chalkline.session import scratch_table
from chalkline.warehouse.current import current_roster

MAX_BROADCAST_BYTES = 64 * 2**20


class QuarantineSplit(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


class DedupRule(NamedTuple):
    """A rule that keeps the row with the highest ``order`` per ``key`` and rejects the rest with ``reason``."""

    reason: str
    key: tuple[str, ...]
    order: tuple[str, ...]


def _first_failure_reason(validations: Mapping[str, Column]) -> Column:
    return coalesce(
        *(
            when(~scoring.is_true(is_valid), reason)
            for reason, is_valid in validations.items()
        )
    )


def _with_exists_flag(
    df: DataFrame, lookup: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    return skew_join(
        df,
        lookup.select(join_key).distinct().withColumn(flag_column, lit(True)),
        [join_key],
        "left",
    )


def _mark_rejected_duplicates(
    df: DataFrame, duplicates: DataFrame, reason: str
) -> DataFrame:
    """Set ``reason`` on the rows whose ``row_no`` appears in ``duplicates``.

    Row ids are stored as offsets within pages of 1,024 rows, so each duplicate takes two bytes.
    """
    page = shiftright("row_no", 10)
    offset = col("row_no").bitwiseAND(1023).cast("smallint")
    pages = scratch_table(
        duplicates.groupBy(page.alias("_page")).agg(
            collect_list(offset).alias("_lost")
        ),
        "losers",
    )
    (n_bytes,) = pages.selectExpr("zeroifnull(sum(64 + 2 * size(_lost)))").first()
    pages = broadcast(pages) if n_bytes <= MAX_BROADCAST_BYTES else pages
    duplicate_reason = when(array_contains("_lost", offset), reason)
    joined = df.join(pages, page == col("_page"), "left")
    return joined.withColumn("reason", coalesce("reason", duplicate_reason)).select(
        df.columns
    )


def _deduplicate_and_split(
    validated: DataFrame, dedup_rules: Sequence[DedupRule]
) -> QuarantineSplit:
    """Apply ``dedup_rules`` in order to rows with no ``reason`` yet, then split into accepted and rejected rows.

    Row ids distinguish exact duplicates without shuffling them to the same task. The ids are materialized
    first, because a recomputed partition might assign them differently. Only the key and ordering columns
    of duplicate candidates are shuffled, and only the rejected row ids are joined back.
    """
    df = scratch_table(
        validated.withColumn("row_no", monotonically_increasing_id()),
        "numbered",
        dense=True,
    )
    dedup_cols = dict.fromkeys(
        name for rule in dedup_rules for name in rule.key + rule.order
    )
    for rule in dedup_rules:
        _, candidates = split_duplicate_candidates(
            df.filter("reason IS NULL").select(*dedup_cols, "row_no"), rule.key
        )
        row_id_counts = (
            candidates.union(latest(candidates, rule.key, rule.order))
            .groupBy("row_no")
            .count()
        )
        df = _mark_rejected_duplicates(
            df, row_id_counts.filter("count = 1"), rule.reason
        )
    df = df.select(validated.columns)
    return QuarantineSplit(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )


def split_results(
    sources: Tables, school_year: str = rules.SCHOOL_YEAR
) -> QuarantineSplit:
    """Accept one valid result per student, subject and window; reject the rest with their first failure reason."""
    results = sources["assessment_results"]
    roster = current_roster(sources["students"], "school_id", "grade_level")
    roster = _with_exists_flag(
        roster, sources["schools"], "school_id", "has_school"
    ).select(
        "student_id",
        scoring.is_true(col("has_school") & scoring.has_valid_grade()).alias(
            "is_valid_student"
        ),
    )
    enriched = skew_join(results, roster, ["student_id"], "left")
    enriched = _with_exists_flag(
        enriched, sources["subjects"], "subject_id", "has_subject"
    )
    enriched = _with_exists_flag(
        enriched, sources["benchmark_windows"], "window_id", "has_window"
    )
    reason = _first_failure_reason(
        {
            "other_year": col("school_year") == school_year,
            "unknown_student": isnotnull("is_valid_student"),
            "invalid_student": col("is_valid_student"),
            "unknown_subject": col("has_subject"),
            "unknown_window": col("has_window"),
            "bad_score": scoring.has_valid_score(),
            "bad_percentile": scoring.has_valid_percentile(),
            "bad_category": scoring.has_valid_category(),
        }
    )
    dedup_rules = [
        DedupRule("repeat", ("result_id",), ("loaded_at",)),
        DedupRule(
            "superseded",
            ("student_id", "subject_id", "window_id"),
            ("loaded_at", "result_id"),
        ),
    ]
    return _deduplicate_and_split(
        enriched.select(*results.columns, reason.alias("reason")), dedup_rules
    )


def split_students(students: DataFrame, schools: DataFrame) -> QuarantineSplit:
    """Accept each student's latest record if it has a valid grade and a known school.

    If the latest record is invalid, there is no fallback to an older one, as that would restore a stale enrollment.
    """
    dedup_rules = [
        DedupRule("repeat", ("student_id", "updated_at"), ()),
        DedupRule("superseded", ("student_id",), ("updated_at",)),
    ]
    dedup_split = _deduplicate_and_split(
        students.withColumn("reason", lit(None).cast("string")), dedup_rules
    )
    reason = _first_failure_reason(
        {"bad_grade": scoring.has_valid_grade(), "unknown_school": col("has_school")}
    )
    validated = _with_exists_flag(
        dedup_split.accepted, schools, "school_id", "has_school"
    )
    validated = validated.select(*students.columns, reason.alias("reason"))
    rejected = union_all([dedup_split.rejected, validated.filter("reason IS NOT NULL")])
    return QuarantineSplit(validated.filter("reason IS NULL").drop("reason"), rejected)
