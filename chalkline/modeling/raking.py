"""Correct district proficiency for untested students by raking (iterative proportional fitting).

Students with the same grade and support flags always get the same weight, so each district is aggregated to
one cell per combination. The fitting runs on those cells, at most a few hundred regardless of district size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_repeat,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
    zip_with,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.functions.scoring import is_proficient, is_true
from chalkline.operators.combine import skew_join
from chalkline.operators.latest import pivot_latest
from chalkline.warehouse.current import (
    get_recency_columns,
    get_roster_with_district,
    filter_valid_results,
)

ATTRIBUTES = ("grade_level", *rules.SUPPORT_FLAGS)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _build_margin(attribute: str) -> Column:
    """Build an attribute's margin: each category's cell indices and roster count, and each cell's category index."""
    cells = col("cells")
    values = col(f"{attribute}_values")
    indexed_cells = transform(cells, lambda cell, i: cell.withField("no", i))

    def build_category(value: Column) -> Column:
        members = F.filter(indexed_cells, lambda cell: cell[attribute] == value)
        return struct(
            members["no"].alias("members"),
            _array_sum(members["n_roster"]).alias("n_roster"),
        )

    category_indices = transform(
        cells, lambda cell: array_position(values, cell[attribute]) - 1
    )
    return struct(
        transform(values, build_category).alias("classes"),
        category_indices.alias("class_of"),
    )


def _scale_weights_to_margin(weights: Column, margin: Column) -> Column:
    """Scale each category's weights to sum to its roster count. A category with no tested students stays at zero."""

    def compute_factor(category: Column) -> Column:
        total_weight = _array_sum(transform(category["members"], lambda i: weights[i]))
        return zeroifnull(try_divide(category["n_roster"], total_weight))

    def apply_factors(factors: Column) -> Column:
        return zip_with(
            weights, margin["class_of"], lambda weight, i: weight * factors[i]
        )

    # Passing the factors through a one-element array computes them once instead of once per cell.
    return transform(
        array(transform(margin["classes"], compute_factor)), apply_factors
    )[0]


def raked_proficiency(
    results: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    subjects: Sequence[str] = rules.CORE_SUBJECTS,
    n_iterations: int = 10,
) -> DataFrame:
    """Compute Spring proficiency per district and subject, both unweighted and raked to match the roster.

    Each iteration reweights tested students to match the roster counts by grade, then by each support flag.
    """
    by_subject = {
        f"subject_{i}": col("subject_id") == subject
        for i, subject in enumerate(subjects)
    }
    spring = filter_valid_results(results).filter(
        (col("window_id") == rules.SPRING) & col("subject_id").isin(*subjects)
    )
    spring = spring.withColumn("is_proficient", is_true(is_proficient()))
    outcomes = pivot_latest(
        spring,
        ["student_id"],
        get_recency_columns(results),
        ["is_proficient"],
        by_subject,
    )
    roster = get_roster_with_district(students, schools, *ATTRIBUTES).dropna(
        subset=["district_id"]
    )
    outcome_map = map_from_arrays(
        lit(list(subjects)), array([f"{name}.is_proficient" for name in by_subject])
    )
    cells = (
        skew_join(roster, outcomes, ["student_id"], "left")
        .select(
            "district_id",
            *ATTRIBUTES,
            explode(outcome_map).alias("subject_id", "is_proficient"),
        )
        .groupBy("district_id", "subject_id", *ATTRIBUTES)
        .agg(
            count("*").alias("n_roster"),
            count("is_proficient").alias("n_tested"),
            count_if("is_proficient").alias("n_proficient"),
        )
    )
    # Wrap each attribute in an array to make equality comparisons null-safe.
    attributes = [array(name).alias(name) for name in ATTRIBUTES]
    rate = zeroifnull(percent("n_proficient", "n_tested")).alias("rate")
    districts = cells.groupBy("district_id", "subject_id").agg(
        F.sum("n_roster").alias("n_roster"),
        F.sum("n_tested").alias("n_tested"),
        percent(F.sum("n_proficient"), F.sum("n_tested")).alias("pct_proficient"),
        sort_array(
            collect_list(struct(*attributes, "n_roster", "n_tested", rate))
        ).alias("cells"),
    )

    def compute_weighted_rate(weights: Column) -> Column:
        return _array_sum(
            zip_with(weights, "cells.rate", lambda weight, pct: weight * pct)
        ) / _array_sum(weights)

    margins = flatten(
        array_repeat(array([_build_margin(name) for name in ATTRIBUTES]), n_iterations)
    )
    raked = aggregate(
        margins,
        col("cells.n_tested").cast("array<double>"),
        _scale_weights_to_margin,
        compute_weighted_rate,
    )
    distinct_values = {
        f"{name}_values": array_distinct(f"cells.{name}") for name in ATTRIBUTES
    }
    return (
        districts.filter("n_tested > 0")
        .withColumns(distinct_values)
        .withColumn("pct_proficient_raked", raked)
        .drop("cells", *distinct_values)
    )
