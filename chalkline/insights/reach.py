"""Approximate distinct counts of students tested, using sketches that can be merged without rescanning results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from chalkline.operators.combine import skew_join

_SKETCH_KEY = ("district_id", "school_year")


def student_sketches(
    results: DataFrame, schools: DataFrame, precision: int = 14
) -> DataFrame:
    """Build a HyperLogLog sketch of student ids and count the results per district and school year.

    A sketch has ``2 ** precision`` registers; 14 gives a standard error of 0.8%. Sketches are pre-aggregated per
    school, so the raw results are never shuffled. Ids are hashed because sketches ignore empty strings.
    """
    school_sketches = (
        results.dropna(subset=["student_id", "school_year", "test_school_id"])
        .groupBy(col("test_school_id").alias("school_id"), "school_year")
        .agg(
            count("*").alias("n_results"),
            hll_sketch_agg(xxhash64("student_id"), precision).alias("sketch"),
        )
    )
    return (
        skew_join(
            school_sketches,
            schools.select("school_id", "district_id").dropna(),
            ["school_id"],
        )
        .groupBy(*_SKETCH_KEY)
        .agg(
            F.sum("n_results").alias("n_results"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_students_tested(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students over a district and year cube. Totals have null keys and count each student once."""
    return sketches.cube(*_SKETCH_KEY).agg(
        F.sum("n_results").alias("n_results"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_students"),
    )
