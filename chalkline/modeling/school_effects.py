"""Separate school effects from student effects with a ridge regression on both.

Each percentile is modelled as the overall mean plus a student effect plus a school effect. Given the school
effects, the optimal student effect is a shrunken mean, so student effects can be eliminated. That leaves a
linear system in the school effects alone, in which two schools are coupled only by students tested at both.

The system is solved with the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one pass
per iteration. The matrix is never materialised, and each pass reads only the students who changed school.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from chalkline.functions.scoring import has_valid_percentile
from chalkline.operators.combine import skew_join
from chalkline.session import run_in_parallel, scratch_table
from chalkline.warehouse.current import get_latest_results

_SCHOOL_KEY = "test_school_id"


def _aggregate_by_student_school(
    results: DataFrame, students: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return the percentile count (``n``) and sum (``total``) per known student and known school."""
    pairs = (
        get_latest_results(results, "percentile_rank", _SCHOOL_KEY)
        .filter(has_valid_percentile())
        .groupBy("student_id", _SCHOOL_KEY)
        .agg(count("*").alias("n"), F.sum("percentile_rank").alias("total"))
    )
    pairs = skew_join(
        pairs,
        schools.select(col("school_id").alias(_SCHOOL_KEY)),
        [_SCHOOL_KEY],
        "semi",
    )
    return skew_join(
        pairs, students.select("student_id").distinct(), ["student_id"], "semi"
    )


def _with_matrix_vector_product(system: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add the preconditioned residual as ``probe``, and its product with the system matrix as ``image``."""
    system = system.withColumn("probe", col("residual") / col("diagonal"))
    student_means = (
        skew_join(transfers, system.select(_SCHOOL_KEY, "probe"), [_SCHOOL_KEY])
        .groupBy("student_id")
        .agg(expr("sum(share * probe) AS absorbed"))
    )
    coupling = (
        skew_join(transfers, student_means, ["student_id"])
        .groupBy(_SCHOOL_KEY)
        .agg(expr("sum(n * absorbed) AS coupling"))
    )
    product = col("own") * col("probe") - zeroifnull("coupling")
    return (
        system.join(coupling, _SCHOOL_KEY, "left")
        .withColumn("image", product)
        .drop("coupling")
    )


def _solve_school_effects(
    system: DataFrame,
    transfers: DataFrame,
    mean: float,
    tolerance: float,
    max_iter: int,
) -> DataFrame:
    """Iterate until every ``mean + effect`` is provably within the relative ``tolerance`` of its exact value.

    Each matrix row is diagonally dominant by ``margin``, so the error in any effect is bounded by the
    maximum ratio of absolute residual to margin.
    """
    system = system.withColumns(
        dict.fromkeys(["effect", "direction", "direction_image"], lit(0.0))
    )
    prev_norm_sq, step_size = float("inf"), 1.0
    for _ in range(max_iter):
        system = scratch_table(
            _with_matrix_vector_product(system, transfers), "school-effects"
        )
        norm_sq, curvature, error_bound, min_abs_estimate = system.select(
            expr("sum(residual * probe)"),
            expr("sum(image * probe)"),
            expr("max(abs(residual) / margin)"),
            F.min(F.abs(mean + col("effect"))),
        ).first()
        if not error_bound or error_bound <= tolerance * min_abs_estimate:
            return system
        beta = norm_sq / prev_norm_sq
        step_size = norm_sq / (curvature - beta * norm_sq / step_size)
        prev_norm_sq = norm_sq
        direction = col("probe") + beta * col("direction")
        direction_product = col("image") + beta * col("direction_image")
        system = system.withColumns(
            {
                "direction": direction,
                "direction_image": direction_product,
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * direction_product,
            }
        )
    raise RuntimeError(f"School effects did not converge in {max_iter} steps")


def adjusted_percentiles(
    results: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    student_penalty: float = 2,
    school_penalty: float = 10,
    tolerance: float = 5e-4,
    max_iter: int = 500,
) -> DataFrame:
    """Return each testing school's mean percentile, both raw and adjusted for student effects."""
    pair_totals = scratch_table(
        _aggregate_by_student_school(results, students, schools), "attendance"
    )
    mean = pair_totals.selectExpr("coalesce(sum(total) / sum(n), 0)").first()[0]
    n = col("n")
    share = col("share")
    centred_total = col("total") - mean * col("n")
    student_totals = pair_totals.groupBy("student_id").agg(
        (F.sum(n) + student_penalty).alias("career_weight"),
        F.sum(centred_total).alias("career_excess"),
        (count("*") > 1).alias("has_moved"),
    )
    pairs = skew_join(pair_totals, student_totals, ["student_id"]).withColumn(
        "share", n / col("career_weight")
    )
    equations = pairs.groupBy(_SCHOOL_KEY).agg(
        F.sum(n).alias("n_results"),
        count("*").alias("n_students"),
        (F.sum("total") / F.sum(n)).alias("raw_percentile"),
        F.sum(centred_total - share * col("career_excess")).alias("residual"),
        (school_penalty + F.sum(n * (1 - share))).alias("diagonal"),
        (
            school_penalty + F.sum(when(col("has_moved"), n).otherwise(n * (1 - share)))
        ).alias("own"),
        (school_penalty + student_penalty * F.sum(share)).alias("margin"),
    )
    system, transfers = run_in_parallel(
        results.sparkSession,
        lambda: scratch_table(equations, "equations"),
        lambda: scratch_table(
            pairs.filter("has_moved").select("student_id", _SCHOOL_KEY, n, share),
            "movers",
        ),
    )
    return _solve_school_effects(system, transfers, mean, tolerance, max_iter).select(
        _SCHOOL_KEY,
        "n_results",
        "n_students",
        "raw_percentile",
        (mean + col("effect")).alias("adjusted_percentile"),
    )
