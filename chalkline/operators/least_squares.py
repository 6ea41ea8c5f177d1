"""Per-group ordinary least squares, computed in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

# Gauss-Jordan elimination on the normal equations, whose last column is the right-hand side. A predictor that
# is collinear with earlier ones has a near-zero pivot; its coefficient is set to 0, which leaves the fit unchanged.
_SOLVER_SQL = """
aggregate(
    sequence(0, size(equations) - 1),
    equations,
    (m, k) -> transform(m, (equation, i) -> zip_with(equation, m[k], (own, pivot) -> CASE
        WHEN m[k][k] <= 1e-10 * equations[k][k] THEN if(i = k, 0, own)
        WHEN i = k THEN pivot / m[k][k]
        ELSE own - equation[k] * pivot / m[k][k]
    END)),
    m -> transform(m, equation -> element_at(equation, -1))
)
"""


def fit_by_group(
    df: DataFrame, group_keys: Sequence[str], predictors: Sequence[str], target: str
) -> DataFrame:
    """Fit each group and return its ``n_cases`` and ``coefficients``: the intercept, then one per predictor.

    Only sums of products are shuffled, so a group may be of any size. The columns must not contain nulls.
    """
    terms = ["1D", *(f"double({name})" for name in predictors)]
    products = (
        ", ".join(
            f"sum({min(term, other)} * {max(term, other)})"
            for other in [*terms, f"double({target})"]
        )
        for term in terms
    )
    equations = f"array({', '.join(f'array({row})' for row in products)})"
    return (
        df.groupBy(*group_keys)
        .agg(count("*").alias("n_cases"), expr(equations).alias("equations"))
        .select(*group_keys, "n_cases", expr(_SOLVER_SQL).alias("coefficients"))
    )


def fitted_value(predictors: Sequence[str]) -> Column:
    """Return the prediction for a row that has been joined to its group's ``coefficients``."""
    terms = (
        f"coefficients[{i}] * double({name})"
        for i, name in enumerate(predictors, start=1)
    )
    return expr(" + ".join(["coefficients[0]", *terms]))
