"""Row-level access control for student data, based on staff grants."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    when,
)

from chalkline.operators.combine import skew_join

# Columns that must match between a grant and a student, by role. Unlisted roles have no access to student rows.
ROLE_SCOPES = {
    "district_admin": ("district_id",),
    "principal": ("school_id",),
    "teacher": ("school_id", "grade_level"),
}


def _scope_key(role: str) -> Column:
    """Build a join key from the role and its scope columns. If any is null, the key is null and never matches."""
    key_parts = array(
        lit(role), *(col(name).cast("string") for name in ROLE_SCOPES[role])
    )
    return when(forall(key_parts, isnotnull), key_parts)


def apply_access_grants(
    df: DataFrame, grants: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return each row once per ``staff_id`` with access on ``as_of``, along with the lowest matching ``grant_id``.

    ``df`` must have distinct rows that include the student's district, school and grade. Each row is exploded into
    its three scope keys, which replaces an OR of the role conditions with a single equi-join.
    """
    as_of_col = lit(as_of)
    grant_scope = coalesce(
        *(when(col("staff_role") == role, _scope_key(role)) for role in ROLE_SCOPES)
    )
    active_grants = (
        grants.filter(
            (col("valid_from") <= as_of_col)
            & (isnull("valid_to") | (col("valid_to") > as_of_col))
        )
        .groupBy("staff_id", grant_scope.alias("scope"))
        .agg(F.min("grant_id").alias("grant_id"))
    )
    exploded = df.withColumn(
        "scope", explode(array([_scope_key(role) for role in ROLE_SCOPES]))
    )
    authorized = skew_join(exploded, active_grants, ["scope"])
    return authorized.groupBy("staff_id", *df.columns).agg(
        F.min("grant_id").alias("grant_id")
    )
