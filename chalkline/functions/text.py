"""Column expressions for normalizing names and formatting labels."""

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lit, lower, nullif, trim, when

from chalkline.functions.exact import ColumnOrName, as_column


def title_case(name: ColumnOrName) -> Column:
    """Capitalize the first letter of each space-separated word and lowercase the rest."""
    return initcap(lower(name))


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return nullif(lower(trim(name)), lit(""))


def grade_label(grade: ColumnOrName) -> Column:
    """Return ``K`` for kindergarten, otherwise the grade as a string."""
    grade = as_column(grade)
    return when(grade == 0, "K").otherwise(grade.cast("string"))
