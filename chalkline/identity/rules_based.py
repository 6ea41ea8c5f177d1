"""Rule-based duplicate detection using fuzzy name matching and transitive links between shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    nullif,
)

from chalkline.functions.text import normalize_name
from chalkline.operators.combine import skew_join
from chalkline.operators.components import connected_components
from chalkline.operators.edit_join import similar_rows
from chalkline.operators.repeats import split_duplicate_candidates
from chalkline.warehouse.current import current_roster


def near_duplicates(students: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find student pairs whose latest records have the same birth date and full names within ``max_edits`` edits."""
    full_name = concat(
        normalize_name("first_name"), lit(" "), normalize_name("last_name")
    )
    columns = ("first_name", "last_name", "birth_date", "school_id")
    unique_records, duplicate_candidates = split_duplicate_candidates(
        students, ["student_id"]
    )
    roster = unique_records.select("student_id", *columns).unionByName(
        current_roster(duplicate_candidates, *columns)
    )
    normalized = roster.select(
        "student_id", "birth_date", "school_id", full_name.alias("name")
    )
    return similar_rows(
        normalized, "student_id", ["birth_date"], "name", max_edits
    ).selectExpr(
        "a.student_id AS student_id_a",
        "b.student_id AS student_id_b",
        "a.birth_date",
        "edits AS edit_distance",
        "a.school_id = b.school_id AS same_school",
    )


def build_identifier_links(students: DataFrame) -> DataFrame:
    """Build edges from ``student_id`` to ``linked_id`` that connect all ids that have ever shared an identifier.

    An identifier is a state id, or a birth date plus first and last name. Each id is linked to the smallest id with
    that identifier rather than pairwise, so the edge count stays linear even when many records share an identifier.
    """
    first = normalize_name("first_name")
    last = normalize_name("last_name")
    identifiers = array(
        concat(lit("#"), nullif("state_ref", lit(""))),
        concat(
            col("birth_date").cast("string"),
            lit(":"),
            length(first),
            lit(":"),
            first,
            last,
        ),
    )
    student_identifiers = (
        students.select("student_id", explode(identifiers).alias("identifier"))
        .dropna()
        .distinct()
    )
    shared_identifiers = (
        student_identifiers.groupBy("identifier")
        .agg(F.min("student_id").alias("linked_id"), count("*").alias("n_holders"))
        .filter("n_holders > 1")
    )
    return skew_join(student_identifiers, shared_identifiers, ["identifier"]).select(
        "student_id", "linked_id"
    )


def children(students: DataFrame, links: DataFrame) -> DataFrame:
    """Label each student id with its connected component's smallest id (``child_id``) and size (``n_ids``)."""
    components = connected_components(links, *links.columns)
    component_sizes = components.groupBy(col("root").alias("child_id")).agg(
        count("*").alias("n_other_ids")
    )
    labelled = (
        students.select("student_id")
        .distinct()
        .join(components.withColumnRenamed("node", "student_id"), "student_id", "left")
        .selectExpr("student_id", "coalesce(root, student_id) AS child_id")
    )
    with_sizes = skew_join(labelled, component_sizes, ["child_id"], "left")
    return with_sizes.selectExpr(
        "student_id", "child_id", "1 + zeroifnull(n_other_ids) AS n_ids"
    )
