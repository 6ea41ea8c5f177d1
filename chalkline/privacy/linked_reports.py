"""Cell suppression across linked district, school, grade and subgroup reports that share totals.

Reports that are safe individually can still disclose a suppressed cell through differencing, or through a remainder
that is 0% or 100% proficient. Each school report is therefore protected on its own first, and the district report
then publishes every cell that causes no such disclosure. The district step only needs the sensitive values that
schools don't already mask for each other, so schools are combined a few at a time in a tree reduction. The result
does not depend on the shape of the tree.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    isnull,
    lit,
    map_from_entries,
    pandas_udf,
    pmod,
    struct,
    when,
    xxhash64,
)

from chalkline import rules
from chalkline.functions.exact import percent
from chalkline.functions.scoring import has_valid_grade, is_proficient, is_true
from chalkline.operators.combine import skew_join, union_all
from chalkline.privacy import release
from chalkline.session import checkpoint

# Pickle the solver module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(release)

GRADE_ROWS = ("all", "K", *map(str, rules.GRADES[1:]), "other")
SUBGROUP_COLUMNS = (
    "all",
    *(label for name in rules.SUBGROUP_FLAGS for label in (name, f"not_{name}")),
)

_DISTRICT_REPORT_KEY = ("district_id", "subject_id")
_CELL_KEY = ("school_id", "grade_no", "subgroup_no")
_FAN_IN = 4


def _count_cells(results: DataFrame) -> DataFrame:
    """Aggregate counts for each non-empty report cell. District-level cells have a null ``school_id``."""
    grade_index = when(has_valid_grade(), col("grade_level") + 1).otherwise(
        len(GRADE_ROWS) - 1
    )
    subgroup_indices = [
        2 * i + 2 - is_true(flag).cast("int")
        for i, flag in enumerate(rules.SUPPORT_FLAGS)
    ]
    return (
        results.groupBy(
            *_DISTRICT_REPORT_KEY,
            "school_id",
            grade_index.alias("grade_no"),
            *rules.SUPPORT_FLAGS,
        )
        .agg(count("*").alias("n"), count_if(is_proficient()).alias("n_proficient"))
        .withColumn("school_id", explode(array("school_id", lit(None))))
        .withColumn("grade_no", explode(array("grade_no", lit(0))))
        .withColumn("subgroup_no", explode(array(lit(0), *subgroup_indices)))
        .groupBy(*_DISTRICT_REPORT_KEY, *_CELL_KEY)
        .agg(F.sum("n").alias("n"), F.sum("n_proficient").alias("n_proficient"))
    )


def _to_report_vectors(
    cells: DataFrame, key: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per report, with each of ``columns`` as a dense array indexed by ``cell_no``."""
    cell_maps = (
        map_from_entries(collect_list(struct("cell_no", name))).alias(name)
        for name in columns
    )
    indices_sql = f"sequence(0, {release.N_CELLS - 1})"
    dense_arrays = {
        name: expr(f"transform({indices_sql}, no -> zeroifnull({name}[no]))")
        for name in columns
    }
    return cells.groupBy(*key).agg(*cell_maps).withColumns(dense_arrays)


def _repartition_reports(df: DataFrame, *key: str) -> DataFrame:
    """Repartition with an explicit count so AQE doesn't coalesce these small but CPU-intensive partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def _suppress_school_cells(cells: DataFrame, min_size: int) -> DataFrame:
    @pandas_udf("array<boolean>")
    def compute_suppression_mask(sizes: pd.Series, inward: pd.Series) -> pd.Series:
        return pd.Series(
            [
                release.suppress_school_report(*report, min_size)
                for report in zip(sizes, inward, strict=True)
            ]
        )

    key = [*_DISTRICT_REPORT_KEY, "school_id"]
    reports = _to_report_vectors(
        _repartition_reports(cells.where("school_id IS NOT NULL"), *key),
        key,
        "sizes",
        "inward",
    )
    return checkpoint(
        reports.withColumn("is_hidden", compute_suppression_mask("sizes", "inward"))
    )


def _suppress_district_cells(
    cells: DataFrame, schools: DataFrame, min_size: int, leaf_size: int
) -> DataFrame:
    is_district = isnull("school_id")
    totals = cells.groupBy(*_DISTRICT_REPORT_KEY, "cell_no").agg(
        *(
            F.max(when(is_district, col(name))).alias(name)
            for name in ("sizes", "inward")
        ),
        F.sum(when(~is_district & (col("sizes") < min_size), col("sizes"))).alias(
            "in_small_cells"
        ),
        count("school_id").alias("n_schools"),
    )
    districts = _to_report_vectors(
        totals, _DISTRICT_REPORT_KEY, *release.District._fields, "n_schools"
    ).select(
        *_DISTRICT_REPORT_KEY,
        struct(*release.District._fields).alias("district"),
        ceil(get("n_schools", 0) / leaf_size).alias("width"),
    )
    districts = checkpoint(districts)
    key = [*_DISTRICT_REPORT_KEY, "node"]
    shape = (release.N_CELLS, release.N_CELLS)
    nodes = skew_join(
        schools, districts, _DISTRICT_REPORT_KEY, nulls_match=True
    ).select(
        *districts.columns,
        pmod(xxhash64("school_id"), "width").alias("node"),
        array(struct(*release.School._fields)).alias("schools"),
        lit(None).cast("array<double>").alias("slack"),
    )

    def merge_children(children: pd.DataFrame) -> tuple:
        reports = [
            release.School(*map(np.array, school.values()))
            for child in children["schools"]
            for school in child
        ]
        slack = sum(
            (np.reshape(child, shape) for child in children["slack"].dropna()),
            np.zeros(shape),
        )
        return (
            reports,
            slack,
            release.District(*map(np.array, children["district"].iloc[0].values())),
            min_size,
        )

    def reduce_node(children: pd.DataFrame) -> pd.DataFrame:
        retained, slack = release.reduce_schools(*merge_children(children))
        return children[:1].assign(
            schools=[[school._asdict() for school in retained]], slack=[slack.ravel()]
        )

    def solve_root(children: pd.DataFrame) -> pd.DataFrame:
        return children[key[:-1]][:1].assign(
            is_hidden=[release.suppress_district_report(*merge_children(children))]
        )

    roots = []
    max_width = districts.agg(F.max("width")).first()[0] or 1
    while max_width > 1:
        roots.append(nodes.where("width = 1"))
        reduced = (
            _repartition_reports(nodes.where("width > 1"), *key)
            .groupBy(key)
            .applyInPandas(reduce_node, nodes.schema)
        )
        parent_columns = {
            "node": floor(col("node") / _FAN_IN),
            "width": ceil(col("width") / _FAN_IN),
        }
        nodes = checkpoint(reduced.withColumns(parent_columns))
        max_width = -(-max_width // _FAN_IN)
    output_schema = schools.select(*_DISTRICT_REPORT_KEY, "is_hidden").schema
    return (
        _repartition_reports(union_all([*roots, nodes]), *_DISTRICT_REPORT_KEY)
        .groupBy(*_DISTRICT_REPORT_KEY)
        .applyInPandas(solve_root, output_schema)
    )


def _label_at(labels: tuple[str, ...], index_column: str) -> Column:
    return get(lit(list(labels)), index_column)


def build_linked_reports(
    results: DataFrame, min_size: int = rules.MIN_GROUP_SIZE, leaf_size: int = 16
) -> DataFrame:
    """Compute counts and percent proficient for each district and school, by grade and subgroup, with totals.

    ``results`` has one row per student and subject, with the student's district, school, grade and flags.
    ``suppression`` gives the reason a cell's values are null: ``small`` (below ``min_size``), ``unanimous`` (0% or
    100% proficient, which would disclose every student's result) or ``complement`` (protects one of those cells).

    The count of a small or unanimous cell cannot be derived from the published counts, even by an attacker who knows
    which cells are empty. Its percentage cannot be derived from the published percentages and the 0-100 bounds, even
    by an attacker who knows every count. The same applies to sums of small cells across grades or schools when the
    sum is also small. Every complementary suppression is required for these guarantees, regardless of district size.
    ``leaf_size``, the number of schools per leaf of the reduction tree, affects only performance.
    """
    is_small = col("n") < min_size
    is_unanimous = col("inward") != 0
    solver_columns = {
        "cell_no": col("grade_no") * len(SUBGROUP_COLUMNS) + col("subgroup_no"),
        "sizes": col("n"),
        "inward": expr("CASE n_proficient WHEN 0 THEN 1 WHEN n THEN -1 ELSE 0 END"),
    }
    cells = checkpoint(_count_cells(results).withColumns(solver_columns))
    schools = _suppress_school_cells(cells, min_size)
    masks = union_all(
        [
            schools.drop("sizes", "inward"),
            _suppress_district_cells(cells, schools, min_size, leaf_size),
        ]
    )
    suppression = (
        when(is_small, "small")
        .when(is_unanimous, "unanimous")
        .when(get("is_hidden", "cell_no"), "complement")
        .otherwise("none")
    )
    is_publishable = suppression == "none"
    return skew_join(
        cells, masks, [*_DISTRICT_REPORT_KEY, "school_id"], nulls_match=True
    ).select(
        when(isnull("school_id"), "district").otherwise("school").alias("report_level"),
        "district_id",
        "school_id",
        "subject_id",
        _label_at(GRADE_ROWS, "grade_no").alias("grade"),
        _label_at(SUBGROUP_COLUMNS, "subgroup_no").alias("subgroup"),
        suppression.alias("suppression"),
        when(is_publishable, col("n")).alias("n"),
        when(is_publishable, percent("n_proficient", "n")).alias("pct_proficient"),
    )


def filter_publishable_cells(reports: DataFrame) -> DataFrame:
    """Return only unsuppressed cells. Revealing which others are small, or even non-empty, would bound their values."""
    return reports.where("suppression = 'none'").drop("suppression")
