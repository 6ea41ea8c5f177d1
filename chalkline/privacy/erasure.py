"""Erase withdrawn students' records from a store of raw tables.

The filtered tables are published atomically, so an interrupted erasure is never partially applied and can be
completed by rerunning it. Superseded versions are deleted only if the current run wrote them. Folders from other
runs are never deleted; they are reported instead, and the erasure stays incomplete until they are removed.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from chalkline.operators.combine import skew_join, union_all
from chalkline.operators.latest import latest
from chalkline.session import new_scratch_path
from chalkline.sources.files import FileSystem
from chalkline.sources.store import Store, Table

PROTECTED_TABLES = (
    "students",
    "enrollment_changes",
    "assessment_results",
    "assessment_history",
    "result_corrections",
)
ERASURE_AUDIT_TABLE = "erasure_account"


class IncompleteErasureError(ValueError):
    def __init__(self, folders: list[str]):
        super().__init__(
            "Erased rows remain from earlier runs. Remove these and run again: "
            + " ".join(folders)
        )
        self.folders = folders


def find_withdrawn_students(changes: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return the IDs of students whose latest enrollment change is a withdrawal effective before ``cutoff``."""
    order_by = ["effective_date", "change_id"]
    latest_changes = latest(
        changes.select("student_id", *order_by, "change_type"), ["student_id"], order_by
    )
    is_withdrawn = (col("change_type") == "withdraw") & (col("effective_date") < cutoff)
    return latest_changes.filter(is_withdrawn).select("student_id")


def _exclude_student_rows(
    df: DataFrame, student_ids: DataFrame, result_ids: DataFrame
) -> DataFrame:
    """Drop the given students' rows. Rows with a null ``student_id``, such as voids, are matched on ``result_id``."""
    with_student_id = skew_join(
        df.filter("student_id IS NOT NULL"), student_ids, ["student_id"], "anti"
    )
    without_student_id = df.filter("student_id IS NULL")
    if "result_id" in df.columns:
        without_student_id = skew_join(
            without_student_id, result_ids, ["result_id"], "anti"
        )
    return with_student_id.union(without_student_id)


def _count_erased_rows(
    table_name: str, before: DataFrame, after: DataFrame
) -> DataFrame:
    counts = union_all(
        df.select("student_id", lit(df is after).alias("is_after"))
        for df in (before, after)
    )
    is_after = col("is_after")
    counts = counts.groupBy("student_id").agg(
        count_if(~is_after).alias("old"), count_if(is_after).alias("new")
    )
    return counts.selectExpr(
        f"'{table_name}' AS table_name",
        "zeroifnull(sum(old)) AS n_before",
        "zeroifnull(sum(old - new)) AS n_erased",
        "zeroifnull(sum(new)) AS n_after",
        "count(if(new = 0, student_id, NULL)) AS n_leavers",
        "count(if(new > 0, student_id, NULL)) AS n_students_after",
    )


def _draft_erasure(
    store: Store, tables: Mapping[str, DataFrame], cutoff: datetime.date
) -> dict[str, Table]:
    spark = store.spark
    scratch_dir = new_scratch_path(store.spark, "erasure")

    def materialize(ids: DataFrame) -> DataFrame:
        ids.write.parquet(path := f"{scratch_dir}/{ids.columns[0]}")
        return spark.read.schema(ids.schema).parquet(path)

    try:
        student_ids = materialize(
            find_withdrawn_students(tables["enrollment_changes"], cutoff)
        )
        results = union_all(df for df in tables.values() if "result_id" in df.columns)
        result_ids = materialize(
            skew_join(results, student_ids, ["student_id"], "semi")
            .select("result_id")
            .distinct()
        )
        return store.draft_all(
            {
                name: _exclude_student_rows(df, student_ids, result_ids)
                for name, df in tables.items()
            }
        )
    finally:
        FileSystem(spark).remove_own(scratch_dir)


def erase_withdrawn_students(store: Store, cutoff: datetime.date) -> DataFrame:
    """Erase withdrawn students from ``PROTECTED_TABLES`` and return the audit table (per-table counts, no IDs).

    Raises ``IncompleteErasureError`` if folders from earlier runs still contain erased rows.
    """

    def get_erasure_state(tables: Mapping[str, Table]) -> list:
        return [cutoff.isoformat(), *(tables[name].slices for name in PROTECTED_TABLES)]

    if store.notes.get("unfinished_erasure") != get_erasure_state(store.tables):
        tables = {name: store.read(name) for name in PROTECTED_TABLES}
        drafts = _draft_erasure(store, tables, cutoff)
        audit = union_all(
            _count_erased_rows(name, tables[name], store.open(drafts[name]))
            for name in PROTECTED_TABLES
        )
        audit = store.draft(ERASURE_AUDIT_TABLE, audit)
        changed = {
            row.table_name: drafts[row.table_name]
            for row in store.open(audit).collect()
            if row.n_erased
        }
        store.publish(
            changed | {ERASURE_AUDIT_TABLE: audit},
            unfinished_erasure=get_erasure_state(store.tables | changed),
        )
    store.discard_own_superseded()
    if stale_folders := [
        folder
        for folder in store.superseded_folders()
        if folder.split("/")[-2] in PROTECTED_TABLES
    ]:
        raise IncompleteErasureError(stale_folders)
    store.publish({}, unfinished_erasure=None)
    return store.read(ERASURE_AUDIT_TABLE)
