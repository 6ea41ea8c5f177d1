"""Type 2 slowly changing student dimension for sources that provide roster snapshots but no change log."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from chalkline.enrollment.timeline import STATE_COLUMNS
from chalkline.operators.combine import union_all
from chalkline.sources.store import Store

DIMENSION_TABLE = "student_snapshots"
_OPEN = "open"


def merge_snapshot(
    store: Store, snapshot: DataFrame, snapshot_date: datetime.date
) -> None:
    """Merge a snapshot (one row per student) into the dimension, closing unmatched versions and opening new ones.

    Snapshots must arrive in date order; one that is no newer than the last is ignored. Only open versions are
    read and rewritten. Closed versions are written to an immutable slice for their closing date.
    """
    if snapshot_date.isoformat() <= store.notes.get("last_snapshot", ""):
        return
    as_of = lit(snapshot_date)
    versions = snapshot.select("student_id", *STATE_COLUMNS, as_of.alias("valid_from"))
    if DIMENSION_TABLE in store:
        versions = union_all([versions, store.read(DIMENSION_TABLE, [_OPEN])])
    merged = versions.groupBy("student_id", *STATE_COLUMNS).agg(
        F.min("valid_from").alias("valid_from"),
        when(F.max("valid_from") < as_of, as_of).alias("valid_to"),
    )
    slice_label = coalesce(col("valid_to").cast("string"), lit(_OPEN))
    draft = store.draft_slices(DIMENSION_TABLE, merged, slice_label, replacing=[_OPEN])
    store.publish({DIMENSION_TABLE: draft}, last_snapshot=snapshot_date.isoformat())
