"""Copy-on-write upserts for sliced (partitioned) tables that rewrite only the files containing changed rows.

These functions write drafts. The caller publishes them atomically with its progress metadata.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from chalkline.operators.combine import collect_at_most, prefilter_by_keys
from chalkline.operators.latest import latest
from chalkline.operators.repeats import (
    build_duplicate_bitmap,
    split_duplicate_candidates,
)
from chalkline.session import scratch_table
from chalkline.sources.store import Store, Table, relative_file_path

# A table with more slice directories than this is partitioned by the wrong columns.
MAX_SLICES = 100_000
MAX_FILES = 5_000_000


def collect_slice_labels(
    rows: DataFrame, label: Column, limit: int = MAX_SLICES
) -> list[str]:
    """Collect the distinct slice labels of ``rows`` to the driver."""
    return [
        value
        for (value,) in collect_at_most(
            rows.select(label).distinct(), limit, "slices or files"
        )
    ]


def upsert(
    store: Store,
    name: str,
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    label: Column,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> Table:
    """Upsert ``rows`` into a table draft, keeping the greatest stored or incoming row by ``order`` per non-null ``key``.

    Inserted and updated rows are passed through ``enrich`` and appended to their slices. Only existing files that
    contain a superseded row are rewritten. Files are sorted by key, so looking up a few keys skips most of each file.
    Rows with a new, unique key are inserted without comparison. ``rows`` is evaluated several times.
    """
    if name not in store or not store.tables[name].slices:
        unique_rows, duplicate_candidates = split_duplicate_candidates(rows, [key])
        return store.draft_slices(
            name,
            enrich(unique_rows.union(latest(duplicate_candidates, [key], order))),
            label,
        )
    existing = store.read(name).select(
        key, struct(*order).alias("stored"), relative_file_path().alias("file")
    )
    existing = prefilter_by_keys(existing, rows.select(key))
    bitmap = build_duplicate_bitmap(rows.select(key).union(existing.select(key)))
    (unique_rows, duplicate_candidates), (_, existing) = (
        split_duplicate_candidates(df, [key], bitmap) for df in (rows, existing)
    )
    latest_incoming = scratch_table(
        latest(duplicate_candidates, [key], order), "offers"
    )
    matched = existing.join(latest_incoming, key)
    is_newer = struct(*order) > col("stored")
    matched = scratch_table(
        matched.select(key, "file", is_newer.alias("wins")), "contests"
    )
    superseded = matched.filter("wins")
    rows_to_rewrite, unchanged_table = store.split_off(
        name, collect_slice_labels(superseded, col("file"), MAX_FILES)
    )
    upserts = enrich(
        latest_incoming.join(matched.filter("NOT wins"), key, "anti").unionByName(
            unique_rows
        )
    )
    return store.draft_slices(
        name,
        upserts.unionByName(rows_to_rewrite.join(superseded, key, "anti")),
        label,
        base=unchanged_table,
    )
