"""Load uploads exactly once and record each file's outcome in a ledger table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, nullif, sha2, when

from chalkline.operators.combine import skew_join, union_all
from chalkline.session import checkpoint, map_in_parallel, scratch_table
from chalkline.sources.store import Store
from chalkline.uploads.parsing import has_header, parse_lines

ACCEPTED_TABLE = "uploaded_results"
REJECTED_TABLE = "rejected_lines"
LEDGER_TABLE = "upload_ledger"


def _classify_files(files: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Assign each file a ``status``. Among duplicates, keep the file already loaded, or else the smallest id.

    Files are compared by SHA-256 digest to avoid shuffling their bodies.
    """
    digest = when(has_header(), sha2("body", 256)).alias("digest")
    digests = checkpoint(files.select("file_id", "declared_rows", digest))
    candidates = [
        digests.selectExpr("digest", "file_id AS new_id", "bigint(NULL) AS loaded_id")
    ]
    if ledger is not None:
        candidates.append(
            ledger.filter("status = 'loaded'").selectExpr(
                "digest", "file_id AS loaded_id"
            )
        )
    original_id = coalesce(F.min("loaded_id"), F.min("new_id")).alias("original")
    originals = union_all(candidates).groupBy("digest").agg(original_id)
    duplicate_of = nullif("original", "file_id")
    status = (
        when(isnull("digest"), "empty")
        .when(duplicate_of.isNull(), "loaded")
        .otherwise("duplicate")
    )
    return skew_join(digests, originals, ["digest"], "left").select(
        "file_id",
        status.alias("status"),
        duplicate_of.alias("duplicate_of"),
        "declared_rows",
        "digest",
    )


def _parse_non_duplicate_files(
    files: DataFrame, file_statuses: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    return parse_lines(
        files.join(file_statuses.filter("status = 'duplicate'"), "file_id", "anti"),
        aliases,
    )


def _build_ledger_entries(file_statuses: DataFrame, lines: DataFrame) -> DataFrame:
    line_counts = lines.groupBy("file_id").agg(
        count("*").alias("n_lines"), count("reason").alias("n_rejected")
    )
    files_with_counts = file_statuses.join(line_counts, "file_id", "left").fillna(
        0, ["n_lines", "n_rejected"]
    )
    return files_with_counts.selectExpr(
        "file_id",
        "status",
        "duplicate_of",
        "n_lines",
        "n_lines - n_rejected AS n_accepted",
        "n_rejected",
        "CASE WHEN status = 'loaded' THEN n_lines = declared_rows END AS count_matches",
        "digest",
    )


def audit_uploads(files: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Return the ledger for a dry run of loading these files into an empty store; nothing is published."""
    file_statuses = _classify_files(files)
    return _build_ledger_entries(
        file_statuses, _parse_non_duplicate_files(files, file_statuses, aliases)
    ).drop("digest")


def load_uploads(store: Store, files: DataFrame, aliases: Mapping[str, str]) -> None:
    """Append the accepted rows, rejected lines and ledger entries for files not yet in the ledger.

    The three tables are published atomically, so reruns are idempotent, even after a crash.
    """
    ledger = store.read(LEDGER_TABLE) if LEDGER_TABLE in store else None
    if ledger is not None:
        files = files.join(ledger, "file_id", "anti")
        if files.isEmpty():
            return
    file_statuses = _classify_files(files, ledger)
    lines = scratch_table(
        _parse_non_duplicate_files(files, file_statuses, aliases), "lines"
    )
    new_rows_by_table = {
        ACCEPTED_TABLE: lines.filter("reason IS NULL").drop("line", "reason"),
        REJECTED_TABLE: lines.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "line", "reason"
        ),
        LEDGER_TABLE: _build_ledger_entries(file_statuses, lines),
    }
    store.publish(
        map_in_parallel(
            store.spark,
            lambda name: store.draft_append(name, new_rows_by_table[name]),
            new_rows_by_table,
        )
    )
