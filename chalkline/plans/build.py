"""Warehouse build strategies: record failed checks, gate on them, or resume after a crash."""

import threading
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chalkline.dashboard import document
from chalkline.operators.combine import create_literal_df
from chalkline.quality.checks import evaluate_checks
from chalkline.quality.suites import DECLARED_CHECKS
from chalkline.session import run_in_parallel, map_in_parallel
from chalkline.sources.schemas import EXTRACTS
from chalkline.sources.store import Store, Table
from chalkline.sources.tables import publish_view, row_counts
from chalkline.warehouse.models import (
    LAYERS,
    MART_LAYERS,
    MODELS,
    PARTITION_COLUMNS,
    REPORT_LAYERS,
    TABLES,
    VIEWS,
    Warehouse,
)

CHECK_RESULTS = "check_results"


def _draft_model(warehouse: Warehouse, store: Store, name: str) -> Table:
    return store.draft(name, warehouse[name], PARTITION_COLUMNS.get(name, ()))


def draft_layers(
    warehouse: Warehouse, store: Store, layers: Iterable[Sequence[str]]
) -> dict[str, Table]:
    """Write each layer's tables as unpublished drafts. Later layers read the materialized output of earlier ones."""
    drafts = {}
    for layer in layers:
        warehouse.keep_by_student(*layer)
        drafts |= map_in_parallel(
            store.spark, partial(_draft_model, warehouse, store), layer
        )
        for name in layer:
            warehouse[name] = store.open(drafts[name])
    return drafts


def publish_views(
    warehouse: Warehouse, names: Iterable[str] = VIEWS
) -> dict[str, DataFrame]:
    return {name: publish_view(warehouse[name], name) for name in names}


def build_all(warehouse: Warehouse, store: Store) -> DataFrame:
    """Rebuild every table and record the declared checks in ``check_results``. Failed checks are non-blocking.

    Returns one row per model with its materialization, row count, and number of checks run and failed.
    """
    publish_views(warehouse)
    marts = draft_layers(warehouse, store, MART_LAYERS)
    reports, outcome = run_in_parallel(
        store.spark,
        lambda: draft_layers(warehouse, store, REPORT_LAYERS),
        lambda: evaluate_checks(warehouse, DECLARED_CHECKS),
    )
    store.publish(
        marts
        | reports
        | {CHECK_RESULTS: store.draft(CHECK_RESULTS, outcome.to_frame(store.spark))}
    )

    n_rows = outcome.n_rows | dict(
        row_counts({name: store.read(name) for name in reports}).collect()
    )
    checked = [check.table for check in DECLARED_CHECKS]
    failed = [check.table for check in outcome.failed()]
    return create_literal_df(
        store.spark,
        [
            (
                name,
                "view" if name in VIEWS else "table",
                n_rows[name],
                checked.count(name),
                failed.count(name),
            )
            for name in MODELS
        ],
        "model_name string, materialized string, n_rows bigint, n_checks bigint, n_failed_checks bigint",
    )


def build_with_dashboard(warehouse: Warehouse, store: Store) -> str:
    """Rebuild every table, then write the dashboard document to the store root and return its path."""
    store.publish(draft_layers(warehouse, store, LAYERS))
    document.write_dashboard(warehouse, path := f"{store.root}/{document.FILE_NAME}")
    return path


class GatedBuildResult(NamedTuple):
    """The failed sources and models, the skipped downstream models, and row counts for those not skipped."""

    failed: set[str]
    skipped: set[str]
    n_rows: dict[str, int]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        status = dict.fromkeys(self.failed, "failed") | dict.fromkeys(
            self.skipped, "skipped"
        )
        rows = [
            (name, status.get(name, "built"), self.n_rows.get(name)) for name in MODELS
        ]
        return create_literal_df(
            spark, rows, "model_name string, status string, n_rows bigint"
        )


def build_gated(
    warehouse: Warehouse, store: Store, allowed_pct: float = 0
) -> GatedBuildResult:
    """Validate each source and model before building its dependents, and publish only the models that pass.

    A table fails if a check finds violations in more than ``allowed_pct`` percent of its rows. Its downstream
    models are then skipped, independent branches continue, and unpublished models keep their previous versions.
    """
    result = GatedBuildResult(set(), set(), {})
    for layer in (EXTRACTS, VIEWS, *LAYERS):
        unavailable = result.failed | result.skipped
        result.skipped.update(
            name
            for name in layer
            if name in MODELS and unavailable & set(MODELS[name].parents)
        )
        runnable = [name for name in layer if name not in result.skipped]
        if not runnable:
            continue
        drafts = draft_layers(warehouse, store, [runnable]) if layer in LAYERS else {}
        checks = [
            c
            for c in DECLARED_CHECKS
            if c.table in runnable and c.parent not in result.skipped
        ]
        outcome = evaluate_checks(warehouse, checks, also_count=runnable)
        result.n_rows.update(outcome.n_rows)
        result.failed.update(check.table for check in outcome.failed(allowed_pct))
        passed = [name for name in runnable if name not in result.failed]
        if layer is VIEWS:
            publish_views(warehouse, passed)
        elif drafts:
            store.publish({name: drafts[name] for name in passed})
    return result


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``paths``, without opening them."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return f"{n_files}:{digest}"


def build_resumable(
    warehouse: Warehouse, store: Store, source_fingerprint: str
) -> None:
    """Build the tables, skipping any that an earlier run completed with the same sources and settings.

    Each table is published as soon as it is written, together with metadata identifying its inputs.
    """
    run_no = store.notes.get("n_runs", 0) + 1
    store.publish({}, n_runs=run_no, finished=store.notes.get("finished", {}))
    input_signature = repr((source_fingerprint, *warehouse.settings))
    publish_lock = threading.Lock()

    def is_up_to_date(name: str) -> bool:
        metadata = store.notes["finished"].get(name)
        return metadata is not None and (metadata["inputs"], metadata["slices"]) == (
            input_signature,
            store.tables[name].slices,
        )

    def build_and_publish(name: str) -> None:
        draft = _draft_model(warehouse, store, name)
        metadata = {"run_no": run_no, "inputs": input_signature, "slices": draft.slices}
        with publish_lock:
            store.publish(
                {name: draft}, finished=store.notes["finished"] | {name: metadata}
            )

    for layer in LAYERS:
        map_in_parallel(
            store.spark,
            build_and_publish,
            [name for name in layer if not is_up_to_date(name)],
        )
        for name in layer:
            warehouse[name] = store.read(name)


def summarize_completed_tables(store: Store) -> DataFrame:
    """List each table of a completed resumable build with the run that wrote it and its row count."""
    runs = [(name, store.notes["finished"][name]["run_no"]) for name in TABLES]
    counts = row_counts({name: store.read(name) for name in TABLES})
    return create_literal_df(
        store.spark, runs, "table_name string, written_in_run int"
    ).join(counts, "table_name")
