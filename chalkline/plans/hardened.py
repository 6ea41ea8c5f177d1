"""Build from dirty extracts: quarantine invalid and duplicate rows, validate the rest, then publish."""

from chalkline.plans.build import draft_layers
from chalkline.quality.quarantine import split_results, split_students
from chalkline.quality.suites import evaluate_gate
from chalkline.session import run_in_parallel, scratch_table
from chalkline.sources.store import Store
from chalkline.warehouse.models import LAYERS, Warehouse


def build_hardened(raw: Warehouse, store: Store) -> None:
    """Atomically publish the star schema, the reports, ``rejected_students`` and ``rejected_results``.

    Raises ``ChecksFailedError`` if the cleaned data fails the quality gate. On any failure, the previously
    published tables remain unchanged.
    """
    students, results = run_in_parallel(
        store.spark,
        lambda: split_students(raw["students"], raw["schools"]),
        lambda: split_results(raw, raw.school_year),
    )
    quarantine_drafts, clean_students, clean_results = run_in_parallel(
        store.spark,
        lambda: store.draft_all(
            {
                "rejected_students": students.rejected,
                "rejected_results": results.rejected,
            }
        ),
        lambda: scratch_table(students.accepted, "students", dense=True),
        lambda: scratch_table(results.accepted, "results", dense=True),
    )
    warehouse = raw.with_sources(
        students=clean_students, assessment_results=clean_results
    )
    model_drafts = draft_layers(warehouse, store, LAYERS)
    evaluate_gate(warehouse).require_passed()
    store.publish(model_drafts | quarantine_drafts)
