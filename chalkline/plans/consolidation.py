"""Merge the vendor feed, school uploads and corrections into one official result per student, subject and window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from chalkline.operators.combine import union_all
from chalkline.operators.repeats import split_duplicate_candidates
from chalkline.plans.build import draft_layers
from chalkline.session import scratch_table
from chalkline.sources.schemas import RESULT_VALUE_TYPES
from chalkline.sources.store import Store
from chalkline.warehouse.current import filter_valid_results
from chalkline.warehouse.models import LAYERS, Warehouse
from chalkline.warehouse.staging import filter_school_year

OFFICIAL_TABLE = "official_results"

_SITTING_KEY = ("student_id", "subject_id", "window_id")
_FACT_COLUMNS = (
    "result_id",
    "school_year",
    "scaled_score",
    "percentile_rank",
    "benchmark_category",
    "source",
)


def _resolve_current_versions(
    feed: DataFrame, uploads: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Return the current version of each result id across all sources, aggregating only duplicate candidates."""
    versions = union_all(
        [
            feed.withColumns({"arrived_at": col("loaded_at"), "source": lit("feed")}),
            uploads.withColumns(
                {"arrived_at": col("received_at"), "source": lit("upload")}
            ),
            corrections.withColumns(
                {"arrived_at": col("received_at"), "source": lit("correction")}
            ),
        ]
    )
    source = col("source")
    values = struct(*RESULT_VALUE_TYPES, "source").alias("values")
    delivery = struct(
        "arrived_at", (source == "feed").alias("is_feed"), "file_id", "line_no", values
    )
    correction = struct(
        "issued_at", "correction_id", "change_type", "arrived_at", values
    )
    versions = versions.select(
        "result_id",
        when(source != "correction", delivery).alias("delivery"),
        when(source == "correction", correction).alias("correction"),
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        versions, ["result_id"]
    )
    return (
        duplicate_candidates.groupBy("result_id")
        .agg(
            F.max("delivery").alias("delivery"), F.max("correction").alias("correction")
        )
        .union(unique_rows)
        .filter("correction.change_type IS DISTINCT FROM 'void'")
        .select(
            "result_id",
            coalesce("delivery.arrived_at", "correction.arrived_at").alias(
                "arrived_at"
            ),
            inline(array(coalesce("correction.values", "delivery.values"))),
        )
    )


def official_results(
    feed: DataFrame, uploads: DataFrame, corrections: DataFrame, school_year: str
) -> DataFrame:
    """Return the year's last scored result to arrive per student, subject and window, with ``source`` and ``n_results``.

    ``uploads`` holds the accepted rows with their file's ``received_at``. For each result id the latest delivery is
    kept, with ties resolved in favor of the feed. The most recently issued correction overrides all deliveries but
    preserves the delivery's arrival time; a void removes the result.
    """
    valid_results = filter_valid_results(
        filter_school_year(
            _resolve_current_versions(feed, uploads, corrections), school_year
        )
    )
    valid_results = valid_results.select(
        *_SITTING_KEY, struct("arrived_at", *_FACT_COLUMNS).alias("last")
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        scratch_table(valid_results, "standing", dense=True), _SITTING_KEY
    )
    deduplicated = duplicate_candidates.groupBy(*_SITTING_KEY).agg(
        F.max("last").alias("last"), count("*").alias("n_results")
    )
    deduplicated = deduplicated.union(unique_rows.withColumn("n_results", lit(1)))
    return deduplicated.select(
        *_SITTING_KEY,
        *(f"last.{name}" for name in (*_FACT_COLUMNS, "arrived_at")),
        "n_results",
    )


def build_from_official(
    raw: Warehouse, uploads: DataFrame, corrections: DataFrame, store: Store
) -> None:
    """Publish ``official_results`` together with the star schema and the reports, built from it instead of the feed."""
    draft = store.draft(
        OFFICIAL_TABLE,
        official_results(
            raw["assessment_results"], uploads, corrections, raw.school_year
        ),
    )
    warehouse = raw.with_sources(assessment_results=store.open(draft))
    store.publish(draft_layers(warehouse, store, LAYERS) | {OFFICIAL_TABLE: draft})
