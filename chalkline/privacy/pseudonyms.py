"""Student-level research extract with pseudonymized IDs and k-anonymity on the quasi-identifiers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    sha2,
    unhex,
    upper,
    when,
    zeroifnull,
)

from chalkline import rules
from chalkline.functions.scoring import is_true
from chalkline.operators.combine import skew_join
from chalkline.session import checkpoint
from chalkline.sources.store import Store
from chalkline.warehouse.current import get_roster_with_district, get_latest_results

EXTRACT_TABLE = "research_extract"
SUMMARY_TABLE = "research_extract_summary"
QUASI_IDENTIFIERS = ("district_id", "grade_level", "gender", "has_support_need")

MIN_SECRET_BYTES = 16
_SHA256_BLOCK_BYTES = 64


def pseudonymize(spark: SparkSession, id_column: str, secret: bytes) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a string column.

    The key is passed to executors as data rather than as a literal, because query plans end up in logs.
    """
    if len(secret) < MIN_SECRET_BYTES:
        raise ValueError(f"The secret must have at least {MIN_SECRET_BYTES} bytes")
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _SHA256_BLOCK_BYTES else secret
    )

    def build_padded_key(pad: int) -> Column:
        padded = bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_BYTES, b"\0"))
        return spark.createDataFrame(pa.table({f"key_{pad}": [padded]})).scalar()

    inner_hash = unhex(
        sha2(concat(build_padded_key(0x36), col(id_column).cast("binary")), 256)
    )
    return sha2(concat(build_padded_key(0x5C), inner_hash), 256)


def publish_research_extract(
    store: Store,
    results: DataFrame,
    students: DataFrame,
    schools: DataFrame,
    secret: bytes,
    min_size: int = rules.MIN_GROUP_SIZE,
) -> None:
    """Publish the latest results for quasi-identifier groups with at least ``min_size`` tested students.

    A student's token is stable across extracts that use the same secret. ``research_extract_summary`` records
    how many students were included and withheld.
    """
    token = pseudonymize(store.spark, "student_id", secret).alias("student_token")
    latest_results = checkpoint(get_latest_results(results, "scaled_score"))
    roster = get_roster_with_district(
        students, schools, "grade_level", "gender", *rules.SUPPORT_FLAGS, how="left"
    )
    profiles = roster.withColumns(
        {
            "gender": upper("gender"),
            "has_support_need": is_true(greatest(*rules.SUPPORT_FLAGS)),
        }
    )
    tested = checkpoint(
        profiles.join(latest_results, "student_id", "semi").select(
            "student_id", *QUASI_IDENTIFIERS
        )
    )
    group_sizes = tested.groupBy(*QUASI_IDENTIFIERS).agg(count("*").alias("n_alike"))
    meets_min_size = col("n_alike") >= min_size
    included = skew_join(
        tested, group_sizes.filter(meets_min_size), QUASI_IDENTIFIERS, nulls_match=True
    ).select("*", token)
    extract = skew_join(latest_results, included, ["student_id"]).select(
        "student_token", *QUASI_IDENTIFIERS, "subject_id", "window_id", "scaled_score"
    )
    summary = group_sizes.agg(
        zeroifnull(F.sum(when(meets_min_size, col("n_alike")))).alias(
            "n_students_included"
        ),
        zeroifnull(F.sum(when(~meets_min_size, col("n_alike")))).alias(
            "n_students_withheld"
        ),
    )
    # The join output is clustered by student ID. Repartition and sort by token so row order can't leak identities.
    shuffled = extract.repartition("student_token").sortWithinPartitions(
        "student_token"
    )
    store.publish(store.draft_all({EXTRACT_TABLE: shuffled, SUMMARY_TABLE: summary}))
