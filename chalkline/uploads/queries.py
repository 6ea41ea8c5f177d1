"""Entry points for the upload jobs, which read from a folder of raw Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.session import new_scratch_path
from chalkline.sources.store import Store
from chalkline.sources.tables import read_tables
from chalkline.uploads.loading import ACCEPTED_TABLE, audit_uploads, load_uploads
from chalkline.uploads.parsing import build_alias_map, detect_header_drift


def _read_files_and_aliases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    files, aliases = read_tables(spark, data_dir, "extract_files", "column_aliases")
    return files, build_alias_map(aliases)


def extract_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Incrementally load new uploads into ``target`` and return all accepted rows with file id and line number."""
    store = Store(spark, target or new_scratch_path(spark, "uploads"))
    load_uploads(store, *_read_files_and_aliases(spark, data_dir))
    return store.read(ACCEPTED_TABLE)


def extract_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's status, accepted and rejected line counts, and whether its declared row count matches."""
    return audit_uploads(*_read_files_and_aliases(spark, data_dir))


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how upload headers differ from the expected result columns."""
    return detect_header_drift(*_read_files_and_aliases(spark, data_dir))
