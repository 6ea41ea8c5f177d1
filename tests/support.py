"""Helpers for building small raw tables and comparing DataFrames with expected rows."""

import datetime
import itertools
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chalkline import rules
from chalkline.sources.schemas import RESULT_VALUE_TYPES, SCHEMAS

LOOKUPS = {
    "benchmark_windows": [
        dict(
            window_id=f"W{window_no}",
            window_label=label,
            window_sort=window_no,
            test_date=datetime.date.fromisoformat(date_str),
        )
        for window_no, label, date_str in [
            (1, "Fall", "2024-09-24"),
            (2, "Winter", "2025-01-22"),
            (3, "Spring", "2025-05-13"),
            (4, "Summer", "2025-07-15"),
        ]
    ],
    "subjects": [
        dict(subject_id=subject_id, subject_name=name)
        for subject_id, name in [
            ("RDG", "Reading"),
            ("MTH", "Mathematics"),
            ("WRT", "Writing"),
        ]
    ],
    "column_aliases": [
        *(
            dict(header_key=name.replace("_", ""), column_name=name)
            for name in ("result_id", *RESULT_VALUE_TYPES)
        ),
        dict(header_key="ss", column_name="scaled_score"),
        dict(header_key="pr", column_name="percentile_rank"),
    ],
}

_id_counter = itertools.count(1)


def day(text):
    return datetime.date.fromisoformat(text)


def parse_timestamp(text):
    return datetime.datetime.fromisoformat(text)


def school(school_id="A", **values):
    defaults = dict(
        school_name=f"School {school_id}",
        district_id="D",
        district_name="North",
        school_level="Middle",
    )
    return dict(school_id=school_id) | defaults | values


def student(student_id, **values):
    # All names and birth dates in these tests are synthetic.
    defaults = dict(
        first_name="Avi", last_name="Tolm", grade_level=3, school_id="A", gender="F"
    )
    flags = dict.fromkeys(rules.SUPPORT_FLAGS, False)
    return (
        dict(student_id=student_id, updated_at=parse_timestamp("2024-08-01"))
        | defaults
        | flags
        | values
    )


def result(student_id, window_id, scaled_score=500.0, percentile_rank=50, **values):
    floors = rules.BandCuts().floors()
    category = next(
        (name for name in floors if (percentile_rank or 0) >= floors[name]),
        rules.URGENT_INTERVENTION,
    )
    defaults = dict(
        result_id=f"R{next(_id_counter):06}",
        subject_id="RDG",
        school_year=rules.SCHOOL_YEAR,
        benchmark_category=category,
        test_school_id="A",
        tested_at=parse_timestamp("2025-01-01"),
        loaded_at=parse_timestamp("2025-01-02"),
    )
    fields = dict(
        student_id=student_id,
        window_id=window_id,
        scaled_score=scaled_score,
        percentile_rank=percentile_rank,
    )
    return fields | defaults | values


def enrollment_change(student_id, effective_date, change_type="update", **values):
    defaults = dict(
        change_id=next(_id_counter), received_at=parse_timestamp("2025-01-01")
    ) | dict.fromkeys(rules.SUPPORT_FLAGS)
    state = {} if change_type == "withdraw" else dict(school_id="A", grade_level=3)
    fields = dict(
        student_id=student_id,
        effective_date=day(effective_date),
        change_type=change_type,
    )
    return fields | defaults | state | values


def correction(result_id, issued_at, change_type="upsert", **values):
    defaults = dict(
        correction_id=next(_id_counter),
        issued_at=parse_timestamp(issued_at),
        received_at=parse_timestamp(issued_at),
    )
    return dict(result_id=result_id, change_type=change_type) | defaults | values


def arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def write_tables(data_dir, **tables):
    """Write raw tables as Parquet and return the directory path.

    The lookup tables and one school are provided by default. Other omitted tables are written empty.
    """
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    tables = LOOKUPS | {"schools": [school()]} | tables
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def make_raw_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def frame(spark, rows, schema):
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def query_duckdb(data_dir, statement):
    """Execute a SQL statement in DuckDB against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement)


def _sort_rows(rows):
    def sort_key(value):
        return (
            (1, 0)
            if value is None
            else (0, round(value, 6) if isinstance(value, float) else value)
        )

    return sorted(map(tuple, rows), key=lambda row: tuple(map(sort_key, row)))


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or only the given columns, as sorted tuples with nulls last."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicate counts, within floating-point tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == approx_row, f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, statement):
    expected = query_duckdb(data_dir, statement)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def parametrize_queries(sql_by_query):
    """Parametrize a test over query functions and their reference SQL statements."""
    ids = [query.__name__ for query in sql_by_query]
    return pytest.mark.parametrize(
        ("query", "statement"), sql_by_query.items(), ids=ids
    )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
