"""Explicit schemas for the raw tables. The library never uses schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
MOMENT = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Value columns of a result, excluding its ID and delivery metadata.
RESULT_VALUE_TYPES = {
    "student_id": TEXT,
    "subject_id": TEXT,
    "window_id": TEXT,
    "school_year": TEXT,
    "scaled_score": DOUBLE,
    "percentile_rank": INT,
    "benchmark_category": TEXT,
}

_DELIVERY_SCHEMA = _build_schema(
    result_id=TEXT,
    **RESULT_VALUE_TYPES,
    test_school_id=TEXT,
    tested_at=MOMENT,
    loaded_at=MOMENT,
)

SCHEMAS = {
    "assessment_results": _DELIVERY_SCHEMA,
    "assessment_history": _DELIVERY_SCHEMA,
    "students": _build_schema(
        student_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        grade_level=INT,
        school_id=TEXT,
        gender=TEXT,
        ell_flag=FLAG,
        iep_flag=FLAG,
        frl_flag=FLAG,
        birth_date=DATE,
        state_ref=TEXT,
        updated_at=MOMENT,
    ),
    "schools": _build_schema(
        school_id=TEXT,
        school_name=TEXT,
        district_id=TEXT,
        district_name=TEXT,
        school_level=TEXT,
    ),
    "benchmark_windows": _build_schema(
        window_id=TEXT, window_label=TEXT, window_sort=INT, test_date=DATE
    ),
    "subjects": _build_schema(subject_id=TEXT, subject_name=TEXT),
    "result_corrections": _build_schema(
        correction_id=LONG,
        result_id=TEXT,
        change_type=TEXT,
        **RESULT_VALUE_TYPES,
        note=TEXT,
        issued_at=MOMENT,
        received_at=MOMENT,
    ),
    "enrollment_changes": _build_schema(
        change_id=LONG,
        student_id=TEXT,
        change_type=TEXT,
        effective_date=DATE,
        school_id=TEXT,
        grade_level=INT,
        ell_flag=FLAG,
        iep_flag=FLAG,
        frl_flag=FLAG,
        received_at=MOMENT,
    ),
    "extract_files": _build_schema(
        file_id=LONG,
        file_name=TEXT,
        school_id=TEXT,
        declared_rows=INT,
        received_at=MOMENT,
        body=TEXT,
    ),
    "column_aliases": _build_schema(header_key=TEXT, column_name=TEXT),
    "staff_grants": _build_schema(
        grant_id=LONG,
        staff_id=LONG,
        staff_role=TEXT,
        district_id=TEXT,
        school_id=TEXT,
        grade_level=INT,
        valid_from=DATE,
        valid_to=DATE,
    ),
}

# The five source extracts used to build the warehouse.
EXTRACTS = (
    "students",
    "schools",
    "assessment_results",
    "benchmark_windows",
    "subjects",
)

# Columns that simpler student information systems don't export and the warehouse doesn't require.
OPTIONAL_COLUMNS = (
    "birth_date",
    "state_ref",
    "updated_at",
    "test_school_id",
    "tested_at",
    "loaded_at",
)
