"""Test the upload jobs against reference SQL and a line-by-line parser in plain Python."""

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from chalkline.uploads import loading, queries, sql
from chalkline.uploads.parsing import RESULT_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    make_raw_df,
    collect_sorted_rows,
)

ALIASES = {
    "resultid": "result_id",
    "studentid": "student_id",
    "ss": "scaled_score",
    "pr": "percentile_rank",
}


def split_line(line):
    """Split a CSV line into field values, or return None if its quoting is malformed."""
    values, state = [""], "start"
    for char in line:
        if state == "quoted":
            state, values[-1] = (
                ("closed", values[-1]) if char == '"' else (state, values[-1] + char)
            )
        elif char == ",":
            state = "start"
            values.append("")
        elif char == '"' and state != "bare":
            state, values[-1] = "quoted", values[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, values[-1] = "bare", values[-1] + char
    return None if state == "quoted" else values


def parse_valid_row(line, header, target_cols):
    values = split_line(line)
    if (
        target_cols is None
        or values is None
        or len(values) != len(target_cols)
        or line == header
    ):
        return None
    first_values = {name: values[target_cols.index(name)] for name in target_cols}
    row = {
        name: first_values.get(name, "").strip(" ") or None for name in RESULT_COLUMNS
    }
    for name, cast in [
        ("scaled_score", float),
        ("percentile_rank", lambda n: int(n.quantize(1, ROUND_HALF_UP))),
    ]:
        if row[name] is not None:
            if not re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]+)?", row[name]):
                return None
            row[name] = cast(Decimal(row[name]))
    return tuple(row.values()) if row["result_id"] and row["student_id"] else None


def read_uploads(data_dir):
    aliases = dict(query_duckdb(data_dir, "FROM column_aliases").fetchall())
    files = query_duckdb(
        data_dir, "SELECT * EXCLUDE (file_name) FROM extract_files ORDER BY file_id"
    ).fetchall()
    file_id_by_body = {}
    accepted = []
    ledger = []
    drift = defaultdict(set)
    for file_id, school_id, declared_count, received_at, body in files:
        numbered_lines = enumerate(
            (body or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n"),
            start=1,
        )
        lines = [(line_no, line) for line_no, line in numbered_lines if line]
        if not lines:
            ledger.append((file_id, "empty", None, 0, 0, 0, None))
            continue
        (_, header), *lines = lines
        source_cols = split_line(header)
        target_cols = source_cols and [
            aliases.get(re.sub("[^A-Za-z0-9]", "", name).lower())
            for name in source_cols
        ]
        for i, (name, target_col) in enumerate(
            zip(source_cols or [], target_cols or [], strict=True)
        ):
            drift_type = (
                "unknown"
                if not target_col
                else "shadowed" if target_col in target_cols[:i] else "renamed"
            )
            if drift_type != "renamed" or name != target_col:
                drift[drift_type, name, target_col].add(
                    (file_id, school_id, received_at)
                )
        for name in set(aliases.values()) - set(target_cols or aliases.values()):
            drift["missing", name, name].add((file_id, school_id, received_at))
        if file_id_by_body.setdefault(body, file_id) != file_id:
            ledger.append((file_id, "duplicate", file_id_by_body[body], 0, 0, 0, None))
            continue
        rows = [
            (file_id, line_no, *row)
            for line_no, line in lines
            if (row := parse_valid_row(line, header, target_cols))
        ]
        count_matches = None if declared_count is None else declared_count == len(lines)
        ledger.append(
            (
                file_id,
                "loaded",
                None,
                len(lines),
                len(rows),
                len(lines) - len(rows),
                count_matches,
            )
        )
        accepted += rows
    findings = []
    for finding, uploads in drift.items():
        _, school_ids, timestamps = zip(*uploads, strict=True)
        findings.append(
            (
                *finding,
                len(uploads),
                len(set(school_ids)),
                min(timestamps),
                max(timestamps),
            )
        )
    return accepted, ledger, findings


def test_matches_reference_sql_and_python_parser(spark, data_dir):
    accepted, ledger, findings = read_uploads(data_dir)
    for query, statement, expected in [
        (queries.extract_ingest, sql.ACCEPTED_ROWS, accepted),
        (queries.extract_file_audit, sql.UPLOAD_LEDGER, ledger),
        (queries.extract_header_drift, sql.HEADER_DRIFT, findings),
    ]:
        actual_df = query(spark, data_dir)
        assert_same_rows(actual_df.collect(), expected)
        assert_matches_sql(actual_df, data_dir, statement)


def load(spark, store, bodies):
    files_df = make_raw_df(
        spark,
        "extract_files",
        [dict(file_id=file_id, body=body) for file_id, body in bodies.items()],
    )
    loading.load_uploads(store, files_df, ALIASES)


def test_rejected_lines_keep_their_text_and_reason(spark, store):
    # These malformed lines are synthetic test data.
    expected_reasons = {
        'R,"S,1,1': "broken_quoting",
        "R,S,1": "wrong_field_count",
        "Result ID,student_id,SS,PR": "repeated_header",
        " ,S,1,1": "no_result_id",
        'R,"",1,1': "no_student_id",
        'R,S,"344,3",1': "bad_score",
        "R,S,1,>99": "bad_percentile",
    }
    long_value = 'a""' * 50_000
    lines = [
        "Result ID,student_id,SS,PR",
        *expected_reasons,
        f'R,"{long_value}",1.25,46.5',
    ]
    load(spark, store, {1: "\n".join(lines), 2: 'a,"b\nR,S'})
    assert dict(
        collect_sorted_rows(store.read(loading.REJECTED_TABLE), "line", "reason")
    ) == expected_reasons | {"R,S": "broken_header"}
    accepted = collect_sorted_rows(
        store.read(loading.ACCEPTED_TABLE),
        "line_no",
        "student_id",
        "scaled_score",
        "percentile_rank",
    )
    assert accepted == [(9, 'a"' * 50_000, 1.25, 47)]


def test_deduplicates_uploads_by_content_across_runs(spark, store):
    first_body = "result_id,student_id\nR1,S"
    second_body = "result_id,student_id\nR2,S"
    load(spark, store, {5: first_body})
    for _ in range(2):
        load(spark, store, {1: first_body, 5: first_body, 6: second_body})
    assert collect_sorted_rows(
        store.read(loading.ACCEPTED_TABLE), "file_id", "result_id"
    ) == [(5, "R1"), (6, "R2")]
    assert collect_sorted_rows(
        store.read(loading.LEDGER_TABLE), "file_id", "duplicate_of"
    ) == [(1, 5), (5, None), (6, None)]
