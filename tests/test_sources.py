import csv
import io
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from chalkline.session import get_shared_dir
from chalkline.sources.csv_files import export_tables, read_csv, write_csv
from chalkline.sources.files import FileSystem
from chalkline.sources.json_document import read_document, write_document
from chalkline.sources.store import TOMBSTONE_COLUMN, Store, slice_label
from tests.support import configured, day, frame, parse_timestamp, collect_sorted_rows

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def read_text_as_csv(spark, tmp_path, text, schema, **options):
    path = tmp_path / "extract.csv"
    path.write_bytes(text.encode())
    return read_csv(spark, str(path), StructType.fromDDL(schema), **options)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"\n"b',
        "a\\",
        "\\N",
        "NULL",
        "#a",
    ]
    texts += ["a\r\nb", "\r", "\x00", "e\u0301"]
    values = (
        0.1 + 0.2,
        -7,
        True,
        day("2016-02-29"),
        parse_timestamp("2025-03-30 02:30:00.000001"),
    )
    schema = "text string, score double, rank int, flag boolean, born date, seen timestamp_ntz, last string"
    df = frame(spark, [(text, *values, text) for text in texts] + [(None,) * 7], schema)
    write_csv(df.repartition(3), str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "table"), df.schema)
    ) == collect_sorted_rows(df)


def test_csv_overwrite_is_atomic(spark, tmp_path):
    output_dir = str(tmp_path / "table")
    numbers_df = spark.range(2)
    write_csv(spark.range(5), output_dir)
    write_csv(numbers_df, output_dir)
    with pytest.raises(SPARK_ERRORS, match="disk full"):
        write_csv(
            spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL"),
            output_dir,
        )
    assert collect_sorted_rows(
        read_csv(spark, output_dir, numbers_df.schema)
    ) == collect_sorted_rows(numbers_df)


def test_export_removes_data_from_previous_and_failed_writes(spark, tmp_path):
    export_dir = tmp_path / "export"
    names_df = frame(spark, [("Leaver",), ("Stayer",)], "name string")
    export_tables({"students": names_df}, str(export_dir))
    with pytest.raises(SPARK_ERRORS, match="disk full"):
        failing_df = spark.range(1).selectExpr("string(raise_error('disk full'))")
        export_tables({"students": names_df.union(failing_df)}, str(export_dir))
    export_tables({"students": names_df.filter("name = 'Stayer'")}, f"{export_dir}/")
    content = b"".join(
        path.read_bytes() for path in export_dir.rglob("*") if path.is_file()
    )
    assert b"Stayer" in content and b"Leaver" not in content


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, record_end):
    rng, buffer = random.Random(0), io.StringIO()
    tokens = ["a", ",", '"', "\n", "\r\n", "\n\n", "\nid,note\n", "é"]
    rows = [
        (str(i), "".join(rng.choices(tokens, k=3000 if i == 7 else 1 + i % 6)))
        for i in range(1000)
    ]
    csv.writer(buffer, lineterminator=record_end).writerows(
        [("id", "note"), *rows, ("id", "note")]
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        multiline_df = read_text_as_csv(
            spark, tmp_path, buffer.getvalue(), "id string, note string"
        )
        assert collect_sorted_rows(multiline_df) == sorted([*rows, ("id", "note")])
        plain_df = read_text_as_csv(
            spark, tmp_path, f"id{record_end}" + 5000 * f"1{record_end}", "id int"
        )
        assert plain_df.rdd.getNumPartitions() > 5 and plain_df.count() == 5000


def test_csv_rejects_unescaped_quotes_and_mismatched_headers(spark, tmp_path):
    text = 'id,note\n1,5" tall\n2,6" tall\n'
    schema = "id int, note string"
    with pytest.raises(SPARK_ERRORS, match="quote is out of place"):
        read_text_as_csv(spark, tmp_path, text, schema).collect()
    assert (
        read_text_as_csv(spark, tmp_path, text, schema, line_breaks_in_values=False)
        .first()
        .note
        == '5" tall'
    )
    (tmp_path / "other.csv").write_text("note,id\nx,3\n")
    with pytest.raises(ValueError, match="don't start with the header"):
        read_csv(spark, str(tmp_path), StructType.fromDDL(schema))


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, line_breaks):
    text = "\ufeffflag,extra,rank,score,id\r\nTrue,x,3.0,NaN,007\r\nFalse,y,,1.5,\r\n"
    schema = "id string, rank int, score double, flag boolean, born date"
    df = read_text_as_csv(
        spark,
        tmp_path,
        text,
        schema,
        optional=["born"],
        line_breaks_in_values=line_breaks,
    )
    assert collect_sorted_rows(df) == [
        ("007", 3, None, True, None),
        (None, None, 1.5, False, None),
    ]


def test_csv_rejects_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lacks the columns \['rank'\]"):
        read_text_as_csv(spark, tmp_path, "id\n1\n", "id string, rank int")


@pytest.mark.parametrize("value", ["N/A", "2.7"])
def test_csv_type_mismatch_reports_column_and_value(spark, tmp_path, value):
    with pytest.raises(
        SPARK_ERRORS, match=f"column rank must be of type int but holds {value}"
    ):
        read_text_as_csv(
            spark, tmp_path, f"id,rank\n1,{value}\n", "id string, rank int"
        ).collect()


def test_json_round_trip_preserves_order_across_partitions(spark, tmp_path):
    path = tmp_path / "document.json"
    special_chars = '},{"]}'
    df = (
        spark.range(500)
        .select("id", lit(special_chars).alias("text"))
        .orderBy(desc("id"))
    )
    arrays = {"none": df.limit(0), "all": df, "one": df.limit(1), "two": df.limit(2)}
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "999",
    }
    with configured(spark, spark_conf):
        write_document(str(path), {"head": frame(spark, [(None,)], "id int")}, arrays)
        records_df = read_document(spark, str(path), ["head"], list(arrays))

    all_items = [{"id": i, "text": special_chars} for i in reversed(range(500))]
    expected = {
        "none": [],
        "all": all_items,
        "one": all_items[:1],
        "two": all_items[:2],
    }
    assert json.loads(path.read_text()) == {"head": {"id": None}} | expected
    expected_rows = [
        (name, i, *item.values())
        for name in arrays
        for i, item in enumerate(expected[name], start=1)
    ]
    actual_df = records_df.selectExpr(
        "section", "item_no", "int(fields.id)", "string(fields.text)"
    )
    assert collect_sorted_rows(actual_df) == sorted(
        [("head", 1, None, None), *expected_rows]
    )


def test_json_document_is_written_on_executor_and_replaced_atomically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        FileSystem,
        "create",
        lambda *_, **__: pytest.fail("The bytes were streamed outside a task"),
    )
    path = tmp_path / "document.json"
    head = {"head": spark.range(1)}
    for n_records in (3, 2):
        write_document(
            str(path), head, {"all": spark.range(n_records), "none": spark.range(0)}
        )
    with pytest.raises(SPARK_ERRORS):
        write_document(
            str(path),
            head,
            {"all": spark.range(2).selectExpr("string(raise_error('broken')) AS id")},
        )
    assert path.read_text() == '{"head":{"id":0},"all":[{"id":0},{"id":1}],"none":[]}'
    assert [entry for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [path]


def test_staged_tables_become_visible_atomically_on_publish(spark, store):
    store.replace("a", spark.range(1))
    old_snapshot_df = store.read("a")
    staged_tables = store.draft_all({"a": spark.range(2), "b": spark.range(3)})
    assert {
        name: Store(spark, store.root).read(name).count()
        for name in Store(spark, store.root).tables
    } == {"a": 1}

    store.publish(staged_tables, progress=7)
    reopened = Store(spark, store.root)
    assert (reopened.read("a").count(), reopened.read("b").count(), reopened.notes) == (
        2,
        3,
        {"progress": 7},
    )
    assert old_snapshot_df.count() == 1
    (superseded_dir,) = reopened.superseded_folders()
    assert (
        Path(old_snapshot_df.inputFiles()[0]).parent.name == Path(superseded_dir).name
    )


def test_store_loads_latest_manifest(spark, store):
    for i in range(30):
        store.publish({}, progress=i)
    assert Store(spark, store.root).notes == {"progress": 29}


def test_writer_with_stale_snapshot_cannot_publish(spark, store):
    stale_store = Store(spark, store.root)
    store.publish({}, winner="first")
    with pytest.raises(Py4JJavaError, match="already exists"):
        stale_store.publish({}, winner="second")
    assert Store(spark, store.root).notes == {"winner": "first"}


def test_partition_labels_are_unique_for_edge_case_values(spark, store):
    values = [None, "", " ", "W3", "w3", "../*", "é" * 300]
    df = frame(
        spark, [(a, b) for a in values for b in values[:2]], "a string, b string"
    )
    store.publish({"sliced": store.draft_slices("sliced", df, slice_label("a", "b"))})
    assert len({label.lower() for label in store.tables["sliced"].slices}) == 14
    assert collect_sorted_rows(store.read("sliced")) == collect_sorted_rows(df)


def test_compaction_merges_only_partitions_over_folder_limit(spark, store):
    for values in ("ab", "b", "b"):
        df = frame(spark, [(value,) for value in values], "value string")
        store.publish({"sliced": store.draft_slices("sliced", df, col("value"))})
    original_dirs = store.tables["sliced"].slices["a"]
    store.compact("sliced", max_folders=2)
    assert (
        store.tables["sliced"].slices["a"],
        len(store.tables["sliced"].slices["b"]),
    ) == (original_dirs, 1)
    assert collect_sorted_rows(store.read("sliced")) == [("a",), ("b",), ("b",), ("b",)]


def test_change_log_keeps_latest_per_key_and_compacts_incrementally(spark, store):
    def apply_changes(*changes):
        changes_df = frame(spark, changes, f"id int, n int, {TOMBSTONE_COLUMN} boolean")
        store.publish({"log": store.draft_changes("log", changes_df, ["id"])})
        store.compact("log", max_folders=2)

    for n in range(3):
        apply_changes((1, n, False), (2, n, False), (None, n, False))
    (compacted_dir,) = store.tables["log"].slices[""]
    for n in range(3):
        apply_changes((2, n, True), (3, n, n < 2))
    assert (
        store.tables["log"].slices[""][0] == compacted_dir
        and len(store.tables["log"].slices[""]) == 2
    )
    assert collect_sorted_rows(store.read("log")) == [(1, 2), (3, 2), (None, 2)]
    assert collect_sorted_rows(
        store.read("log", keys=frame(spark, [(2,), (3,), (None,)], "id int"))
    ) == [(3, 2), (None, 2)]


def test_existing_store_rejects_changed_settings(store):
    store.require_settings(buckets=8)
    store.require_settings(buckets=8)
    with pytest.raises(ValueError, match="was started with"):
        store.require_settings(buckets=16)


def make_stub_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_must_be_configured_on_cluster():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn", {}))
