import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from chalkline.llm import frames
from chalkline.llm.arrays import HashTable, spans
from tests.support import configured, get_executed_plan, frame, collect_sorted_rows

KEYS = st.integers(0, 2**64 - 1)


@given(st.dictionaries(KEYS, st.integers(1, 255)), st.lists(KEYS))
def test_hash_table_lookups_match_dict(entries, extra_keys):
    table = HashTable(
        np.array(list(entries), np.uint64), np.array(list(entries.values()), np.uint8)
    )
    lookup_keys = [*entries, *extra_keys]
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        entries.get(key, 0) for key in lookup_keys
    ]


def test_spans_respect_size_limit_without_dropping_items():
    assert list(spans(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_narrow_table_is_broadcast_only_within_row_threshold(spark, monkeypatch):
    wide_df = frame(spark, [(1, "a"), (2, "b"), (None, "c")], "id long, text string")
    narrow_df = spark.range(2)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_join = frames.join_narrow_table(wide_df, narrow_df, ["id"])
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
        shuffle_join = frames.join_narrow_table(wide_df, narrow_df, ["id"])
        assert "Broadcast" in get_executed_plan(
            broadcast_join
        ) and "Broadcast" not in get_executed_plan(shuffle_join)
    assert (
        collect_sorted_rows(broadcast_join)
        == collect_sorted_rows(shuffle_join)
        == [(1, "a")]
    )
