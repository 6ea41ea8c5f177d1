import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from chalkline.llm import queries
from chalkline.llm.mixing import Mixture, mix_sources, build_mixing_plan
from tests.llm.corpus import collect_by_id, documents, stored
from tests.support import get_executed_plan, collect_sorted_rows


def make_sized_documents(spark, rows):
    """Build a documents DataFrame from (source, word count) pairs."""
    return documents(
        spark, ["w " * size for _, size in rows], source=[source for source, _ in rows]
    )


def assert_near_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs = source_rows[0].target / max(source_rows[0].source_size, 1)
        assert all(
            np.floor(epochs) <= row.n_copies <= np.ceil(epochs) <= 3
            for row in source_rows
        )
        sampled_size = sum(row.size * row.n_copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = [("B", 10), ("a", 200), ("b", 500), ("é", 0), (None, 490)]
    plan_df = build_mixing_plan(make_sized_documents(spark, sizes), queries.MIXTURE)
    assert collect_by_id(plan_df, "target", "source") == pytest.approx(
        {"B": 30, "a": 468, "b": 234, "é": 0, None: 468}
    )
    plan_df = build_mixing_plan(
        make_sized_documents(spark, [("a", 10), ("b", 100), ("c", 890)]),
        queries.MIXTURE,
    )
    assert collect_by_id(plan_df, "target", "source") == pytest.approx(
        {"a": 30, "b": 300, "c": 670}
    )


def test_query_meets_targets_without_python_udfs(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    rows = mix_df.collect()
    sizes = {
        row["doc_id"]: len(re.findall(r"[^ \t-\r]+", row["text"]))
        for row in stored(medium_dir, "documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        sum(sizes.values())
    )
    assert_near_targets(rows)
    assert not re.search("Python|Arrow", get_executed_plan(mix_df))


def test_deep_tree_sampling_is_deterministic_and_has_no_size_bias(spark):
    docs_df = make_sized_documents(
        spark,
        [("hot", (1, 5, 40)[n % 3]) for n in range(6000)] + 2000 * [("other", 46)],
    )
    mixture = Mixture({"hot": 0.15, "other": 0.85}, fan_in=8)
    rows = build_mixing_plan(docs_df, mixture).collect()
    assert_near_targets(rows)
    for size in (1, 5, 40):
        assert np.mean(
            [row.n_copies for row in rows if row.size == size]
        ) == pytest.approx(0.3, abs=0.035)
    assert sorted(
        build_mixing_plan(docs_df.repartition(5), mixture).collect()
    ) == sorted(rows)


def test_mix_replicates_rows_as_planned_despite_column_name_collisions(spark):
    texts = ["a b", "a b", None, "", "c d e", "w " * 100_000, "f", "g"]
    ids = [1, 1, 2, 3, None, 5, 6, 7]
    sources = ["x", "x", "x", "x", None, "y", "y", "unlisted"]
    docs_df = documents(spark, texts, doc_id=ids, source=sources)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["size", "unit", "n_copies", "target"], lit("kept"))
    )
    mixture = Mixture({"x": 1, None: 1, "y": 1})
    mixed_df = mix_sources(docs_df, mixture)
    planned_copies = Counter()
    for row in build_mixing_plan(docs_df, mixture).collect():
        planned_copies[row.doc_id] += row.n_copies
    assert (
        planned_copies[1],
        planned_copies[None],
        planned_copies[5],
        planned_copies[7],
    ) == (6, 3, 1, 0)
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies


def test_empty_table_and_null_text(spark):
    assert mix_sources(documents(spark, []), queries.MIXTURE).collect() == []
    assert collect_sorted_rows(
        build_mixing_plan(documents(spark, [None]), queries.MIXTURE)
    ) == [(0, "web", 0, 0, 0.0, 0)]
