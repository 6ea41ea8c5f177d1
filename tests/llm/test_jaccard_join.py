import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from chalkline.llm import frames, jaccard_join, queries, shingles
from chalkline.llm.divide_skip import InvertedIndex
from chalkline.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored
from tests.support import assert_same_rows, collect_sorted_rows


def get_shingles(text, width=5):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(texts_by_id, config=SimilarityConfig()):
    """Compare all pairs of texts and return the similarity edges and expected ``find_jaccard_components`` rows."""
    shingle_sets = {
        doc_id: get_shingles(text, config.width)
        for doc_id, text in sorted(texts_by_id.items())
    }
    edges, components = [], {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in itertools.combinations(
        shingle_sets.items(), 2
    ):
        if 100 * min(len(left_set), len(right_set)) >= config.percent * max(
            len(left_set), len(right_set), 1
        ):
            intersection_size = len(left_set & right_set)
            if 100 * intersection_size >= config.percent * (
                union_size := len(left_set) + len(right_set) - intersection_size
            ):
                edges.append((left_id, right_id, intersection_size / union_size))
                min_root, max_root = sorted([components[left_id], components[right_id]])
                if min_root != max_root:
                    components = {
                        doc_id: min_root if root == max_root else root
                        for doc_id, root in components.items()
                    }
    component_sizes = Counter(components.values())
    return edges, [
        (doc_id, len(shingle_sets[doc_id]), root, component_sizes[root])
        for doc_id, root in components.items()
    ]


def make_near_duplicate_corpus():
    """Build a corpus with a large near-duplicate cluster, a chain of incremental edits, and boilerplate-heavy texts."""
    rng, base_words, chain_words, boilerplate = (
        random.Random(0),
        generate_text(90, 1).split(),
        generate_text(70, 2).split(),
        generate_text(60, 3),
    )

    def mutate(words):
        return [
            *words[: (pos := rng.randrange(len(words)))],
            f"w{rng.randrange(9)}",
            *words[pos + rng.randrange(2) :],
        ]

    cluster = [
        " ".join(mutate(mutate(base_words) if n % 2 else base_words))
        for n in range(150)
    ]
    chain = [" ".join(chain_words := mutate(chain_words)) for _ in range(40)]
    texts = [
        *cluster,
        *chain,
        *(f"{boilerplate} {generate_text(n % 25, n)}" for n in range(80)),
        *(generate_text(30, n) for n in range(30)),
    ]
    rng.shuffle(texts)
    return texts


TOKEN_SETS = st.sets(st.integers(0, 11), min_size=1)


@given(
    st.lists(TOKEN_SETS, min_size=1, max_size=40),
    TOKEN_SETS,
    st.integers(1, 9),
    st.integers(0, 40),
)
def test_divide_skip_finds_all_documents_meeting_overlap_threshold(
    token_sets, query, threshold, limit
):
    index = InvertedIndex(
        [np.array(sorted(tokens), np.uint64) for tokens in token_sets]
    )
    matches = index.search(np.array(sorted(query), np.uint64), threshold, limit)
    overlaps = [(n, len(tokens & query)) for n, tokens in enumerate(token_sets[:limit])]
    assert list(zip(*matches, strict=True)) == [
        (n, overlap) for n, overlap in overlaps if overlap >= threshold
    ]


def test_divide_skip_with_high_threshold_on_short_posting_lists():
    rng = np.random.default_rng(0)
    token_sets = [
        np.flatnonzero(rng.random(2000) < density).astype(np.uint64)
        for density in rng.uniform(0.7, 1, 200)
    ]
    matched_ids, _ = InvertedIndex(token_sets).search(
        np.arange(2000, dtype=np.uint64), 1900, 200
    )
    assert matched_ids.tolist() == [
        n for n, tokens in enumerate(token_sets) if len(tokens) >= 1900
    ]


def test_query_matches_brute_force(spark, medium_dir):
    _, expected = brute_force_components(
        {row["doc_id"]: row["text"] for row in stored(medium_dir, "documents")}
    )
    assert (
        collect_sorted_rows(queries.near_duplicate_groups(spark, medium_dir))
        == expected
    )


@pytest.mark.parametrize(
    "rule",
    [SimilarityConfig(shard_weight=8192), SimilarityConfig(2, 55, 16384)],
    ids=["strict", "loose"],
)
def test_components_stay_connected_across_shards_buckets_and_partitions(
    spark, monkeypatch, rule
):
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_BUCKET", 20_000)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = make_near_duplicate_corpus()
    _, expected = brute_force_components(dict(enumerate(texts)), rule)
    assert (
        collect_sorted_rows(
            find_jaccard_components(documents(spark, texts).repartition(5), rule)
        )
        == expected
    )


def test_pairs_match_edges_between_distinct_shingle_sets(spark):
    texts = list(
        {
            frozenset(get_shingles(text)): text for text in make_near_duplicate_corpus()
        }.values()
    )
    edges, _ = brute_force_components(dict(enumerate(texts)))
    assert_same_rows(
        find_jaccard_pairs(
            documents(spark, 2 * texts), SimilarityConfig(shard_weight=8192)
        ).collect(),
        edges,
    )


def test_link_counts_include_exact_duplicates(spark):
    texts = [*make_near_duplicate_corpus(), *make_near_duplicate_corpus()[:50], None]
    expected_counts = Counter(
        doc_id
        for edge in brute_force_components(dict(enumerate(texts)))[0]
        for doc_id in edge[:2]
    )
    counts_df = jaccard_join.count_jaccard_links(
        documents(spark, texts), SimilarityConfig(shard_weight=8192)
    )
    assert collect_sorted_rows(counts_df) == [
        (doc_id, expected_counts[doc_id]) for doc_id in range(len(texts))
    ]


def test_multi_shard_cluster_needs_few_shard_probes_per_document(spark, monkeypatch):
    base_text = generate_text(100, 5)
    probe_counts = []
    original_tiles = jaccard_join._tiles

    def tiles_spy(sets_df, home_shards_df, probes_df, config):
        probe_counts.append(probes_df.select("id", "shard").distinct().count())
        return original_tiles(sets_df, home_shards_df, probes_df, config)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    docs_df = documents(spark, [f"{base_text} copy {n}" for n in range(3000)])
    assert set(
        collect_sorted_rows(
            find_jaccard_components(docs_df, SimilarityConfig(shard_weight=16384)),
            "component_id",
        )
    ) == {(0,)}
    assert sum(probe_counts) <= 2 * 3000


def test_threshold_boundary_and_short_long_and_edge_case_texts(spark):
    long_text = generate_text(100_000, 4)
    boundary_texts = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    short_texts = [
        "One two",
        "one\x0b\tTWO ",
        "two one",
        "one two three",
        "É",
        "é",
        "one two",
    ]
    texts = [
        *boundary_texts,
        *short_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} end",
        long_text[:400_000],
    ]
    actual = collect_sorted_rows(find_jaccard_components(documents(spark, texts)))
    assert actual[:4] == [(0, 4, 0, 2), (1, 5, 0, 2), (2, 3, 2, 1), (3, 4, 3, 1)]
    assert actual == brute_force_components(dict(enumerate(texts)))[1]


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs_df = documents(
        spark, ["a b", "a b", "A B", "a b", "c", None], doc_id=[5, 5, 7, None, 8, 9]
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["id", "size", "digest", "component_id", "_stays"], lit("x"))
    )
    expected = [
        (5, 1, 5, 3),
        (5, 1, 5, 3),
        (7, 1, 5, 3),
        (8, 1, 8, 1),
        (9, 0, 9, 1),
        (None, 1, None, 1),
    ]
    assert collect_sorted_rows(find_jaccard_components(docs_df)) == expected
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(5,), (8,), (9,), (None,)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_table_and_empty_texts(spark, texts):
    assert collect_sorted_rows(find_jaccard_components(documents(spark, texts))) == [
        (n, 0, n, 1) for n in range(len(texts))
    ]
