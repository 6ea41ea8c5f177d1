import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, explode, lit

from chalkline.llm import fingerprints, queries
from chalkline.llm.arrays import mix64
from chalkline.llm.edit_copies import cluster_by_edit_distance, edit_distance
from chalkline.llm.fingerprints import (
    COIN_PERIOD,
    FINGERPRINT_BYTES,
    WALKS,
    fingerprint_similarity,
    with_fingerprint,
)
from chalkline.llm.gram_bands import BANDS, gram_bands
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import frame, collect_sorted_rows


def walked_step_by_step(text):
    coin_flips = fingerprints.get_coin_flips()
    samples = []
    for walk in range(WALKS if text else 0):
        embedding, pos = [], 0
        while pos < len(text):
            advance = coin_flips[
                (walk * COIN_PERIOD // WALKS + len(embedding)) % COIN_PERIOD,
                ord(text[pos]) % 256,
            ]
            embedding.append(ord(text[pos]))
            pos += int(advance)
        for candidates in fingerprints.reservoir_steps()[:, walk].T.tolist():
            step = max(step for step in candidates if step < len(embedding))
            samples.append((step << 21 | embedding[step]) << 8 | len(samples))
    return bytes((mix64(np.array(samples, np.uint64)) >> 56).tolist()) or bytes(
        FINGERPRINT_BYTES
    )


def add_typos(text, n_typos, seed):
    # Each synthetic typo is a random deletion, substitution or insertion.
    rng = random.Random(seed)
    for _ in range(n_typos):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(3000, 1),
        generate_text(50, 2),
        generate_text(50, 3),
        "z" * 700,
    ]
    actual = collect_by_id(with_fingerprint(documents(spark, texts)), "fingerprint")
    assert actual == dict(enumerate(map(walked_step_by_step, texts)))


def test_similarity_decreases_with_edit_distance_at_any_position(spark):
    pairs = []
    for seed in range(10):
        text, unrelated = generate_text(3000, seed), generate_text(3000, seed + 50)
        prefix_len = 2 * len(text) // 3
        variants = (
            text,
            add_typos(text, 1, seed),
            text[:prefix_len] + unrelated[: len(text) - prefix_len],
            unrelated,
        )
        pairs += [(kind, text, variant) for kind, variant in enumerate(variants)]
    fingerprinted = with_fingerprint(
        with_fingerprint(frame(spark, pairs, "kind int, a string, b string"), "a", "a"),
        "b",
        "b",
    )
    means = collect_by_id(
        fingerprinted.groupBy("kind").agg(
            avg(fingerprint_similarity("a", "b")).alias("mean")
        ),
        "mean",
        "kind",
    )
    assert (
        means[0] == 1 and means[1] > 0.9 and 0.6 < means[2] < 0.78 and means[3] < 0.15
    )


@given(st.text("abé", max_size=9), st.text("abé", max_size=9), st.integers(0, 9))
def test_bounded_edit_distance_matches_levenshtein(left, right, limit):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    assert edit_distance(left, right, limit) == (row[-1] if row[-1] <= limit else None)


def test_clusters_contain_exactly_the_injected_duplicates(spark):
    prefix = generate_text(900, 0)
    originals = [f"{prefix} {generate_text(20, seed)}" for seed in range(1, 7)] + [
        generate_text(400, seed) for seed in range(7, 13)
    ]
    texts = [
        *originals,
        *originals,
        *(add_typos(text, 2, seed) for seed, text in enumerate(4 * originals)),
    ]
    assert collect_by_id(
        cluster_by_edit_distance(documents(spark, texts)), "class_id"
    ) == {n: n % 12 for n in range(len(texts))}


def test_query_edit_threshold_scales_with_text_length(spark, tmp_path):
    # The near duplicates are synthetic.
    def substitute_chars(text, n_edits):
        return "".join(
            "#" if i % 19 == 0 and i // 19 < n_edits else char
            for i, char in enumerate(text)
        )

    long_texts = [
        generate_text(n_words, n_words) for n_words in (100, 300, 1000, 5000)
    ] + [400 * "So it is. "]
    a, b, c, d, short_text = (
        generate_text(600, seed)[:size]
        for seed, size in enumerate([2000, 2000, 2000, 2000, 60])
    )
    near_pairs = [(text, add_typos(text, len(text) // 25, 0)) for text in long_texts]
    near_pairs += [
        (a, substitute_chars(a, 100)),
        (b, b[100:]),
        (short_text, short_text + "####"),
    ]
    far_pairs = [(c, substitute_chars(c, 101)), (d, d[101:])]
    documents(
        spark, [text for pair in near_pairs + far_pairs for text in pair]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    expected = {
        n: n - n % 2 if n < 2 * len(near_pairs) else n
        for n in range(2 * len(near_pairs + far_pairs))
    }
    assert (
        collect_by_id(queries.edit_copy_classes(spark, str(tmp_path)), "class_id")
        == expected
    )


def test_unrelated_texts_share_no_gram_band(spark):
    texts = ["", "a", *(generate_text(300, seed) for seed in range(10))]
    bands = (
        documents(spark, texts).select(explode(gram_bands(spark, "text", 5))).collect()
    )
    assert len(set(bands)) == BANDS * len(texts)


def test_handles_empty_input_nulls_duplicates_and_column_name_collisions(spark):
    assert (
        with_fingerprint(documents(spark, [])).collect()
        == cluster_by_edit_distance(documents(spark, [])).collect()
        == []
    )
    docs = documents(spark, [None, "", "", "some longer text"], doc_id=[4, 2, 2, None])
    docs = docs.withColumns(
        dict.fromkeys(["fingerprint", "node", "class_id"], lit("x"))
    )
    assert collect_sorted_rows(cluster_by_edit_distance(docs)) == [
        (2, 2),
        (2, 2),
        (4, 2),
        (None, None),
    ]
    assert collect_sorted_rows(cluster_by_edit_distance(docs, percent=5)) == [
        (2, 2),
        (2, 2),
        (4, 2),
        (None, None),
    ]
    assert with_fingerprint(docs).columns == docs.columns
