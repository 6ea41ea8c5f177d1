import random
from itertools import combinations
from unittest.mock import patch

import numpy as np

from chalkline.llm import alignment, edit_copies
from tests.llm.corpus import collect_by_id, documents, generate_text


def levenshtein(left, right):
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
    return row[-1]


def test_batched_edit_distances_match_levenshtein_in_bounded_steps():
    rng = random.Random(0)
    suffixes = ["", "", "a" * 70]
    texts = [
        "".join(rng.choices("ab\0😀", k=rng.randrange(9))) + rng.choice(suffixes)
        for _ in range(40)
    ]
    pairs = [(*pair, rng.randrange(12)) for pair in combinations(range(len(texts)), 2)]
    with patch.object(alignment, "_slide", wraps=alignment._slide) as slide_spy:
        actual = alignment.compute_edit_distances(texts, *np.array(pairs).T)
    assert actual.tolist() == [
        n if (n := levenshtein(texts[a], texts[b])) <= limit else -1
        for a, b, limit in pairs
    ]
    assert slide_spy.call_count <= 12


def test_near_duplicates_matching_only_the_original_are_clustered_in_first_pass(spark):
    # The near duplicates are synthetic.
    original = generate_text(400, 1)[:1000]
    rng = random.Random(0)
    pair_counts = []
    edit_positions = [set(rng.sample(range(1000), 35)) for _ in range(80)]
    texts = [
        "".join("#" if i in positions else char for i, char in enumerate(original))
        for positions in edit_positions
    ] + [original]

    def count_and_verify(pairs, stored, verify=edit_copies._verified):
        pair_counts.append(pairs.select("node", "other").distinct().count())
        return verify(pairs, stored)

    with patch.object(edit_copies, "_verified", count_and_verify):
        clusters = collect_by_id(
            edit_copies.cluster_by_edit_distance(documents(spark, texts), percent=5),
            "class_id",
        )
    assert clusters == dict.fromkeys(range(len(texts)), 0)
    assert pair_counts[0] < 8 * len(texts) and pair_counts[1] == 0
