import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from chalkline.llm import gru, queries, toxicity
from chalkline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from chalkline.llm.word_features import WordBatch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import frame, collect_sorted_rows

# The insults and their surrounding text are synthetic test data.
INSULTS = ["grumph", "snarxle", "blight"]
LABEL_SCHEMA = "doc_id long, toxic int"


def insulting(seed):
    return f"{generate_text(5 + seed % 60, seed)} {INSULTS[seed % 3]} {generate_text(seed % 50, -seed)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        insulting(n) if n % 4 == 0 else generate_text(20 + n % 90, n)
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels = frame(
        spark, [*labels, (0, 0), (1, None), (None, 1), (999, 1)], LABEL_SCHEMA
    )
    return train_toxicity_model(
        documents(spark, texts).withColumn("toxic", lit("x")), labels
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in gru.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(5, 2, 4))
    d_logits = rng.normal(size=2)
    inputs[..., -1], inputs[3:, 1] = 1, 0
    gradients, d_inputs = gru.forward(weights, inputs, learning=True)[1](d_logits)
    for values, gradient in [
        (inputs[:3], d_inputs[:3]),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs)[0] @ d_logits
            values[index] += 1e-7
            perturbed = gru.forward(weights, inputs)[0] @ d_logits
            assert (perturbed - baseline) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize("n_words", [1, 47, 48, 49, 84, 85, 1000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows, _ = toxicity.build_windows(
        WordBatch(pa.array([" ".join(map(str, range(n_words)))])), np.array([0])
    )
    assert set(windows.ravel()) - {-1} == set(range(n_words))
    assert (np.diff(windows[0]) <= toxicity.STRIDE).all()


def test_detects_single_insult_anywhere_in_long_text(spark, model):
    clean_text = generate_text(30_000, 1)
    toxic_texts = [
        f"Grumph! {clean_text}",
        f"{clean_text} SNARXLE {clean_text}",
        f"{clean_text} (blight)",
        *map(insulting, range(500, 520)),
    ]
    non_toxic_texts = [
        clean_text,
        "a snack and some rum at night",
        *EDGE_CASE_TEXTS,
        *(generate_text(200, seed) for seed in range(600, 620)),
    ]
    docs_df = documents(spark, [*toxic_texts, *non_toxic_texts]).withColumn(
        "score", lit("x")
    )
    scores = collect_by_id(score_toxicity(docs_df, model), "score")
    assert [scores[n] >= 0.5 for n in sorted(scores)] == [True] * len(toxic_texts) + [
        False
    ] * len(non_toxic_texts)
    assert (
        collect_sorted_rows(drop_toxic(docs_df, model))
        == collect_sorted_rows(docs_df)[len(toxic_texts) :]
    )


def test_held_out_precision_and_recall(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    rows = [
        row
        for row in queries.toxicity_scores(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    n_true_positives = sum(row.predicted * labels[row.doc_id] for row in rows)
    assert n_true_positives > 0.88 * sum(labels[row.doc_id] for row in rows)
    assert n_true_positives > 0.95 * sum(row.predicted for row in rows)


def test_empty_tables_texts_without_words_and_single_class_labels(spark, model):
    docs_df = documents(spark, [None, "", " ... "], doc_id=[1, 1, None])
    assert collect_sorted_rows(score_toxicity(docs_df, model), "score") == 3 * [(0.0,)]
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert (
        train_toxicity_model(documents(spark, []), frame(spark, [], LABEL_SCHEMA))
        is None
    )
    assert (
        train_toxicity_model(
            documents(spark, ["grumph"]), frame(spark, [(0, 1)], LABEL_SCHEMA)
        )
        is None
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, ["grumph"]), None), "score"
    ) == [(0.0,)]
