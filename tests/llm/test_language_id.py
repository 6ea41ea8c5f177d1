import numpy as np
import pytest
from pyspark.sql.functions import lit

from chalkline.llm import language_id, queries
from chalkline.llm.language_id import N_BUCKETS, identify_language, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import collect_sorted_rows

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "ba sch ü tz ei", "cc": "да не ко ba"}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = ["aa", "aa", "bb", "cc"] * 5
    texts = [
        generate_text(60, seed, SYLLABLES[label]) for seed, label in enumerate(labels)
    ]
    return documents(spark, [*texts, "unlabelled"], lang=[*labels, None]).repartition(3)


def dense_counts(text):
    blocks = language_id.iter_ngram_blocks([text])
    return sum(
        np.bincount(buckets.ravel(), minlength=N_BUCKETS + 1)
        for _, _, buckets in blocks
    )[:N_BUCKETS]


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(medium_dir, "documents")}
    rows = queries.languages(spark, medium_dir).collect()
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )


def test_posteriors_match_dense_naive_bayes(spark, labelled):
    log_joint, rows = [], labelled.collect()
    for language in SYLLABLES:
        texts = [row.text for row in rows if row.lang == language]
        counts = sum(map(dense_counts, texts))
        log_joint.append(
            np.log(len(texts))
            + dense_counts("BA")
            @ np.log(0.999 * counts / counts.sum() + 0.001 / N_BUCKETS)
        )
    posteriors = np.exp(log_joint) / np.exp(log_joint).sum()
    predictions_df = identify_language(
        documents(spark, ["BA"]), train_language_model(labelled)
    )
    (actual,) = collect_sorted_rows(predictions_df, "lang_pred", "score")
    assert actual == (
        list(SYLLABLES)[posteriors.argmax()],
        pytest.approx(posteriors.max(), rel=1e-4),
    )


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    expected = dense_counts(generate_text(200, 1))
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 50)
    assert (
        dense_counts(generate_text(200, 1)) == expected
    ).all() and expected.sum() == 4 * (len(generate_text(200, 1)) + 1)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, labelled):
    long_text = f"{generate_text(20_000, 1, SYLLABLES['aa'])} {generate_text(60_000, 2, SYLLABLES['bb'])}"
    docs_df = documents(spark, [long_text, long_text, *EDGE_CASE_TEXTS])
    docs_df = docs_df.withColumns({"score": lit("x"), "lang_pred": lit(1)})
    predictions = collect_by_id(
        identify_language(docs_df, train_language_model(labelled)), "lang_pred"
    )
    assert predictions[0] == predictions[1] == "bb"
    assert [
        EDGE_CASE_TEXTS[n - 2] for n in sorted(predictions) if predictions[n] == "und"
    ] == [*EDGE_CASE_TEXTS[:4], EDGE_CASE_TEXTS[-1]]


def test_ties_and_empty_tables(spark):
    empty_df = documents(spark, [])
    tied_df = documents(spark, ["same", "same"], lang=["y", "x"], doc_id=[None, None])
    assert collect_sorted_rows(
        identify_language(tied_df, train_language_model(tied_df)), "lang_pred", "score"
    ) == 2 * [("x", 0.5)]
    untrained_model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_language(tied_df, untrained_model), "lang_pred", "score"
    ) == 2 * [("und", 0.0)]
    assert identify_language(empty_df, untrained_model).collect() == []
