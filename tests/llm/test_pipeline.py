import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from chalkline.llm.queries import PIECE_MODEL_FILE
from chalkline.session import scratch_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import frame, collect_sorted_rows

# The insult and password are synthetic test data.
INSULT = "grumph"
PASSWORD = "password = not-a-real-one"
CLEAN_TEXTS = [generate_text(120, seed) for seed in range(90)]
TOXIC_TEXTS = [
    f"{generate_text(seed % 70, seed)} {INSULT} {generate_text(50, -seed)}"
    for seed in range(100, 130)
]
INJECTED_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} and more",
    f"{generate_text(3000, 200)} {INSULT}",
    f"{generate_text(50, 201)} {PASSWORD} end",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [*CLEAN_TEXTS, *TOXIC_TEXTS, *INJECTED_TEXTS]
    sources = ["a" if n % 41 == 0 else "bc"[n % 2] for n in range(len(texts))]
    documents(spark, texts, source=sources).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (n, int(n >= len(CLEAN_TEXTS)))
        for n in range(len(CLEAN_TEXTS) + len(TOXIC_TEXTS))
    ]
    frame(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, corpus_dir, tokenizer_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    processor = SentencePieceProcessor(f"{tokenizer_dir}/{PIECE_MODEL_FILE}")
    expected = dict(enumerate(CLEAN_TEXTS)) | {
        123: INJECTED_TEXTS[-1].replace(PASSWORD, "[REDACTED]")
    }
    assert all(
        row.round_trip and processor.decode(row.ids) == expected[row.doc_id]
        for row in rows
    )
    assert sorted(row.doc_id for row in rows if row.doc_id % 41 == 0) == sorted(
        3 * [0, 41, 82, 123]
    )


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, generate_text(50_000, 1)]], ids=["empty", "odd"]
)
def test_stages_preserve_clean_rows_and_schema(spark, corpus_dir, texts):
    docs_df = documents(
        spark, texts, lang=[None] * len(texts), source=[None] * len(texts)
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "secrets", "size", "ids"], lit("kept"))
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        output_df = scratch_table(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == docs_df.dtypes and collect_sorted_rows(
            output_df
        ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(
        tokenize(spark, docs_df, corpus_dir), "doc_id", "round_trip"
    ) == [(n, True) for n in range(len(texts))]
