import random

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from chalkline.llm import queries, token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import get_executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.BYTE_BPE_FILE}"


def reference_token_counts(tokenizer_file, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


def test_query_matches_reference_tokenizer(spark, medium_dir, tokenizer_file):
    rows = stored(medium_dir, "documents")
    counts = reference_token_counts(tokenizer_file, [row["text"] for row in rows])
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 512)
        for row, n in zip(rows, counts, strict=True)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, medium_dir)) == sorted(
        expected
    )


def test_edge_case_long_and_random_texts(spark, tokenizer_file):
    rng = random.Random(1)
    rare_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0x30000), 3000)
        if not 0xD800 <= code_point < 0xE000
    ]
    common_chars = [*" \n\t'sdlm1.é", *map(chr, range(0x250))]
    random_texts = [
        "".join(
            rng.choices([*common_chars[:11], rng.choice(common_chars), rare_char], k=20)
        )
        for rare_char in rare_chars
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(150_000, 1),
        "x" * 20_000,
        "a<|endoftext|> b<|endoftext|",
    ]
    counts_df = token_counts.count_tokens(
        documents(spark, texts).repartition(3), tokenizer_file
    )
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(reference_token_counts(tokenizer_file, texts))
    )


def test_lookup_table_is_bounded_and_counting_avoids_shuffle(spark, tokenizer_file):
    texts = [generate_text(300, seed) for seed in range(20)]
    docs_df = documents(spark, texts)
    lookup_table = token_counts.build_token_count_table(
        docs_df, tokenizer_file, size=10
    )
    counts_df = token_counts.count_tokens(docs_df, tokenizer_file, lookup_table)
    assert (lookup_table.values > 0).sum() == 10
    assert "Exchange" not in get_executed_plan(counts_df)
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(reference_token_counts(tokenizer_file, texts))
    )


def test_empty_table_null_id_and_column_name_collisions(spark, tokenizer_file):
    assert (
        token_counts.count_tokens(documents(spark, []), tokenizer_file).collect() == []
    )
    docs_df = documents(spark, ["one two"], doc_id=[None]).withColumns(
        dict.fromkeys(["n_tokens", "node"], lit("x"))
    )
    assert collect_sorted_rows(
        token_counts.count_tokens(docs_df, tokenizer_file), "doc_id", "n_tokens", "node"
    ) == [(None, 2, "x")]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            documents(spark, ["a"]), f"{tokenizer_dir}/word_bpe_49k.json"
        )
