from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from chalkline.llm import queries
from chalkline.llm.sentence_pieces import (
    SCORE_UNIT,
    Vocabulary,
    decode,
    encode,
    explode_segmentations,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import frame, collect_sorted_rows


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return f"{tokenizer_dir}/{queries.PIECE_MODEL_FILE}"


def enumerate_segmentations(processor, normalized_text):
    if not normalized_text:
        yield []
        return
    prefix_ids = {
        end: [processor.piece_to_id(normalized_text[:end])]
        for end in range(1, len(normalized_text) + 1)
    }
    prefix_ids = {
        end: ids for end, ids in prefix_ids.items() if ids != [processor.unk_id()]
    }
    prefix_ids.setdefault(
        1,
        [
            processor.piece_to_id(f"<0x{byte:02X}>")
            for byte in normalized_text[0].encode()
        ],
    )
    for end, ids in prefix_ids.items():
        yield from (
            ids + suffix_ids
            for suffix_ids in enumerate_segmentations(processor, normalized_text[end:])
        )


def test_n_best_segmentations_match_brute_force(spark, model_file):
    texts = [
        "hello",
        "a",
        "the cat sat",
        "a a a a a a a a a a",
        "in  on\n🦩é",
        "\n",
        "unbelievable",
        "7 8 9",
    ]
    processor = SentencePieceProcessor(model_file)
    piece_scores = Vocabulary(Path(model_file).read_bytes()).trie.scores
    rows = (
        explode_segmentations(encode(documents(spark, texts), model_file, n_best=7))
        .orderBy("rank")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        path_scores = {
            tuple(ids): piece_scores[ids].sum()
            for ids in enumerate_segmentations(processor, processor.normalize(text))
        }
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert [row.score / SCORE_UNIT for row in doc_rows] == sorted(
            path_scores.values(), reverse=True
        )[:7]
        assert all(
            path_scores[tuple(row.ids)] == row.score / SCORE_UNIT for row in doc_rows
        )
        assert len({tuple(row.ids) for row in doc_rows}) == len(doc_rows)


def test_all_segmentations_of_edge_case_and_long_texts_round_trip(spark, model_file):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(60_000, 2),
        "ab" * 20_000,
        " " * 500,
    ]
    encoded_df = explode_segmentations(encode(documents(spark, texts), model_file))
    rows = decode(encoded_df, model_file).collect()
    processor = SentencePieceProcessor(model_file)
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert all(
        row.decoded == processor.decode(row.ids) == (row.text or "") for row in rows
    )
    assert [(row.rank, row.ids, row.score) for row in rows if row.doc_id < 2] == 2 * [
        (1, [], 0.0)
    ]


def test_encoding_is_independent_of_partitioning(spark, model_file):
    docs_df = documents(spark, [generate_text(40, seed % 5) for seed in range(12)])
    single_partition_rows, multi_partition_rows = (
        sorted(encode(docs_df.repartition(n_partitions), model_file).collect())
        for n_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


def test_query_round_trips_with_token_count_close_to_greedy_bpe(
    spark, small_dir, model_file
):
    rows = queries.piece_encodings(spark, small_dir).collect()
    greedy_encodings = SentencePieceProcessor(model_file).encode(
        [row["text"] for row in stored(small_dir, "documents")]
    )
    assert len(rows) == len(greedy_encodings) and all(row.round_trip for row in rows)
    assert sum(row.n_pieces for row in rows) < 1.02 * sum(map(len, greedy_encodings))


def test_decode_handles_null_special_and_invalid_ids(spark, model_file):
    ids = [None, [], [1, 264, 2], [264, 99_999, None], [3 + 0xFF]]
    ids_df = frame(spark, enumerate(ids), "doc_id long, ids array<int>")
    assert collect_by_id(decode(ids_df, model_file), "decoded") == {
        0: None,
        1: "",
        2: "a",
        3: "a ⁇  ⁇ ",
        4: "�",
    }


def test_empty_table_null_text_and_column_name_collisions(spark, model_file):
    assert queries.encode_and_verify(documents(spark, [])).collect() == []
    docs_df = documents(spark, [None], doc_id=[None]).withColumns(
        dict.fromkeys(["ids", "score", "decoded"], lit(1))
    )
    assert collect_sorted_rows(
        decode(encode(docs_df, model_file), model_file), "doc_id", "ids", "decoded"
    ) == [(None, [], "")]
