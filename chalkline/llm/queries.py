"""Corpus queries over a directory containing the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from chalkline.llm import nearest_neighbours, sentence_pieces
from chalkline.llm.edit_copies import cluster_by_edit_distance
from chalkline.llm.frames import read_corpus_table
from chalkline.llm.html_extraction import extract_main_text
from chalkline.llm.jaccard_join import find_jaccard_components
from chalkline.llm.language_id import identify_language, train_language_model
from chalkline.llm.mixing import Mixture, build_mixing_plan
from chalkline.llm.secret_model import generate_labelled_samples, train_secret_model
from chalkline.llm.secrets import RULE_KINDS, scan_secrets
from chalkline.llm.token_counts import count_tokens
from chalkline.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MIXTURE = Mixture(weights=(5, 2, 1), max_epochs=3)


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            "Pass tokenizer_dir, or set TOKENIZER_DIR to the folder of tokenizer files"
        )
    return os.path.join(tokenizer_dir, filename)


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel | None:
    """Train the toxicity model on the labels in the training split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's n-best segmentations; ``round_trip`` flags whether the best decodes to the original text."""
    encoded = sentence_pieces.encode(
        docs, _resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_pieces",
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a context length of ``limit`` tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", zeroifnull(octet_length("text")).cast("long").alias("n_bytes")
    )
    counts = count_tokens(docs, _resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_stride``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = nearest_neighbours.build_index(vectors)
    return nearest_neighbours.search(
        index, vectors.filter(col("vec_id") % query_stride == 0), k
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the four best SentencePiece segmentations of each document, with a round-trip check."""
    return encode_and_verify(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def edit_copy_classes(
    spark: SparkSession, data_dir: str, percent: int = 5
) -> DataFrame:
    """Cluster documents whose edit distance is within a few edits or ``percent`` percent of their length."""
    return cluster_by_edit_distance(
        read_corpus_table(spark, data_dir, "documents"), percent=percent
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predicted = identify_language(
        docs, train_language_model(docs.filter(~_is_held_out()))
    )
    return predicted.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its predicted label at a threshold of 0.5."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return find_jaccard_components(read_corpus_table(spark, data_dir, "documents"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as ``kind:start:end``, with counts and a digest of the rule-based ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, train_secret_model(generate_labelled_samples(docs)))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    counts = (
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in RULE_KINDS
    )
    digest = sha2(format_spans(filter_by_kind(*RULE_KINDS)), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, format_spans("secrets").alias("spans")
    )


def source_mix(
    spark: SparkSession, data_dir: str, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    plan = build_mixing_plan(read_corpus_table(spark, data_dir, "documents"), mixture)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * n_copies AS taken",
        "n_copies",
        "source",
    )
