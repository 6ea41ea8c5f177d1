"""Convert raw documents to training token IDs in five stages, each consuming the previous stage's full output.

Each stage takes a session, the documents and the raw table directory. All but the last preserve the document schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from chalkline.llm import queries
from chalkline.llm.frames import read_corpus_table
from chalkline.llm.jaccard_join import drop_near_duplicates
from chalkline.llm.mixing import mix_sources
from chalkline.llm.secret_model import generate_labelled_samples, train_secret_model
from chalkline.llm.secrets import redact_secrets
from chalkline.llm.toxicity import drop_toxic
from chalkline.session import build_session, scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Documents with no words are kept. If there are no labels, nothing is dropped.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-ID row per cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and rows with null text are unchanged."""
    redacted = redact_secrets(docs, train_secret_model(generate_labelled_samples(docs)))
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Upsampled rows keep their ``doc_id``."""
    return mix_sources(docs, queries.MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece IDs and verify by decoding. Null text yields no IDs."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
