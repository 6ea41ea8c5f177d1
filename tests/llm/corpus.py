"""Small synthetic corpora for tests."""

import random

import pyarrow.parquet as pq

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic edge cases: blank text, irregular whitespace and mixed scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "  two  spaces\tand a tab \n",
    "It's 12:30, they'd say; isn't it?!",
    "Ünïcödé é   no-break   wide \u0085 next \x1c\x00 controls",
    "漢字のテキスト。한국어 ไทย 🙂👩‍👩‍👧 \U0001e4d0\U00010d50's",
    "﻿marks ▁ <s> <unk> <0x41> <|endoftext|> end",
    "1234567890 !!! ...",
]


def generate_text(n_words, seed, syllables="ba de ki lo mu na re si to vu"):
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, texts, **overrides):
    """Build a DataFrame with one document per text and IDs from 0. ``overrides`` replace default column values."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [text if text is None else len(text) for text in texts],
    }
    return frame(
        spark, zip(*(defaults | overrides).values(), strict=True), DOCUMENT_SCHEMA
    )


def stored(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_id(df, column, key="doc_id"):
    return dict(df.select(key, column).collect())
