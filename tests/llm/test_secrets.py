import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from chalkline.llm import queries
from chalkline.llm.secret_model import generate_labelled_samples, train_secret_model
from chalkline.llm.secrets import redact_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    stored,
)
from tests.support import get_executed_plan, frame, collect_sorted_rows

# All keys and passwords in these tests are synthetic.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
RANDOM = "q7ZxK2vB9mWp4RtY8cLn3HdF"
SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(
        generate_labelled_samples(
            documents(spark, [generate_text(500, 1), None]), n_samples=5000
        )
    )


def find_secrets_reference(text):
    findings = [
        (m.start(), 0, "assign", m.end())
        for m in SECRET_ASSIGNMENT_PATTERN.finditer(text)
        if len(m[2]) >= 6
    ]
    findings += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def test_rules_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        *'=:" \n🙂',
        "abc",
        "hunter",
        HEX[:12],
        ACCESS,
        "AKIA",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=25)) for _ in range(800)),
        f"é token={HEX} " * 5000,
    ]
    findings = collect_by_id(scan_secrets(documents(spark, texts), model), "secrets")
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in findings[doc_id] if span.kind != "random"
        ] == find_secrets_reference(text or "")


def test_query_hashes_findings_without_false_positives_on_prose(spark, medium_dir):
    findings_df = queries.secret_findings(spark, medium_dir)
    expected = []
    for row in stored(medium_dir, "documents"):
        spans = find_secrets_reference(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [
            sum(kind == target_kind for kind, _, _ in spans)
            for target_kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted_rows(findings_df) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(findings_df))


def test_model_distinguishes_random_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        for _ in range(300)
    ]
    identifiers = """AbstractSingletonProxyFactoryBean getElementsByTagName internationalization MAX_CONCURRENT_UPLOADS
        how-to-bake-sourdough-bread org/wiki/Quantum_mechanics 2024-01-15-release-notes convertUtf8ToUtf16String
        4111111111111111 XMLHttpRequestUpload shuffle_partitions_2048 usr/local/share/fonts""".split()
    findings = collect_by_id(
        scan_secrets(
            documents(spark, [f"see {token}." for token in [*keys, *identifiers]]),
            model,
        ),
        "secrets",
    )
    assert (
        sum(
            [tuple(span) for span in findings[n]] == [("random", 4, 4 + len(key))]
            for n, key in enumerate(keys)
        )
        >= 291
    )
    assert [
        identifier for n, identifier in enumerate(identifiers, len(keys)) if findings[n]
    ] == []


def test_model_fits_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaaaaaa", False),
        (None, True),
        ("", False),
        ("bb", None),
    ]
    model = train_secret_model(frame(spark, samples, "token string, is_secret boolean"))
    log_ratios = (
        spark.range(1)
        .select(*(model.log_ratio(lit(token)) for token in ("abab", "aaaa", "zz")))
        .first()
    )
    assert log_ratios[0] > 0 > log_ratios[1] and log_ratios[2] == 0
    assert not any(
        train_secret_model(
            frame(spark, [], "token string, is_secret boolean")
        ).log_ratios
    )


def test_redaction_masks_overlapping_findings_once(spark, model):
    texts = [
        f'🙂 token = "{HEX}" and {ACCESS}, {RANDOM}',
        f"{HEX} end",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        '🙂 [REDACTED]" and [REDACTED], [REDACTED]',
        "[REDACTED] end",
        *EDGE_CASE_TEXTS,
    ]
    assert collect_by_id(
        redact_secrets(documents(spark, texts), model), "text"
    ) == dict(enumerate(expected))


def test_empty_table_duplicate_rows_and_column_name_collisions(spark, model):
    assert scan_secrets(documents(spark, []), model).collect() == []
    docs_df = documents(spark, [HEX, HEX], doc_id=[None, None]).withColumns(
        dict.fromkeys(["secrets", "end"], lit("x"))
    )
    assert collect_sorted_rows(scan_secrets(docs_df, model), "secrets", "end") == 2 * [
        ([("hex", 0, 32)], "x")
    ]
