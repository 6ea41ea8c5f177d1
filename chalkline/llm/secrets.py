"""Detect and redact credentials, with built-in functions only and without a shuffle.

Three regex rules match known formats. Any other long token is reported if the Markov models in ``secret_model``
score it as far more likely to be a random string than an identifier.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    concat,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from chalkline.llm.frames import let, sanitize_text
from chalkline.llm.secret_model import SecretModel

# Regex for each kind of finding. The order breaks ties between findings with the same start.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{16,}",
}
RULE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_LENGTH = 6
SPAN_SCHEMA = "struct<start: int, order: int, end: int, kind: string>"


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers. Doubling the stride avoids quadratic cost."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return transform(acc, lambda x, i: combine(x, zeroifnull(get(acc, i - stride))))

    def scan(items: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(items) + 1))), items, scan_step
        )

    return let(values, scan)


def _find_match_spans(
    text: Column, kind: str, is_finding: Callable[[Column], Column]
) -> Column:
    """Return spans of leftmost non-overlapping ``kind`` matches that pass ``is_finding``. Most texts need one search."""
    pattern = PATTERNS[kind]

    def build_span(match: Column, end: Column) -> Column:
        fields = struct(
            end - length(match), lit(list(PATTERNS).index(kind)), end, lit(kind)
        )
        return when(is_finding(match), fields.cast(SPAN_SCHEMA))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        spans = F.filter(
            zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return when(size(matches) > 0, spans).otherwise(
            array().cast(f"array<{SPAN_SCHEMA}>")
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _running_max_end(spans: Column) -> Column:
    """Return the inclusive running maximum of ``end`` over sorted spans."""
    return _prefix_scan(spans["end"], lambda a, b: greatest(a, b))


def find_secret_spans(text: Column, model: SecretModel, threshold: float) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each finding in a non-null text."""
    predicates = {
        "assign": lambda match: length(regexp_extract(match, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_LENGTH,
        "random": lambda match: model.log_ratio(match) >= threshold,
    }
    candidates = concat(
        *(
            _find_match_spans(text, kind, predicates.get(kind, lambda match: lit(True)))
            for kind in PATTERNS
        )
    )

    def deduplicate(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["kind"] != "random")
            | (span["end"] > zeroifnull(get(max_ends, i - 1))),
        )

    findings = let(
        sort_array(candidates),
        lambda spans: let(
            _running_max_end(spans), lambda ends: deduplicate(spans, ends)
        ),
    )
    return transform(
        findings,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 12.0, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with each finding's ``kind``, ``start`` and ``end``, sorted by start and then kind.

    Offsets are zero-based code points, end-exclusive. Findings from different rules may overlap. A token is reported
    as ``random`` if its log-likelihood ratio reaches ``threshold`` and no rule-based finding covers it. Null or empty
    text has no findings. All rows and other columns are preserved, and an existing ``secrets`` column is overwritten.
    """
    return docs.withColumn(
        "secrets",
        let(
            sanitize_text(text),
            lambda sanitized: find_secret_spans(sanitized, model, threshold),
        ),
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    threshold: float = 12.0,
    mask: str = "[REDACTED]",
    text: str = "text",
) -> DataFrame:
    """Replace each finding, or run of overlapping findings, with ``mask``. Other text and nulls are unchanged."""

    def mask_spans(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            substring = array_join(
                transform(sequence(start, end - 1), lambda i: get(chars, i)), ""
            )
            return when(start < end, substring).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), lit(mask)),
            )

        return concat(
            array_join(transform(spans, build_segment), ""),
            slice_text(array_max(max_ends), size(chars)),
        )

    def redact(sanitized: Column, spans: Column) -> Column:
        redacted = let(
            split(sanitized, ""),
            lambda chars: let(
                _running_max_end(spans), lambda ends: mask_spans(chars, spans, ends)
            ),
        )
        return when(size(spans) > 0, redacted).otherwise(col(text))

    def scan_and_redact(sanitized: Column) -> Column:
        return let(
            find_secret_spans(sanitized, model, threshold),
            lambda spans: redact(sanitized, spans),
        )

    return docs.withColumn(text, let(sanitize_text(text), scan_and_redact))
