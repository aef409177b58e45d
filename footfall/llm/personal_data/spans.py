"""Detect and mask personal data (PII) in documents."""

from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.personal_data.examples import generate_labelled_sentences
from footfall.llm.personal_data.field import SpanCRF
from footfall.llm.personal_data.patterns import Span, find_pattern_spans
from footfall.llm.personal_data.segments import EVIDENCE_PATTERN

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def find_personal_data(documents: DataFrame, model: SpanCRF | None = None) -> DataFrame:
    """Return each row's `doc_id` and the `spans` of personal data detected in its `text`.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and a `by_pattern`
    flag. All matches from `find_pattern_spans` are kept. The CRF `model`, which defaults to
    `standard_field()`, adds entities they do not fully cover. Spans are sorted by start, with ties
    ordered as email address, IP address, card, phone number, then CRF span.

    Null or empty text yields no spans, and long text is never truncated. Rows are processed
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input returns no rows.
    """
    model = model or standard_field()

    @F.arrow_udf(_SPANS_SCHEMA)
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_find_all_spans(text.as_py() or "", model) for text in texts],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return documents.select("doc_id", find_spans(_text_with_evidence()).alias("spans"))


def mask_personal_data(documents: DataFrame, model: SpanCRF | None = None) -> DataFrame:
    """Replace spans that `find_personal_data` detects in `text` with placeholders like `[EMAIL]`.

    Overlapping spans are merged and use the first span's placeholder. All rows, other columns and
    null text values are preserved.
    """
    model = model or standard_field()

    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in _find_all_spans(text, model):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and mask_text(text) for text in texts.to_pylist()], pa.string()
        )

    return documents.withColumn(
        "text", F.coalesce(mask_batch(_text_with_evidence()), "text")
    )


def fit_span_crf(labelled_df: DataFrame, max_rows: int = 5000) -> SpanCRF:
    """Train a CRF on `text` and ground-truth `spans` in the `find_personal_data` output format.

    Training uses a deterministic sample of at most `max_rows` rows, selected by text hash. Rows
    with null `text` or `spans` are dropped.
    """
    valid_df = labelled_df.select("text", "spans").dropna()
    sample = (
        valid_df.orderBy(F.xxhash64("text"), "text", "spans").limit(max_rows).collect()
    )
    return SpanCRF.fit(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    )


@cache
def standard_field(sentences: int = 1500) -> SpanCRF:
    """Return the default CRF, trained on the given number of synthetic sentences.

    It detects email addresses (including obfuscated ones), phone and card numbers, IP addresses,
    national ids, IBANs, access keys, and names that follow a title.
    """
    return SpanCRF.fit(generate_labelled_sentences(sentences))


def _text_with_evidence() -> Column:
    """Null out text that fails the prefilter, to avoid sending it from the JVM to Python."""
    return F.when(F.col("text").rlike(EVIDENCE_PATTERN), F.col("text"))


def _find_all_spans(text: str, model: SpanCRF) -> list[tuple[str, int, int, bool]]:
    if not text:
        return []
    pattern_spans = find_pattern_spans(text)
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    crf_spans = (
        span for span in model.spans(text) if 0 in covered[span.start : span.end]
    )
    spans = [
        *((*span, True) for span in pattern_spans),
        *((*span, False) for span in crf_spans),
    ]
    return sorted(spans, key=lambda span: span[1])
