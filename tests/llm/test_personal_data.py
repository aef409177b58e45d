"""All names, addresses, numbers and keys here are made up for the tests."""

import re
import tracemalloc
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.corpus import read_table
from footfall.llm.personal_data.examples import generate_labelled_sentences
from footfall.llm.personal_data.patterns import find_pattern_spans
from footfall.llm.personal_data.segments import find_candidate_runs
from footfall.llm.personal_data.spans import (
    find_personal_data,
    fit_span_crf,
    mask_personal_data,
    standard_field,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_dirty_data,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(candidate):
        return [int(char) for char in candidate if char.isdigit()]

    def is_luhn_valid(candidate):
        weighted = (
            digit << pos % 2
            for pos, digit in enumerate(extract_digits(candidate)[::-1])
        )
        return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 12 <= len(extract_digits(card)) <= 19 and is_luhn_valid(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


FRAGMENTS = "a @ . - + ( é 0 7 00255 256 1.2.3 b.c x@y 4111 0000 ٣".split() + [
    " ",
    "\n",
]


@settings(deadline=None, derandomize=True, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_pii_spans(text)


def test_long_runs_take_linear_time():
    for text in (
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1." * 100_000,
        "+1" + " " * 300_000,
    ):
        assert len(find_pattern_spans(text)) + len(standard_field().spans(text)) < len(
            text
        )


def test_decoding_overlapping_candidates_uses_bounded_memory():
    crf = standard_field()
    numbers = " ".join(map(str, range(100, 500)))
    line = f"{numbers} 202-555-0143"
    tracemalloc.start()
    try:
        last_span = crf.spans(line)[-1]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert last_span == ("phone", len(numbers) + 1, len(line))
    assert peak_bytes < 200 * len(line)


@pytest.mark.parametrize(
    ("text", "entities"),
    [
        ("Please ring (202) 555-0143 today", [("phone", "(202) 555-0143")]),
        ("paid with 1234 5678 9012 3456.", [("card", "1234 5678 9012 3456")]),
        (
            "or ann.lee [at] example [dot] org if so",
            [("email", "ann.lee [at] example [dot] org")],
        ),
        ("We met Dr. Ana Pérez in 2019", [("person", "Ana Pérez")]),
        ("SSN 000-12-3456", [("national_id", "000-12-3456")]),
        (
            "to DE00 1234 5678 9012 3456 78 now",
            [("iban", "DE00 1234 5678 9012 3456 78")],
        ),
        ("host 2001:db8::8a2e:370 is up", [("ip", "2001:db8::8a2e:370")]),
        (f'token = "{"0a1b2c3d" * 5}"', [("secret", "0a1b2c3d" * 5)]),
        (
            "x 202-555-0143 192.0.2.7 y",
            [("phone", "202-555-0143"), ("ip", "192.0.2.7")],
        ),
        ("On 2021-03-14 at 10:15:00 we sold 1,250,000 units for 399.99 each", []),
        (f"see commit {'0a1b2c3d' * 5} of version 2.14.1", []),
    ],
)
def test_crf_predicts_entity_boundaries_and_types(text, entities):
    spans = standard_field().spans(text)
    assert [(kind, text[start:end]) for kind, start, end in spans] == entities


def test_crf_has_high_precision_and_recall_on_held_out_sentences():
    held_out = generate_labelled_sentences(400, seed=1)
    pairs = [
        (set(spans), set(standard_field().spans(text))) for text, spans in held_out
    ]
    true_positives = sum(len(expected & predicted) for expected, predicted in pairs)
    assert true_positives > 0.95 * sum(len(expected) for expected, _ in pairs)
    assert true_positives > 0.95 * sum(len(predicted) for _, predicted in pairs)


def test_decoding_finds_highest_scoring_segmentation():
    crf = standard_field(sentences=30)

    def enumerate_segmentations(run, next_start, prev_label):
        yield crf.transitions[prev_label, 0], []
        for segment in (segment for segment in run if segment.start >= next_start):
            gap_scores = crf.transitions[prev_label, 0] + crf.transitions[0]
            transition_scores = (
                crf.transitions[prev_label]
                if segment.start == next_start
                else gap_scores
            )
            feature_ids = [
                crf.features[name] for name in segment.features if name in crf.features
            ]
            scores = transition_scores + crf.weights[feature_ids].sum(0)
            for label, kind in enumerate(crf.kinds, 1):
                for score, spans in enumerate_segmentations(run, segment.reach, label):
                    yield scores[label] + score, [
                        (kind, segment.start, segment.end),
                        *spans,
                    ]

    for text in (
        "call +1 (202) 555-0143 192.0.2.7",
        "1234 5678 9012",
        "so a @ b.org too",
    ):
        (run,) = find_candidate_runs(text)
        assert crf.spans(text) == max(enumerate_segmentations(run, 0, 0))[1]


def test_crf_learns_new_entity_type_from_labelled_rows(spark):
    rows = [
        (f"badge B-{1000 + n} since {1900 + n}", [("badge", 6, 12)]) for n in range(60)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    crf = fit_span_crf(
        make_df(spark, schema, [*rows, (None, []), ("x", None)]), max_rows=40
    )
    assert crf.spans("since 2024, badge B-7777") == [("badge", 18, 24)]
    assert fit_span_crf(make_df(spark, schema, [])).spans("badge B-7777") == []


def test_detects_and_masks_pii_in_every_row(spark):
    long_text = generate_prose(60_000)
    masked_by_text = {
        "🙂 ann@example.org, 202-555-0143": "🙂 [EMAIL], [PHONE]",
        "192.0.2.1@example.org is both": "[EMAIL] is both",
        f"{long_text} 4111 1111 1111 1111": f"{long_text} [CARD]",
        "nothing in 2024": "nothing in 2024",
    }
    corpus_df = with_dirty_data(documents(spark, [*masked_by_text, *EDGE_CASE_TEXTS]))
    assert collect_sorted_rows(mask_personal_data(corpus_df)) == sort_rows(
        (doc_id, masked_by_text.get(text, text), *rest)
        for doc_id, text, *rest in corpus_df.collect()
    )
    span_rows = collect_sorted_rows(find_personal_data(corpus_df))
    assert len(span_rows) == corpus_df.count()
    assert (0, [("email", 2, 17, True), ("phone", 19, 31, False)]) in span_rows
    assert (1, [("email", 0, 21, True), ("ip", 0, 9, True)]) in span_rows
    assert all(spans == [] for doc_id, spans in span_rows if doc_id and doc_id > 2)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_personal_data(documents(spark, []))) == []
    assert collect_sorted_rows(mask_personal_data(documents(spark, []))) == []


def test_query_returns_all_pattern_spans_and_none_for_plain_text(spark, sample_dir):
    texts_by_id = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        queries.personal_data_spans(spark, sample_dir)
    ):
        text = texts_by_id.pop(doc_id)
        pattern_spans = sorted(reference_pii_spans(text), key=lambda span: span[1])
        serialized_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        ]
        assert counts == [
            [s[0] for s in pattern_spans].count(k)
            for k in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert bool(spans) == bool(pattern_spans or re.search("[0-9a-fA-F]{16}", text))
    assert not texts_by_id
