"""Candidate generation and span-level feature extraction for personal data detection."""

import re
import string
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from footfall.llm.personal_data.patterns import extract_digits, is_card_number, is_ipv4

# Maximum entity length in tokens. Entities never span lines.
MAX_TOKENS = 12
# Tokens of left context used for features. The right context is one token.
_CONTEXT_TOKENS = 4

# Titles and salutations that may precede a person's name.
_TITLES = (
    "Mr|Mrs|Ms|Miss|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra"
)
_NAME_CUE = rf"(?:{_TITLES})\.? |[Nn]ame is |[Nn]ame: "
_AT_SIGN = r"@|[\[(] ?(?:at|AT) ?[\])]"
# Prefilter: every candidate contains or follows a match. It behaves the same in Java and Python.
# The lookahead on the first character avoids trying every alternative at most positions.
EVIDENCE_PATTERN = rf"(?=[0-9@(\[A-Zn])(?:[0-9]|{_AT_SIGN}|{_NAME_CUE})"

_EVIDENCE = re.compile(EVIDENCE_PATTERN)
_AFTER_NAME_CUE = re.compile(rf"\b(?:{_NAME_CUE})\Z")
_HAS_AT_SIGN = re.compile(_AT_SIGN)
_HAS_DIGIT = re.compile("[0-9]")
_TOKEN = re.compile(
    r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b|\w+(?:[-.@%+]\w+)*+|\S"
)
_MIN_DIGITS = 4
_SHAPES = str.maketrans(
    string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "9" * 10
)


class Segment(NamedTuple):
    start: int
    end: int
    # Start offset of the next token, used to detect adjacent segments.
    reach: int
    features: list[str]


def find_candidates(text: str) -> Iterator[Segment]:
    """Yield the candidate segments in `text`, ordered by start and then by end.

    A candidate is a number with at least four digits, words around an at sign, or capitalised words
    after a title. All other text is always labelled as non-entity.
    """
    offset = 0
    for line in text.split("\n"):
        if _EVIDENCE.search(line):
            yield from _iter_line_segments(
                _TOKEN.finditer(text, offset, offset + len(line))
            )
        offset += len(line) + 1


def find_candidate_runs(text: str) -> Iterator[list[Segment]]:
    """Group overlapping or adjacent candidates into runs, each an independent training sample."""
    run, run_end = [], 0
    for segment in find_candidates(text):
        if run and segment.start > run_end:
            yield run
            run = []
        run.append(segment)
        run_end = max(run_end, segment.reach)
    if run:
        yield run


def _iter_line_segments(line_tokens: Iterator[re.Match]) -> Iterator[Segment]:
    """Yield a line's candidates, buffering only the sliding window of tokens that features need."""
    window = list(islice(line_tokens, MAX_TOKENS + 1))
    first = 0
    while first < len(window):
        for last in sorted(set(_candidate_ends(window, first))):
            end = window[last].end()
            next_start = window[last + 1].start() if last + 1 < len(window) else end
            yield Segment(
                window[first].start(),
                end,
                next_start,
                _extract_features(window, first, last),
            )
        window.extend(islice(line_tokens, 1))
        if first < _CONTEXT_TOKENS:
            first += 1
        else:
            del window[0]


def _candidate_ends(tokens: list[re.Match], first: int) -> Iterator[int]:
    """Yield the possible last-token indices for a candidate that starts at index `first`."""
    text = tokens[first].string
    start = tokens[first].start()
    first_token = tokens[first][0]
    end_indices = range(first, min(first + MAX_TOKENS, len(tokens)))
    if first_token in "+(" or _HAS_DIGIT.search(first_token):
        n_digits = 0
        for last in end_indices:
            n_digits += (n_token_digits := len(extract_digits(tokens[last][0])))
            if n_token_digits and n_digits >= _MIN_DIGITS:
                yield last
            elif not n_token_digits and tokens[last][0].islower():
                break
    if not first_token[0].isalnum():
        return
    if at_sign := _HAS_AT_SIGN.search(text, start, tokens[end_indices[:4][-1]].end()):
        word_indices = (last for last in end_indices if tokens[last][0][-1].isalpha())
        yield from (last for last in word_indices if tokens[last].end() > at_sign.end())
    if first_token[0].isupper() and _AFTER_NAME_CUE.search(
        text, max(start - 10, 0), start
    ):
        for last in end_indices[:3]:
            if not tokens[last][0][0].isupper():
                break
            yield last


def _extract_features(tokens: list[re.Match], first: int, last: int) -> list[str]:
    text = tokens[first].string
    start = tokens[first].start()
    end = tokens[last].end()
    span = text[start:end]
    short_shape = _short_word_shape(span)
    n_digits = len(extract_digits(span))
    prev_tokens = [
        token[0] for token in tokens[max(first - _CONTEXT_TOKENS, 0) : first]
    ]
    next_token = tokens[last + 1][0] if last + 1 < len(tokens) else ""
    cues = [word.lower() for word in prev_tokens if word[0].isalpha()][-2:]
    shape_chars = "".join(sorted(set(short_shape)))
    # Generated keys alternate between letters and digits far more often than ordinary identifiers.
    alternation_bucket = min(len(re.findall("(?=[aA]9|9[aA])", short_shape)) // 3, 3)
    return [
        "bias",
        f"outline={short_shape}",
        f"shape={span.translate(_SHAPES)}",
        f"marks={shape_chars}",
        f"digits={min(n_digits, 24)} marks={shape_chars}",
        f"tokens={last - first + 1} changes={alternation_bucket} length={min(len(span) // 8, 5)}",
        f"opening={span[:1]} digits={min(n_digits, 24)}",
        f"first={_short_word_shape(tokens[first][0])} last={_short_word_shape(tokens[last][0])}",
        f"luhn={is_card_number(span)} marks={shape_chars}",
        f"ipv4={is_ipv4(span)}",
        f"before={_short_word_shape(prev_tokens[-1]) if prev_tokens else ''}",
        f"after={_short_word_shape(next_token)}",
        *{f"cue={part}" for word in cues for part in word.split("_")},
    ]


def _short_word_shape(text: str) -> str:
    """Collapse runs of lowercase letters, uppercase letters and digits to `a`, `A` and `9`."""
    shape = re.sub(r"[^\W\dA_]", "a", text.translate(_SHAPES))
    return re.sub(r"([aA9])\1+", r"\1", shape)
