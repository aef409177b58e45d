"""Regex detection of personal data: email and IPv4 addresses, card and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def is_ipv4(text: str) -> bool:
    return bool(
        re.fullmatch(r"(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){4}", text + ".")
    )


def is_card_number(text: str) -> bool:
    """Return whether `text` has 12 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# Maps each kind to a regex and a validator. The email and IP regexes also consume incomplete
# matches, which the validator rejects. Retrying from each character would take quadratic time.
_RULES = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"[0-9]+(?:(?:\.[0-9]++){3})?"), is_ipv4),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), is_card_number),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, grouped by kind.

    Substrings of a rejected match are not retried.
    """
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _RULES.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
