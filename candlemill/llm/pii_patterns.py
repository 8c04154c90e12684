"""Regex detection of fixed-format PII: email addresses, IPv4 addresses, payment cards and international phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped and is not rescanned.
"""

import re
from collections.abc import Callable, Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The optional trailing groups consume a failed candidate in a single match, which keeps the scan linear in text length.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"[0-9][0-9]*((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return match[1] is not None and all(
        (len(octet), octet) <= (3, "255") for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    digits = _digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: re.Match) -> bool:
    return 8 <= len(_digits(match)) <= 15


# One entry per kind: prefilter characters (a match must contain at least one), regex and validator.
_MATCHERS: tuple[tuple[str, re.Pattern, Callable[[re.Match], bool]], ...] = (
    ("@", _EMAIL, _is_email),
    ("0123456789", _IP, _is_ip),
    ("0123456789", _CARD, _is_card),
    ("+", _PHONE, _is_phone),
)


def find_pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each valid match, in code points, ordered by `PATTERN_KINDS` and then position."""
    for kind, (prefilter_chars, pattern, is_valid) in zip(
        PATTERN_KINDS, _MATCHERS, strict=True
    ):
        if any(char in text for char in prefilter_chars):
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match)
            )
