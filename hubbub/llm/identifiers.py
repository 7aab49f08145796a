"""Detect email addresses, IP addresses, card numbers and phone numbers in linear time."""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Matches part of every supported identifier, but not ordinary numbers such as years and prices.
PII_PREFILTER_PATTERN = (
    r"@[A-Za-z0-9-]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9](?:[ -]?[0-9]){12}|\+[0-9]"
)

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Mention(NamedTuple):
    """A PII entity in a text. ``start`` and ``end`` are code point offsets."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches of each kind that pass validation. Different kinds may overlap."""
    mentions = list(_find_emails(text))
    for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
        mentions += [
            Mention(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return mentions


def normalize_mention(mention: Mention, text: str) -> str:
    """Return a canonical key for a mention, independent of spacing and case."""
    raw_value = text[mention.start : mention.end]
    return f"{mention.kind}:{_extract_digits(raw_value) if mention.kind in ('card', 'phone') else raw_value.lower()}"


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by scanning backwards from each domain, since matching the local part at every position is quadratic."""
    search_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Mention("email", start, domain.end())
        search_start = domain.end() if start < domain.start() else domain.start() + 1


def _extract_digits(written: str) -> str:
    return _NOT_DIGIT.sub("", written)


def _is_ipv4_address(written: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in written.split(".")
    )


def _is_card_number(written: str) -> bool:
    digits = _extract_digits(written)
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


def _is_phone_number(written: str) -> bool:
    return 9 <= len(_extract_digits(written)) <= 15


_NUMERIC_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card_number),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
