"""PII parsers that expand an anchor match into a full identifier and validate it.

Each parser takes the text, the anchor's start and end offsets, and ``floor``, the minimum start
offset of a match. It returns None if the pattern does not match. Candidates that fail validation
are still returned, so that the scanner skips past them instead of matching their substrings.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Candidate(NamedTuple):
    """The offsets of a candidate match and whether it passed validation."""

    start: int
    end: int
    is_valid: bool = True


AnchorExpander = Callable[[str, int, int, int], Candidate | None]


@dataclass(frozen=True)
class Parser:
    """A PII type, its anchor strings, and the function that expands an anchor into a candidate."""

    kind: str
    anchors: Collection[str]
    expand: AnchorExpander


_DIGITS = frozenset(string.digits)
_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
# Luhn checksum lookup table: the digit sum of each doubled digit.
_LUHN_DOUBLES = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OCTETS_PATTERN = re.compile(r"(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS_PATTERN = re.compile(r"[0-9A-Fa-f:]*+")
_CREDENTIALS_PATTERN = re.compile(r"([^\s/:@]{1,128}+:[^\s/@]{1,256}+)@")
_LOCAL_PHONE_PATTERN = re.compile(r"\s?(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![0-9])")
# Text allowed between a context keyword and its value: "IBAN: ", "account no. ", 'token = "'.
_LABEL_PATTERN = r"(?i:\s?(?:number|nummer|num|no|nr|id)\b\.?)?(?: is)?[\s:#=]{1,4}"
_IBAN_PATTERN = re.compile(
    _LABEL_PATTERN + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
_ACCOUNT_PATTERN = re.compile(_LABEL_PATTERN + r"([A-Z]{0,3}[0-9](?:-?[0-9]){5,19})\b")
_SSN_PATTERN = re.compile(
    _LABEL_PATTERN + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
)
_SECRET_PATTERN = re.compile(
    r"""["']?\s{0,3}[:=]\s{0,3}["']?([\w+/=!@#$%^&*~-]{8,})""", re.ASCII
)
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: [A-Z][\w'-]{0,24}){1,3} \Z"
)
_MAX_STREET_PREFIX_LENGTH = 90


def _extend_left(
    text: str, start: int, floor: int, allowed_chars: Collection[str]
) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _parse_email(text: str, start: int, end: int, floor: int) -> Candidate | None:
    span_start = _extend_left(text, start, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN_PATTERN.match(text, end)
    return (
        Candidate(span_start, domain.end()) if domain and span_start < start else None
    )


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> Candidate | None:
    match = _OCTETS_PATTERN.match(text, start)
    if not match or (span_start := _extend_left(text, start, floor, _DIGITS)) == start:
        return None
    octets = (octet.lstrip("0") for octet in text[span_start : match.end()].split("."))
    return Candidate(
        span_start,
        match.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_card(text: str, start: int, end: int, floor: int) -> Candidate | None:
    if not (match := _CARD_PATTERN.match(text, start)):
        return None
    digits = _extract_digits(match[0])
    checksum = sum(digits[::-2]) + sum(_LUHN_DOUBLES[digit] for digit in digits[-2::-2])
    return Candidate(start, match.end(), 16 <= len(digits) <= 19 and checksum % 10 == 0)


def _parse_phone(text: str, start: int, end: int, floor: int) -> Candidate | None:
    match = _PHONE_PATTERN.match(text, start)
    return match and Candidate(
        start, match.end(), 8 <= len(_extract_digits(match[0])) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> Candidate:
    span_start = _extend_left(text, start, floor, _IPV6_CHARS)
    span_end = _HEX_GROUPS_PATTERN.match(text, end).end()
    is_delimited = not (
        text[span_start - 1 : span_start].isalnum()
        or text[span_end : span_end + 1].isalnum()
    )
    group_count = sum(map(bool, text[span_start:span_end].split(":")))
    return Candidate(
        span_start,
        span_end,
        is_delimited and group_count >= 3 and _is_ipv6(text[span_start:span_end]),
    )


def _is_ipv6(candidate: str) -> bool:
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return False
    return True


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = _CREDENTIALS_PATTERN.match(text, end)
    return match and Candidate(*match.span(1))


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> Candidate | None:
    match = _STREET_PREFIX_PATTERN.search(
        text, max(start - _MAX_STREET_PREFIX_LENGTH, floor), start
    )
    return match and Candidate(match.start(), end, not text[end : end + 1].isalpha())


def _make_cue_parser(
    value: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> AnchorExpander:
    """Build a parser for the value after a context keyword. The keyword must start a word."""

    def expand(text: str, start: int, end: int, floor: int) -> Candidate | None:
        match = None if text[start - 1 : start].isalpha() else value.match(text, end)
        return match and Candidate(*match.span(1), is_valid(match[1]))

    return expand


def _is_iban(value: str) -> bool:
    normalized = value.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
        == 1
    )


def _is_phone_number(value: str) -> bool:
    return 7 <= len(_extract_digits(value)) <= 15


def _is_secret(value: str) -> bool:
    return not _DIGITS.isdisjoint(value)


def _case_variants(cues: Iterable[str]) -> set[str]:
    case_converters = (str.lower, str.capitalize, str.title, str.upper)
    return {convert(cue) for cue in cues for convert in case_converters}


# Context keywords (cues) used as anchors for each PII type.
_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "postgres://",
    "mysql://",
    "mongodb://",
)
_PHONE_CUES = ("tel:", "tel.", "phone:", "telephone:", "mobile:", "fax:")
_ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta", "passport")
_SOCIAL_SECURITY_CUES = ("ssn", "social security")
_SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)
_STREET_TYPES = ("Street", "Avenue", "Boulevard", "Road", "Lane", "Drive")

PARSERS = (
    Parser("email", ["@"], _parse_email),
    Parser("ip", [f".{digit}" for digit in string.digits], _parse_ipv4),
    Parser("card", string.digits, _parse_card),
    Parser("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
    Parser("ipv6", [f":{digit}" for digit in string.hexdigits], _parse_ipv6),
    Parser("login", _case_variants(_SCHEMES), _parse_url_credentials),
    Parser(
        "tel",
        _case_variants(_PHONE_CUES),
        _make_cue_parser(_LOCAL_PHONE_PATTERN, _is_phone_number),
    ),
    Parser(
        "iban",
        _case_variants(["iban", *_ACCOUNT_CUES]),
        _make_cue_parser(_IBAN_PATTERN, _is_iban),
    ),
    Parser(
        "account", _case_variants(_ACCOUNT_CUES), _make_cue_parser(_ACCOUNT_PATTERN)
    ),
    Parser(
        "ssn", _case_variants(_SOCIAL_SECURITY_CUES), _make_cue_parser(_SSN_PATTERN)
    ),
    Parser(
        "secret",
        _case_variants(_SECRET_CUES),
        _make_cue_parser(_SECRET_PATTERN, _is_secret),
    ),
    Parser("address", _STREET_TYPES, _parse_street_address),
)
KINDS = tuple(parser.kind for parser in PARSERS)
# PII types defined by a fixed pattern, regardless of the surrounding context.
BASE_KINDS = KINDS[:4]
