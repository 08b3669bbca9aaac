"""Candidate span generation and feature extraction for PII detection."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "national_id", "iban")

# Context words that precede PII, words that precede non-PII numbers, and units that follow those.
PERSONAL_CUES = frozenset(
    """account address amex call card cell client contact credit debit e-mail email fax host iban ip
    login mail mastercard mobile phone reach security ssn tel telefon telephone téléphone teléfono
    visa whatsapp write""".split()
)
NEUTRAL_CUES = frozenset(
    """amount article barcode build chapter date doi ean firmware hash install invoice isbn item
    order package part patent population price ref release score section serial sku ticket
    timestamp total tracking version""".split()
)
UNITS = frozenset(
    "bytes dollars eur euros kg km ms people points rows units usd views".split()
)

# The first two patterns consume a failed run as a match without group 1, keeping them linear-time.
_CERTAIN_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}

_AT = r"(?: ?@ ?| ?[\[({](?:at|AT)[\])}] ?| at | AT )"
_SPELLED_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| dot | DOT )"
_DOMAIN = re.compile(
    rf"{_AT}[\w-]{{1,63}}(?:(?:\.|{_SPELLED_DOT})[\w-]{{1,63}}){{1,5}}"
)
_MAILBOX = re.compile(rf"(?<![\w.%+-])[\w.%+-]+(?:{_SPELLED_DOT}[\w%+-]+)?\Z")
_DIGIT_GROUP = re.compile(
    r"[+(]?(?P<digits>[0-9]++)(?=(?P<joint>\)? ?[./-]? ?)[+(]?[0-9]|)"
)
_FULL_SPAN_PATTERNS = {
    "ip": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}\b"
    ),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
}
_YEAR = r"(?:19|20)\d\d"
_DATE = re.compile(
    rf"\b{_YEAR}([./-])[01]\d\1[0-3]\d|\b[0-3]?\d([./-])[0-3]?\d\2{_YEAR}"
)
_WORD = re.compile(r"[^\W\d_][\w-]*")
_MAX_DIGIT_GROUPS = 7
_MAX_MAILBOX_LENGTH = 96
_CONTEXT_CHARS = 40

# Prefilter pattern: matches every text that contains a rule match or a candidate.
CANDIDATE_HINT = (
    rf"@|[\[({{](?:at|AT)[\])}}]|{_SPELLED_DOT}| (?:at|AT) [^\s.]+\.[\pL\pN_-]"
    r"|[0-9](?:[ ().+/-]*[0-9]){3}|:[0-9A-Fa-f]{0,4}:|[A-Z]{2}[0-9]{2}"
)


class Candidate(NamedTuple):
    """A potential PII span: its kind and its code point offsets."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for card numbers."""
    terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(term - 9 * (term > 9) for term in terms) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(re.sub(r"\b0+(?=[0-9])", "", value))
    except ValueError:
        return False
    return True


def _is_well_formed(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "ip":
            return _is_ip(value)
        case "card":
            return 12 <= len(digits) <= 19 and passes_luhn(digits)
        case "phone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "national_id":
            return "001" <= digits[:3] < "900"
    return "@" in value


def find_certain_spans(text: str) -> list[Candidate]:
    """Return spans that are PII by format alone: per kind, the leftmost matches that validate."""
    return [
        Candidate(kind, *match.span())
        for kind, pattern in _CERTAIN_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and _is_well_formed(kind, match[0])
    ]


def _find_email_candidates(text: str) -> Iterator[Candidate]:
    """Yield email addresses, including obfuscated ones with the '@' or dots spelled out."""
    for domain in _DOMAIN.finditer(text):
        if mailbox := _MAILBOX.search(
            text, max(domain.start() - _MAX_MAILBOX_LENGTH, 0), domain.start()
        ):
            yield Candidate("email", mailbox.start(), domain.end())


def _find_number_candidates(text: str) -> Iterator[Candidate]:
    """Yield each run of adjacent digit groups whose lengths fit a numeric PII kind.

    At least one boundary must differ from the internal separators, which excludes runs in the
    middle of a numeric table.
    """
    groups: list[re.Match] = []
    separators: list[str | None] = [None]
    for last in _DIGIT_GROUP.finditer(text):
        if separators[-1] is None:
            groups, separators = [], [None]
        groups = [*groups[1 - _MAX_DIGIT_GROUPS :], last]
        separators = [*separators[-_MAX_DIGIT_GROUPS:], last["joint"]]
        for first_index, first in enumerate(groups):
            leading_sep, *inner_seps, trailing_sep = separators[first_index:]
            if leading_sep in inner_seps and trailing_sep in inner_seps:
                continue
            lengths = [len(group["digits"]) for group in groups[first_index:]]
            span = first.start(), last.end()
            if len(lengths) == 4 and max(lengths) <= 3 and text.count(".", *span) == 3:
                yield Candidate("ip", *span)
            elif lengths == [3, 2, 4]:
                yield Candidate("national_id", *span)
            elif 14 <= sum(lengths) <= 19 and first[0][0] not in "+(0":
                yield Candidate("card", *span)
            elif 7 <= sum(lengths) <= 15:
                yield Candidate("phone", *span)


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate PII spans. They may overlap, and most are false positives."""
    pattern_matches = (
        Candidate(kind, *match.span())
        for kind, pattern in _FULL_SPAN_PATTERNS.items()
        for match in pattern.finditer(text)
    )
    return [
        *_find_email_candidates(text),
        *_find_number_candidates(text),
        *pattern_matches,
    ]


def _boundary_features(context: str) -> list[int]:
    """Extract features from the characters on one side of a span, ordered nearest first."""
    adjacent = context[:1]
    after_separator = context[:3].lstrip(" ().,:/-")[:1]
    return [
        adjacent.isalnum() or adjacent == "_",
        adjacent in tuple("$€£#%=@"),
        adjacent in tuple("./-:") and context[1:2].isalnum(),
        after_separator.isdigit(),
    ]


def _cue_proximity(words: list[str], cues: frozenset[str]) -> int:
    return next(
        (4 - distance for distance, word in enumerate(words[:4]) if word in cues), 0
    )


def features(text: str, candidate: Candidate) -> list[int]:
    """Return small integer features describing a candidate's format and context."""
    kind, start, end = candidate
    value = text[start:end]
    before = text[max(start - _CONTEXT_CHARS, 0) : start]
    after = text[end : end + _CONTEXT_CHARS]
    groups = re.findall("[0-9]+", value) or ["0"]
    lengths = [len(group) for group in groups]
    words_before = _WORD.findall(before.lower())[::-1]
    words_after = _WORD.findall(after.lower())
    pii_score, neutral_score = (
        _cue_proximity(words_before, cues) for cues in (PERSONAL_CUES, NEUTRAL_CUES)
    )
    return [
        *(kind == known_kind for known_kind in KINDS),
        _is_well_formed(kind, value),
        bool(_DATE.search(value)),
        *(len(value), sum(lengths), len(lengths), sum(map(str.isalpha, value))),
        *(lengths[0], lengths[-1], min(lengths), max(lengths), int(groups[0][0])),
        *(
            value.lower().count(sep)
            for sep in (" ", "-", ".", "/", ":", "@", " at ", "dot")
        ),
        *(
            value[0] == "+",
            value[-2:].isalpha(),
            "(" in value,
            ("(" in value) != (")" in value),
        ),
        *_boundary_features(before[::-1]),
        *_boundary_features(after),
        *(
            pii_score,
            neutral_score,
            pii_score > neutral_score,
            _cue_proximity(words_after, UNITS),
        ),
        sum(map(str.isdigit, before[-16:] + after[:16])),
    ]
