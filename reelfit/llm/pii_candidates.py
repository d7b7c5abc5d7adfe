"""PII candidate generation and feature extraction for the span classifier.

Four strict rules produce spans marked ``certain``. The loose patterns favour recall, may overlap,
and leave the final decision to the model. All run in time linear in the text length.
"""

import re
import string
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# A text must match this for any strict rule or loose pattern to match.
PREFILTER_PATTERN = r"[0-9@]|[\[(][aA][tT][\])]|:[A-Fa-f]{0,4}:"

Cues = Mapping[str, Collection[str]]

# Context words that tend to appear near each kind of PII, and near non-PII look-alikes.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "server"),
    "card": ("card", "visa", "amex", "mastercard", "karte", "carte", "tarjeta"),
    "phone": (
        *(
            "phone",
            "telephone",
            "tel",
            "mobile",
            "cell",
            "landline",
            "fax",
            "whatsapp",
            "sms",
        ),
        *(
            "call",
            "dial",
            "ring",
            "reach",
            "telefon",
            "handy",
            "téléphone",
            "teléfono",
            "móvil",
        ),
    ),
    "ssn": ("ssn", "social", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": (
        "token",
        "key",
        "secret",
        "password",
        "passwd",
        "bearer",
        "apikey",
        "auth",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "item",
        "sku",
        "isbn",
        "tracking",
        "serial",
        "ticket",
        "total",
        "price",
    ),
    *(
        "date",
        "time",
        "timestamp",
        "version",
        "build",
        "commit",
        "sha",
        "checksum",
        "hash",
        "uuid",
    ),
    *(
        "population",
        "inhabitants",
        "revenue",
        "budget",
        "part",
        "patent",
        "model",
        "reference",
    ),
    *(
        "dollars",
        "euros",
        "usd",
        "eur",
        "km",
        "kg",
        "bytes",
        "units",
        "views",
        "visitors",
    ),
)

_EMAIL_NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STRICT_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOOSE_PATTERNS = {
    "email": re.compile(
        r"(?<![\w.+-])[\w.+-]{1,64}(?: ?[\[(]at[\])] ?| @ |@)"
        r"[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)\w+)+",
        re.IGNORECASE,
    ),
    "ip": re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?!\w)"),
    "card": re.compile(r"[0-9](?<![0-9]{2})(?:[ .-]?[0-9]){12,18}(?![0-9])"),
    "phone": re.compile(r"[+(0-9](?<![0-9].)(?:[ ()./-]{0,2}[0-9]){6,15}(?![0-9])"),
    "ssn": re.compile(r"[0-9](?<![0-9]{2})[0-9]{2}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    "iban": re.compile(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
    ),
    "secret": re.compile(
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*[0-9])[\w+/-]{20,}={0,2}", re.ASCII
    ),
}
_DIGIT_RUN = re.compile(r"[0-9]+")
_LETTER_RUN = re.compile(r"[^\W_]+")
_DATE = re.compile(
    r"(19|20)\d\d([-/.])\d\d?\2\d\d?(?!\d)|\d\d?([-/.])\d\d?\3(19|20)\d\d(?!\d)"
)
_CLAUSE_END = re.compile(r"[.,;!?|\n]")
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool


def prefilter_texts(texts: pa.Array) -> list[tuple[int, str]]:
    """Return ``(row_index, text)`` for each text that could contain a candidate."""
    binary_texts = texts.cast(pa.large_binary())
    row_indices = pc.indices_nonzero(
        pc.match_substring_regex(binary_texts, PREFILTER_PATTERN)
    )
    decoded = (
        text.decode(errors="replace")
        for text in binary_texts.take(row_indices).to_pylist()
    )
    return list(zip(row_indices.to_pylist(), decoded))


def find_certain_spans(text: str) -> list[Span]:
    spans = list(_find_certain_emails(text))
    for kind, pattern in _STRICT_PATTERNS.items():
        matches = pattern.finditer(text)
        spans += [
            Span(kind, *match.span(), True)
            for match in matches
            if _is_valid_value(kind, match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> list[Span]:
    """Return all certain spans, plus the loose matches they do not fully cover."""
    spans = find_certain_spans(text)
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, pattern in _LOOSE_PATTERNS.items():
        match_ranges = (match.span() for match in pattern.finditer(text))
        spans += [
            Span(kind, start, end, False)
            for start, end in match_ranges
            if 0 in covered[start:end]
        ]
    return spans


def get_context_words(
    text: str, span: Span, n_chars: int
) -> tuple[list[str], list[str]]:
    """Return the lowercased words before and after a span, nearest first."""
    before = text[max(span.start - n_chars, 0) : span.start]
    after = text[span.end : span.end + n_chars]
    return _LETTER_RUN.findall(before.lower())[::-1], _LETTER_RUN.findall(after.lower())


def extract_span_features(text: str, span: Span, cues: Cues = CUES) -> list[float]:
    """Build features from a span's format, adjacent characters and cue words on both sides.

    The right context stops at the end of the clause, as a later cue likely refers to the next value.
    """
    value = text[span.start : span.end]
    digit_runs = _DIGIT_RUN.findall(value) or [""]
    digits = "".join(digit_runs)
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before = _LETTER_RUN.findall(before.lower())[::-1]
    words_after = _LETTER_RUN.findall(_CLAUSE_END.split(after.lower())[0])

    def get_cue_distances(cue_words: Collection[str]) -> list[int]:
        return [
            min(
                [
                    *(
                        distance
                        for distance, word in enumerate(words)
                        if word in cue_words
                    ),
                    _CONTEXT_WORDS,
                ]
            )
            for words in (words_before, words_after)
        ]

    def continues_token(adjacent_chars: str) -> bool:
        return adjacent_chars.lstrip("-./:_,")[:1].isalnum()

    has_valid_checksum = (
        iban_remainder(value) == 1
        if span.kind == "iban"
        else luhn_remainder(digits) == 0
    )
    pii_distances = get_cue_distances(cues[span.kind])
    non_pii_distances = get_cue_distances(NON_PII_CUES)
    features = (
        *(span.kind == kind for kind in PII_KINDS),
        *(value.count(character) for character in " -./:(+@"),
        len(value),
        len(digits),
        len(set(value)),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        len(digit_runs),
        len(digit_runs[0]),
        len(digit_runs[-1]),
        max(map(len, digit_runs)),
        int(digits[:1] or -1),
        has_valid_checksum,
        _DATE.match(value) is not None,
        continues_token(before[:-3:-1]),
        continues_token(after[:2]),
        "=" in before[-4:] or ":" in before[-4:],
        *pii_distances,
        *non_pii_distances,
        min(non_pii_distances) - min(pii_distances),
    )
    return list(map(float, features))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    normalized = iban.replace(" ", "")
    return (
        int(
            "".join(
                str(int(character, 36)) for character in normalized[4:] + normalized[:4]
            )
        )
        % 97
    )


def _find_certain_emails(text: str) -> Iterator[Span]:
    """Scan outwards from each ``@``; a regex starting with the local part takes quadratic time."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_NAME_CHARACTERS)
        )
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end(), True)
        min_start = domain.end() if has_local_part else domain.start() + 1


def _is_valid_value(kind: str, value: str) -> bool:
    digit_runs = _DIGIT_RUN.findall(value)
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in digit_runs
        )
    digits = "".join(digit_runs)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return 8 <= len(digits) <= 15
