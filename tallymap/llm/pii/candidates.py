"""Candidate span generation and feature extraction for PII detection."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymap.llm.pii.patterns import BASE_KINDS, Span, extract_digits, passes_luhn

KINDS = (*BASE_KINDS, "iban", "national_id", "secret")
CONTEXT_CHARACTERS = 40

# Keywords that typically precede each kind of PII, and keywords that typically precede non-PII values.
CONTEXT_KEYWORDS = {
    "email": "email e-mail mail contact write courriel correo",
    "ip": "ip address host client login adresse",
    "card": "card visa mastercard amex credit payment carte karte tarjeta",
    "phone": "phone tel telephone mobile cell call fax téléphone telefon teléfono",
    "iban": "iban account bank transfer compte konto cuenta",
    "national_id": "ssn social security taxpayer passport",
    "secret": "password passwd pwd token secret key apikey bearer auth passwort contraseña",
}
NON_PII_KEYWORDS = "order invoice isbn version build commit sha checksum uuid serial price total page date ref id item"
# Access key prefixes of some well-known services.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOMAIN = r"(?:[\w-]{1,63}+(?:\.| ?[\[(]dot[\])] ?| dot )){1,4}\w{2,24}"
# Each generator is (kind, cheap prefilter regex, pattern). Secret patterns match the whole value, however long, but
# still run in linear time because they only backtrack over trailing punctuation. All other quantifiers are bounded.
_GENERATORS = [
    (kind, prefilter, re.compile(pattern, re.ASCII))
    for kind, prefilter, pattern in (
        (
            "email",
            r"@|[\[(]at[\])]| dot ",
            rf"(?<![\w.%+-])([\w.%+-]{{1,64}}+{_AT}{_DOMAIN})",
        ),
        (
            "ip",
            r":[0-9A-Fa-f]{0,4}:",
            r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])",
        ),
        (
            "card",
            r"\d{4}",
            r"(?<!\d)(?=(\d{4}(?:[ ._/-]{0,3}\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5})(?!\d))",
        ),
        (
            "phone",
            r"\d\d",
            r"(?<![\w+])([+(]{0,2}\d{1,5}(?:[ ()./-]{0,2}\d){6,13})(?!\d)",
        ),
        (
            "iban",
            r"[A-Z]{2}\d\d",
            r"\b([A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d{1,3})?)\b",
        ),
        ("national_id", r"\d{4}", r"\b(\d{3}[ -]?\d\d[ -]?\d{4})\b"),
        ("secret", r"[=:]", r"""[=:] ?["']?([^\s"']{5,}[^\s"'.,;])"""),
        ("secret", r"\d|[A-Z]{16}|_", r"(?<![\w+-])(?![A-Z]?[a-z-]++\b)([\w+-]{16,}+)"),
    )
]
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_PUNCTUATION = " .-/:_@+([,"


def find_matching_texts(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return the indices of the texts that contain a match for an RE2 pattern."""
    return np.flatnonzero(pc.match_substring_regex(texts, pattern))


def generate_candidates(texts: pa.Array) -> tuple[list[tuple[int, Span]], np.ndarray]:
    """Return all candidates as (text index, span) pairs, and a feature matrix with one row per candidate."""
    strings = texts.to_numpy(zero_copy_only=False)
    candidates = {}
    for kind, prefilter, pattern in _GENERATORS:
        for text_idx in find_matching_texts(texts, prefilter).tolist():
            for match in pattern.finditer(strings[text_idx]):
                for span in _candidate_spans(kind, match):
                    candidates[text_idx, span] = _extract_features(
                        strings[text_idx], span
                    )
    return list(candidates), np.array(list(candidates.values()), np.float32)


def iban_remainder(value: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int(
            "".join(
                str(int(character, 36))
                for character in value[4:] + value[:4]
                if character != " "
            )
        )
        % 97
    )


def _candidate_spans(kind: str, match: re.Match) -> list[Span]:
    """Return the candidate spans for a regex match.

    A phone match may include an adjacent number, so emit every prefix of 7 or more digits that ends a digit group.
    """
    start, end = match.span(1)
    if kind != "phone":
        return [Span(kind, start, end)]
    lengths = [group.end() for group in re.finditer("[0-9]+", match[1])]
    return [
        Span(kind, start, start + length)
        for length in lengths
        if len(extract_digits(match[1][:length])) >= 7
    ]


def _extract_features(text: str, span: Span) -> np.ndarray:
    value = text[span.start : span.end]
    before = text[max(span.start - CONTEXT_CHARACTERS, 0) : span.start]
    after = text[span.end : span.end + 2]
    digits = extract_digits(value)
    group_lens = [len(group) for group in re.findall("[0-9]+", value)] or [0]
    char_classes = [_char_class(character) for character in value]
    preceding_words = re.findall(r"[^\W\d_]+", before.lower())[::-1]

    def keyword_proximity(keywords: frozenset[str]) -> float:
        return max(
            (
                1 / distance
                for distance, word in enumerate(preceding_words, 1)
                if word in keywords
            ),
            default=0,
        )

    format_features = [
        *(span.kind == kind for kind in KINDS),
        *(char_classes.count(class_id) / len(value) for class_id in range(4)),
        *map(value.count, _PUNCTUATION),
        *(
            len(value),
            len(digits),
            len(group_lens),
            group_lens[0],
            group_lens[-1],
            min(group_lens),
            max(group_lens),
        ),
        len(list(groupby(char_classes))) / len(value),
        len(set(value)) / len(value),
        bool(re.fullmatch("[0-9a-f]+", value)),
        value.startswith("0"),
        value.startswith(KEY_PREFIXES),
        len(digits) >= 12 and passes_luhn(digits),
        span.kind == "iban" and iban_remainder(value) == 1,
    ]
    context_features = [
        keyword_proximity(_CONTEXT_KEYWORD_SETS[span.kind]),
        keyword_proximity(_NON_PII_KEYWORD_SET),
        before.rstrip(" \"'").endswith(("=", ":")),
        bool(extract_digits(before[-2:])),
        bool(extract_digits(after)),
    ]
    return np.array(format_features + context_features, np.float32)


def _char_class(character: str) -> int:
    return (
        0
        if character.isdigit()
        else 1 if character.islower() else 2 if character.isupper() else 3
    )
