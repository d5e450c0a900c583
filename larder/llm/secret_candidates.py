"""Detect candidate credentials and extract the features that separate real secrets from false positives."""

import math
import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise

# Deliberately permissive: values of any length match, and the random forest filters out false positives. Each group
# name is the rule reported for the finding. A value ends where a URL begins, so no text is scanned twice.
_CANDIDATE_PATTERN = re.compile(
    r"""(?P<private_key>-----BEGIN\ [A-Z ]{0,20}PRIVATE\ KEY-----[\w+/=\s\\]*+(?:-----END\ [A-Z ]{11,31}-----)?)
    | ://[^\s/:@]++:(?P<url_password>[^\s/@]++)@
    | [=:]\ *+["'](?P<quoted_value>(?:[^\s"':]++|:(?!//))++)["']
    | [=:]\ *+(?P<assigned_value>[^\s"'=:/](?:[^\s"'&;,:]++|:(?!//))*+)
    | (?<![\w+/-])(?=[\w+/-]{16})(?P<long_token>.[a-z_+/-]*+[A-Z0-9][\w+/-]*+={0,2}(?![\w"']))""",
    re.ASCII | re.VERBOSE,
)

# Key prefixes of widely used services, taken from their public documentation.
_KEY_PREFIX_PATTERN = re.compile(
    r"-----BEGIN|AIza|A[KS]IA|eyJ|gh[opsu]_|github_pat_|glpat-|hf_|npm_|sk[-_]|xox[abps]-"
)

_PATH_PATTERNS = {
    "in_tests": re.compile(r"test|spec|fixture|mock", re.I),
    "in_docs": re.compile(r"docs?/|example|sample|readme|\.md$|\.rst$", re.I),
    "in_settings": re.compile(
        r"config|setting|secret|credential|\.env|\.ya?ml$|\.ini$|\.properties$|\.pem$",
        re.I,
    ),
    "in_generated": re.compile(r"lock|\.sum$|\.min\.|vendor/|node_modules/", re.I),
}

SECRET_WORDS = frozenset(
    "access apikey auth authorization bearer credential key pass passwd password private pwd secret token".split()
)
HARMLESS_WORDS = frozenset(
    "checksum commit digest etag hash integrity md name order request revision sha trace uuid version".split()
)
PLACEHOLDER_WORDS = frozenset(
    "change dummy example here insert placeholder redacted replace sample test your".split()
)

FEATURES = (
    "length",
    "entropy",
    "class_transitions",
    "sequential_steps",
    "digits",
    "capitals",
    "symbols",
    "hexadecimal",
    "dictionary_coverage",
    "known_prefix",
    "code_punctuation",
    "is_assigned",
    "is_quoted",
    *_PATH_PATTERNS,
    "secret_word_before",
    "harmless_word_before",
    "secret_word_after",
    "harmless_word_after",
)

DICTIONARY_WORD_LENGTHS = range(4, 13)

_CONTEXT_CHARS = 48
_IDENTIFIER_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_ASSIGNMENT_PATTERN = re.compile(r"""[=:] *["']?\Z""")


def find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(rule, start, end)`` for each candidate in the text. Offsets are in code points."""
    pos = 0
    while match := _CANDIDATE_PATTERN.search(text, pos):
        start, pos = match.span(match.lastgroup)
        # A URL is not itself a secret, but its password or a query parameter may be.
        if not text.startswith("://", pos):
            yield match.lastgroup, start, pos


def features(
    path: str, text: str, start: int, end: int, dictionary: Container[str]
) -> list[float]:
    """Compute the feature vector, in ``FEATURES`` order, for the non-empty candidate ``text[start:end]``."""
    value = text[start:end]
    left_context = text[max(0, start - _CONTEXT_CHARS) : start]
    char_classes = [
        "0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-"
        for c in value
    ]
    char_counts = [
        sum(prev != curr for prev, curr in pairwise(char_classes)),
        sum(abs(ord(prev) - ord(curr)) <= 1 for prev, curr in pairwise(value)),
        *(char_classes.count(char_class) for char_class in "0A-"),
        sum(character in "0123456789abcdefABCDEF" for character in value),
        _count_dictionary_chars(value.lower(), dictionary),
    ]
    context_words = _IDENTIFIER_PART_PATTERN.findall(left_context)[
        ::-1
    ], _IDENTIFIER_PART_PATTERN.findall(text[end : end + _CONTEXT_CHARS])
    feature_values = [
        len(value),
        -sum(count * math.log2(count / len(value)) for count in Counter(value).values())
        / len(value),
        *(count / len(value) for count in char_counts),
        bool(_KEY_PREFIX_PATTERN.match(value)),
        sum(map(value.count, "._()[]{}<>%")),
        bool(_ASSIGNMENT_PATTERN.search(left_context)),
        left_context.endswith(("'", '"')),
        *(bool(pattern.search(path)) for pattern in _PATH_PATTERNS.values()),
        *(
            _score_keyword_proximity(words, keywords)
            for words in context_words
            for keywords in (SECRET_WORDS, HARMLESS_WORDS)
        ),
    ]
    return [float(feature) for feature in feature_values]


def _count_dictionary_chars(value: str, dictionary: Container[str]) -> int:
    """Count the characters covered by dictionary words, using greedy longest-match."""
    covered = pos = 0
    while pos < len(value):
        valid_sizes = (
            size for size in DICTIONARY_WORD_LENGTHS if pos + size <= len(value)
        )
        longest = max(
            (size for size in valid_sizes if value[pos : pos + size] in dictionary),
            default=0,
        )
        covered, pos = covered + longest, pos + max(1, longest)
    return covered


def _score_keyword_proximity(words: list[str], keywords: Container[str]) -> float:
    """Return the reciprocal rank of the first keyword in ``words`` (ordered nearest first), or 0 if there is none."""
    return next(
        (1 / rank for rank, word in enumerate(words, 1) if word.lower() in keywords), 0
    )
