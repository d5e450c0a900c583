"""Keyword rules for identifying restaurant-style foods, cooking methods and nutrient categories.

Keywords match as substrings, without word boundaries or accent normalisation: 'strawberry' matches 'raw'
and 'oatmeal' matches 'meal'. Null text never matches. A ``lowercase_text`` argument is evaluated many times,
so it should reference a column that is already lowercase.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from larder.functions import vocabulary
from larder.functions.sql import case_when, literal


def contains_any(text: str, keywords: Sequence[str]) -> str:
    """Check whether the text contains any keyword (case-sensitive). The result is never null.

    Keywords are grouped by first letter, so the regex tries few alternatives at each position.
    """
    branches = (
        f"{re.escape(first_char)}(?:{'|'.join(re.escape(word[1:]) for word in words)})"
        for first_char, words in groupby(sorted(keywords), key=lambda word: word[0])
    )
    return f"coalesce({text} RLIKE {literal('|'.join(branches))}, false)"


def find_keywords(lowercase_text: str, keywords: Sequence[str]) -> str:
    """Return the array of keywords found in the text, sorted by code point."""
    matches = (
        f"filter({literal(sorted(keywords))}, word -> contains({lowercase_text}, word))"
    )
    return f"IF({contains_any(lowercase_text, keywords)}, {matches}, array())"


def cooking_method(lowercase_text: str) -> str:
    """Return the highest-precedence cooking method in a description, regardless of its position."""
    rules = (
        (
            " OR ".join(
                f"contains({lowercase_text}, {literal(word)})" for word in words
            ),
            method,
        )
        for method, words in vocabulary.COOKING_METHODS.items()
    )
    return case_when(rules, otherwise=vocabulary.UNKNOWN_METHOD)


def categorize_nutrient(name: str) -> str:
    """Map a nutrient name to its standard category, or null if none matches."""
    return case_when(
        (
            " OR ".join(
                f"lower({name}) LIKE {literal(pattern)}" for pattern in patterns
            ),
            category,
        )
        for category, patterns in vocabulary.NUTRIENT_PATTERNS.items()
    )


def is_servable(description: str) -> str:
    """Check that a description is non-null and has no excluded keyword (ingredients, supplements, etc.)."""
    is_excluded = contains_any(f"lower({description})", vocabulary.EXCLUDED_KEYWORDS)
    return f"({description} IS NOT NULL AND NOT {is_excluded})"


def is_branded(data_type: str) -> str:
    """Check whether the data type denotes a branded (packaged) food."""
    return f"coalesce(contains(lower({data_type}), 'branded'), false)"


def mentions_chain(text: str) -> str:
    """Check whether a description or brand owner mentions a restaurant chain."""
    return contains_any(f"lower({text})", vocabulary.CHAIN_KEYWORDS)


def restaurant_match_reason(description: str, data_type: str) -> str:
    """Return why a servable food is restaurant-style, ignoring its brand owner: 'survey', 'dish', 'chain' or null."""
    return case_when(
        [
            (
                contains_any(f"lower({data_type})", vocabulary.SURVEY_TYPE_KEYWORDS),
                "survey",
            ),
            (contains_any(f"lower({description})", vocabulary.DISH_KEYWORDS), "dish"),
            (f"{is_branded(data_type)} AND {mentions_chain(description)}", "chain"),
        ]
    )
