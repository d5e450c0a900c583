"""Line-level quality filtering: remove lines that fail the rules and reject documents that lose too much text.

Implemented as a single projection of built-in functions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larder.functions.sql import evaluate_once, case_when, literal
from larder.llm.expressions import WORD_PATTERN, let, total

REPEAT_WINDOW_WORDS = 3

# Phrases that mark a short line as site boilerplate rather than content.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "add to cart",
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "lorem ipsum",
    "powered by",
    "privacy policy",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "subscribe to our",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)

_SYMBOL_PATTERN = literal("[#*$%&|<>]")
_NOISE_PATTERN = literal("[#*$%&~^=_!?]")
_MENU_SEPARATOR_PATTERN = literal(" [|>»›·•/] ")
_SENTENCE_END_PATTERN = literal(r"""[.!?:;…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]""")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality checks.

    A line is *navigation* if it has several menu separators, at least one per ``menu_item_chars``. It is
    *boilerplate* if it is short and ``boilerplate_phrases`` cover ``phrase_share`` of it; in the first and last
    ``edge_lines`` (the header and footer), ``edge_phrase_share`` applies instead. It fails on *punctuation* if it has
    no sentence terminator, or if symbols and exclamations make up more than ``max_noise_share`` of it.
    """

    menu_item_chars: int = 30
    short_line_chars: int = 120
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    phrase_share: float = 0.5
    edge_phrase_share: float = 0.3
    edge_lines: int = 2
    max_noise_share: float = 0.12
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50

    def failure(self, line: str, is_at_edge: str = "false") -> str:
        """Build SQL that returns the first rule a line fails, or null if the line is blank or passes."""
        phrases = (
            "|".join(rf"\Q{phrase}\E" for phrase in self.boilerplate_phrases) or "(?!)"
        )
        length = f"length({line})"
        pattern = literal(rf"(?iu)\b(?:{phrases})\b")
        matched_chars = f"{length} - length(regexp_replace({line}, {pattern}, ''))"
        threshold = f"IF({is_at_edge}, {self.edge_phrase_share}, {self.phrase_share}) * {length}"
        rules = [
            (f"NOT {line} RLIKE {WORD_PATTERN}", None),
            (
                f"{_count_matches(line, _MENU_SEPARATOR_PATTERN)} >= greatest(2, {length} / {self.menu_item_chars})",
                "navigation",
            ),
            (
                f"{length} <= {self.short_line_chars} AND {matched_chars} >= {threshold}",
                "boilerplate",
            ),
            (f"NOT {line} RLIKE {_SENTENCE_END_PATTERN}", "punctuation"),
            (
                f"{_count_matches(line, _NOISE_PATTERN)} > greatest(3, {self.max_noise_share} * {length})",
                "punctuation",
            ),
        ]
        return case_when(rules)


def with_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add a ``quality`` struct with full-text metrics, removed line counts, ``clean_text`` and the ``kept`` flag.

    ``base_failed`` marks a text with too few words, or too many in repeated three-word windows. A document
    is ``kept`` unless that flag is set or its failed lines contain more than ``max_lost_share`` of its
    characters. Null text is treated as empty and therefore fails. Texts are never truncated, and rows are
    evaluated independently, regardless of id. Empty input produces empty output.
    """
    rows = documents.selectExpr("struct(*) AS document", "coalesce(text, '') AS text")
    evaluated = rows.selectExpr(
        "document", f"{evaluate_once(_build_quality_expr('text', rules))} AS quality"
    )
    document = col("document").withField("quality", col("quality"))
    return evaluated.select(document.alias("document")).select("document.*")


def clean_documents(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the rules, with all their columns and with failed lines removed from ``text``."""
    accepted = with_quality(
        documents.selectExpr("text", "struct(*) AS whole"), rules
    ).where("quality.kept")
    return accepted.select(
        col("whole").withField("text", col("quality.clean_text")).alias("whole")
    ).select("whole.*")


def _build_quality_expr(text: str, rules: QualityRules) -> str:
    fields = {
        "n_words": "bigint(size(words))",
        "word_chars": "bigint(length(concat_ws('', words)))",
        "n_symbols": f"bigint({_count_matches(text, _SYMBOL_PATTERN)})",
        "n_dup_lines": "bigint(size(worded) - size(array_distinct(worded)))",
        "n_repeat_words": "repeats",
        "base_failed": "base_failed",
        "kept": f"NOT base_failed AND lost <= {rules.max_lost_share}D",
        **{
            f"n_{rule}_lines": f"size(filter(failed, line -> line.failure = '{rule}'))"
            for rule in ("navigation", "boilerplate", "punctuation")
        },
        "lost_share": "lost",
        "clean_text": "array_join(filter(lines, line -> line.failure IS NULL).text, '\\n')",
    }
    failure = rules.failure(
        "line", f"least(number, size(raw_lines) - 1 - number) < {rules.edge_lines}"
    )
    return let(
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})",
        raw_lines=f"split({text}, '\\n')",
        lines=f"transform(raw_lines, (line, number) -> struct(line AS text, {failure} AS failure))",
        failed="filter(lines, line -> line.failure IS NOT NULL)",
        lost=f"length(concat_ws('', failed.text)) / greatest(1, length({text}) - size(lines) + 1)",
        worded=f"filter(lines.text, line -> line RLIKE {WORD_PATTERN})",
        words=f"regexp_extract_all({text}, {WORD_PATTERN}, 0)",
        repeats=_count_repeated_words("words"),
        base_failed=f"size(words) < {rules.min_words} OR 100 * repeats > {rules.max_repeat_percent}L * size(words)",
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by windows occurring more than once.

    Sorting makes equal windows adjacent. Integers sort much faster than strings, so the first pass sorts hashes with
    the position packed into the low 32 bits, and only windows that share a hash are compared as text.
    """
    width = REPEAT_WINDOW_WORDS
    window = ", ".join(f"{words}[at + {offset}]" for offset in range(width))
    window_hashes = f"transform(sequence(0, size({words}) - {width}), at -> hash({window}) * {2**32} + at)"
    window_texts = (
        f"transform(suspects, at -> struct(concat_ws(' ', {window}) AS text, at))"
    )
    covered_count = let(
        total(
            f"transform(starts, (at, rank) -> least({width}, at - get(starts, rank - 1)))"
        ),
        suspects=f"transform({_filter_duplicate_elements(window_hashes, 'shiftright({}, 32)')}, packed -> int(packed & {2**31 - 1}))",
        starts=f"sort_array({_filter_duplicate_elements(window_texts, '{}.text')}.at)",
    )
    return f"IF(size({words}) > {width}, {covered_count}, 0L)"


def _filter_duplicate_elements(array: str, key_template: str) -> str:
    """Build SQL that keeps array elements with a duplicate key. In ``key_template``, ``{}`` stands for the element."""
    current_key, previous_key, next_key = map(
        key_template.format, ("one", "get(sorted, rank - 1)", "get(sorted, rank + 1)")
    )
    duplicates = (
        f"filter(sorted, (one, rank) -> {current_key} IN ({previous_key}, {next_key}))"
    )
    return let(duplicates, sorted=f"sort_array({array})")


def _count_matches(text: str, pattern: str) -> str:
    return f"regexp_count({text}, {pattern})"
