"""Detect each file's licence from its own notice, falling back to the nearest folder with a licence file.

Notices and licence files are matched to templates by cosine similarity of TF-IDF vectors over unigrams and
bigrams. The vectors are sparse, so dot products are computed with a join on terms, and each distinct notice
is scored only once. Inheritance joins every folder's ancestors to the folders that have a licence file.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from larder.functions.sql import literal, aliased_columns, rows_of
from larder.llm.expressions import let, word_count
from larder.llm.license_templates import TEMPLATES
from larder.llm.tables import join_staged_table, build_document_key
from larder.sources.scratch import staged

MIN_COSINE = 0.5

# A notice with at least this many words is treated as stating a licence's terms rather than just naming it.
_MIN_LICENSE_TERMS_WORDS = 30

# The SPDX value for a licence that was examined but not recognised.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = literal(
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser|lib))?$"
)

# A notice is a run of lines containing these keywords, at most three other lines apart, anywhere in the file.
# Its header also includes the comment lines that follow. Both are scored.
_KEYWORD_PATTERN = (
    r"(?i:licen[sc]|copyright|rights|permission|redistribut|disclaim|endorse|warrant|liab[il]"
    r"|public domain|cc[ -]?(?:by|0)\b)"
)
_KEYWORD_LINE_PATTERN = rf".*?{_KEYWORD_PATTERN}.*+"
_NEXT_KEYWORD_LINE_PATTERN = rf"(?:\n.*+){{0,3}}?\n{_KEYWORD_LINE_PATTERN}"
_NOTICE_PATTERN = literal(
    rf"(?md)^{_KEYWORD_LINE_PATTERN}(?:{_NEXT_KEYWORD_LINE_PATTERN})*+"
)
_HEADER_LINES_PATTERN = rf"(?md)^{_KEYWORD_LINE_PATTERN}(?:\n[ \t]*+(?:[*#;]|//|--).*+|{_NEXT_KEYWORD_LINE_PATTERN})*+"
_HEADER_PATTERN = literal(_HEADER_LINES_PATTERN)

# A section is a header plus everything up to the next header.
_SECTION_PATTERN = literal(
    rf"{_HEADER_LINES_PATTERN}(?:\n(?!{_KEYWORD_LINE_PATTERN}).*+)*+"
)

# Unrelated text lowers a short notice's score, so each header line and sentence with a keyword is also scored alone.
# Next to a grant, "all rights reserved" is boilerplate that on its own would outscore the granted licence.
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++"
_SPLIT_PATTERNS = (r"\n", _SENTENCE_END_PATTERN, rf"\n|{_SENTENCE_END_PATTERN}")
_GRANT_PATTERN = literal(
    r"(?i)licen[sc]|\bpermission\s++(?:is|to)\b|redistribut|public domain|\bcc[ -]?(?:by|0)\b"
)
_RIGHTS_RESERVED_PATTERN = literal(r"(?i)(?:all\s++)?rights\s++reserved")

# A full legal text is far longer than any notice, so its title is scored too. The title may start on any line.
_TITLE_PATTERN = literal(
    r"(?imd)^[ \t#]*+((?:[a-z]++ ){1,5}?licen[sc]e[\s,-]++v(?:ersion)? ?\d[\d.]*+)"
)

# Copyright holders and introductory phrases do not identify the licence, so they are stripped before matching.
_COPYRIGHT_HOLDER_PATTERN = literal(
    r"(?d)(?:copyright|\(c\)|©)(?: \(c\)| ©)? *\d{4}.*?(?=all rights|\. |\n|$)"
)
_GRANT_PREFIX_PATTERN = literal(
    r"(?:this \w+ is )?(?:licen[sc]ed|released|distributed|published|available) under(?: the terms of)?(?: the| a\b)?"
    r"|spdx-license-identifier|(?<=\d)\.0\b|v(?=\d)"
)

# A file matching this pattern declares its own licence, whether or not that licence is recognised.
_EXPLICIT_GRANT_PATTERN = literal(
    r"(?i)\blicen[sc]ed\s++under\b|\b(?:released|distributed|published|available)\s++under\b[^\n]{0,100}?licen[sc]e"
)

# Patterns to split an SPDX tag into licences and strip exceptions and -only/-or-later suffixes.
_SPDX_OPERAND_PATTERN = r"[( ]*+[\w.+-]++[) ]*+"
_SPDX_TAG_PATTERN = literal(
    rf"(?i)spdx-license-identifier:\t*+({_SPDX_OPERAND_PATTERN}(?:(?:AND|OR|WITH)\b{_SPDX_OPERAND_PATTERN})*+)"
)
_SPDX_OPERATOR_PATTERN = literal(r"(?i)(?<=[ )])(?:AND|OR)(?=[ (])")
_SPDX_QUALIFIER_PATTERN = literal(r"(?i) WITH .*|-only|-or-later")

# Words that may be omitted when citing a licence by name. All other words are required.
_OPTIONAL_WORDS = literal(
    ["dedication", "gnu", "international", "license", "universal", "version"]
)


def build_template_table(
    spark: SparkSession, templates: Iterable[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Build a DataFrame with one ``license`` and ``text`` row per template."""
    records = (
        {"license": literal(name), "text": literal(text)} for name, text in templates
    )
    return spark.range(1).selectExpr(rows_of(records))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the ``license`` and its provenance for each input row of ``doc_id``, ``path`` and ``text``.

    ``own_license`` and ``cosine`` describe the best match among the file's notices and, for a licence file, its title
    and full text. ``inherited_license`` comes from the best-matching licence file in the nearest enclosing folder that
    has one, ``inherited_from``. The file's own licence takes precedence. A licence file or explicit grant with no match
    gets ``NOASSERTION``, which overrides licences from parent folders. SPDX tags have the highest priority, and each of
    their licences must match exactly. Multiple licences are joined by OR if all are alternatives, otherwise by AND.

    Text after the first recognised terms in a licence file is assumed to describe bundled works.
    Ties are broken by a licence file's earliest title or section, since its terms may cite other licences, and then by
    licence name. A null text has no notice, and a null path has no folder.
    The full text is searched for notices and titles, and duplicate rows each get the same result.
    Empty input produces an empty DataFrame.
    """
    templates = (
        build_template_table(files.sparkSession) if templates is None else templates
    )
    files = files.selectExpr(
        "doc_id",
        "path",
        "coalesce(text, '') AS text",
        f"path RLIKE {_LICENSE_FILE_PATTERN} AS governs",
    )
    scan_columns = aliased_columns(
        key=build_document_key("path", "text"),
        folder=_parent_folder("path"),
        notices=_candidates(),
    )
    scanned = staged(files.select("doc_id", "path", "governs", *scan_columns))
    notices = scanned.selectExpr("key", "inline(notices)").selectExpr(
        "*",
        "unhex(md5(text)) AS notice",
        f"{word_count('text')} >= {_MIN_LICENSE_TERMS_WORDS} AS states_terms",
    )
    operands = _extract_spdx_operands(notices)
    texts = (
        notices.select("notice", "text")
        .union(operands.select("notice", "text"))
        .distinct()
    )
    matches = staged(
        match_templates(texts, templates, whole_names=True).where(
            f"cosine >= {min_cosine}"
        )
    )
    spdx_licenses = _resolve_spdx_tags(
        join_staged_table(operands, matches, "notice", how="left")
    ).selectExpr("*", "0 AS rank")
    notice_licenses = _select_file_license(
        join_staged_table(notices.drop("text"), matches, "notice")
    ).selectExpr("*", "1 AS rank")
    top_rank_aggs = aliased_columns(
        license="min_by(license, rank)", cosine="min_by(cosine, rank)"
    )
    own_licenses = staged(
        spdx_licenses.union(notice_licenses).groupBy("key").agg(*top_rank_aggs)
    )
    has_own_license = f"governs OR exists(notices, notice -> notice.text RLIKE {_EXPLICIT_GRANT_PATTERN}) AS has_own"
    classified_files = staged(
        join_staged_table(
            scanned.selectExpr("* EXCEPT (notices)", has_own_license),
            own_licenses,
            "key",
            how="left",
        ).selectExpr(
            "* EXCEPT (license)",
            f"coalesce(license, IF(has_own, '{UNRECOGNISED}', NULL)) AS license",
        )
    )
    return join_staged_table(
        classified_files,
        _resolve_inherited_licenses(classified_files),
        "folder",
        how="left",
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(license, inherited_license) AS license",
        "license AS own_license",
        "cosine",
        "inherited_license",
        "inherited_from",
    )


def match_templates(
    notices: DataFrame, templates: DataFrame, whole_names: bool = False
) -> DataFrame:
    """Return the best template's ``license`` and ``cosine`` for each ``notice`` that shares a term with a template.

    IDF is computed over the templates only, so a file's score does not depend on other files.
    Licence names differ by only a word or two, so with ``whole_names`` a short template matches only if the notice's
    ``text`` contains all of its required words.
    """
    templates = (
        templates.select("license", "text")
        .dropna()
        .distinct()
        .selectExpr("*", "xxhash64(text) AS template")
    )
    template_count = templates.count()
    template_terms = staged(_compute_term_frequencies(templates, "license", "template"))
    doc_frequencies = staged(template_terms.groupBy("term").count())
    weight = f"frequency * (1 + ln({1 + template_count} / (1 + coalesce(count, 0))))"
    norm = f"sqrt(sum(pow({weight}, 2)) OVER (PARTITION BY {{}}))"
    template_window = "OVER (PARTITION BY license, template)"
    is_name_template = (
        f"{whole_names} AND count(*) {template_window} < {_MIN_LICENSE_TERMS_WORDS}"
    )
    is_required_word = f"{is_name_template} AND NOT contains(term, ' ') AND NOT array_contains({_OPTIONAL_WORDS}, term)"
    postings = staged(
        template_terms.join(doc_frequencies, "term")
        .selectExpr(
            "*",
            f"{weight} / {norm.format('license, template')} AS template_weight",
            f"{is_required_word} AS tells",
        )
        .selectExpr(
            "* EXCEPT (frequency, count)",
            f"count_if(tells) {template_window} AS telling_words",
        )
    )
    vectors = join_staged_table(
        _compute_term_frequencies(notices, "notice"),
        doc_frequencies,
        "term",
        how="left",
    ).selectExpr("notice", "term", f"{weight} / {norm.format('notice')} AS weight")
    score_aggs = aliased_columns(
        cosine="round(sum(weight * template_weight), 9)",
        is_whole="count_if(tells) = max(telling_words)",
    )
    scored = (
        join_staged_table(vectors, postings, "term")
        .groupBy("notice", "license", "template")
        .agg(*score_aggs)
    )
    return _select_best_match(scored.where("is_whole"), "notice")


def _extract_spdx_operands(notices: DataFrame) -> DataFrame:
    """Extract each licence in each SPDX ``expression`` of a file as a separate notice."""
    return (
        notices.where("section = 0")
        .selectExpr(
            "key",
            f"explode(regexp_extract_all(text, {_SPDX_TAG_PATTERN})) AS expression",
        )
        .selectExpr(
            "key",
            "trim(expression) AS expression",
            f"explode(split(expression, {_SPDX_OPERATOR_PATTERN})) AS operand",
        )
        .selectExpr(
            "key",
            "expression",
            f"regexp_replace(operand, {_SPDX_QUALIFIER_PATTERN}, '') AS text",
        )
        .selectExpr("*", "unhex(md5(text)) AS notice")
    )


def _resolve_spdx_tags(operands: DataFrame) -> DataFrame:
    """Combine the SPDX operand matches into one licence expression per ``key``."""
    is_disjunction = "min(expression) = max(expression) AND NOT any(expression RLIKE '(?i)[ )]AND[ (]')"
    combined = f"array_join(sort_array(collect_set(license)), IF({is_disjunction}, ' OR ', ' AND '))"
    license_aggs = aliased_columns(
        license=f"IF(every(cosine <=> 1), {combined}, '{UNRECOGNISED}')",
        cosine="min(coalesce(cosine, 0))",
    )
    return operands.groupBy("key").agg(*license_aggs)


def _candidates() -> str:
    """Build SQL for a file's array of candidate texts, with ``section`` and ``title`` numbered in licence files."""
    format_candidate = (
        "struct({} AS text, {} AS section, {} AS untitled, {} AS title)".format
    )
    candidate_struct = format_candidate(
        "found",
        "IF(governs, number, 0)",
        "at >= size(titles)",
        "least(at, size(titles))",
    )
    header_candidates = let(
        f"transform(array_distinct(concat(titles, array(header), notices, pieces)), (found, at) -> {candidate_struct})",
        titles=f"IF(governs, array_distinct(regexp_extract_all(sections[number], {_TITLE_PATTERN})), array())",
        notices=f"regexp_extract_all(header, {_NOTICE_PATTERN}, 0)",
        pieces=_extract_keyword_segments("header"),
    )
    return let(
        f"concat(flatten(transform(headers, (header, number) -> {header_candidates})), as_a_whole)",
        as_a_whole=f"IF(governs, array({format_candidate('text', 0, 'true', 0)}), array())",
        headers=f"regexp_extract_all(text, {_HEADER_PATTERN}, 0)",
        sections=f"IF(governs, regexp_extract_all(text, {_SECTION_PATTERN}, 0), array())",
    )


def _extract_keyword_segments(header: str) -> str:
    """Build SQL for an array of the header's lines, sentences and per-line sentences that contain a keyword."""
    split_exprs = ", ".join(
        f"split(wording, {literal(pattern)})" for pattern in _SPLIT_PATTERNS
    )
    return let(
        f"filter(array_distinct(concat({split_exprs})), piece -> piece RLIKE {literal(_KEYWORD_PATTERN)})",
        wording=f"IF({header} RLIKE {_GRANT_PATTERN}, regexp_replace({header}, {_RIGHTS_RESERVED_PATTERN}, ''), {header})",
    )


def _compute_term_frequencies(texts: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per text and ``term`` with its log-scaled ``frequency``, partitioned by ``id_columns``."""
    normalized_text = f"regexp_replace(regexp_replace(lower(text), {_COPYRIGHT_HOLDER_PATTERN}, ' '), {_GRANT_PREFIX_PATTERN}, ' ')"
    terms = let(
        "concat(words, array_compact(transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))))",
        words=f"regexp_extract_all(replace({normalized_text}, 'licence', 'license'), '[a-z]+|[0-9]+', 0)",
    )
    return (
        texts.repartition(*id_columns)
        .selectExpr(*id_columns, f"explode({terms}) AS term")
        .groupBy(*id_columns, "term")
        .agg(*aliased_columns(frequency="1 + ln(count(*))"))
    )


def _select_file_license(matches: DataFrame) -> DataFrame:
    """Select the best match per ``key``, ignoring sections after the first one that states a licence's terms."""
    section_aggs = aliased_columns(
        best="min(struct(-cosine AS distance, untitled, section, title, license, cosine))",
        terms_section="min(IF(states_terms, section, NULL))",
    )
    return (
        matches.groupBy("key", "section")
        .agg(*section_aggs)
        .selectExpr("*", "min(terms_section) OVER (PARTITION BY key) AS first_terms")
        .where("first_terms IS NULL OR section <= first_terms")
        .groupBy("key")
        .agg(*aliased_columns(best="min(best)"))
        .select("key", "best.license", "best.cosine")
    )


def _select_best_match(matches: DataFrame, group_key: str) -> DataFrame:
    best_match_aggs = aliased_columns(
        best="min(struct(-coalesce(cosine, 0) AS distance, license, cosine))"
    )
    return (
        matches.groupBy(group_key)
        .agg(*best_match_aggs)
        .select(group_key, "best.license", "best.cosine")
    )


def _parent_folder(path: str) -> str:
    """Build SQL for a file's parent folder as an absolute path with a trailing slash, e.g. ``/`` or ``/a/b/``."""
    return (
        f"regexp_replace(regexp_extract(concat('/', {path}), '(?s).*/', 0), '/+', '/')"
    )


def _resolve_inherited_licenses(classified_files: DataFrame) -> DataFrame:
    """Map each folder that contains files to its nearest licensed ancestor, including itself, if there is one."""
    licensed_folders = staged(
        _select_best_match(classified_files.where("governs"), "folder").selectExpr(
            "folder AS ancestor", "license"
        )
    )
    ancestors = "transform(sequence(1, regexp_count(folder, '/')), depth -> substring_index(folder, '/', depth) || '/')"
    folder_ancestors = staged(classified_files.select("folder").distinct()).selectExpr(
        "folder", f"explode({ancestors}) AS ancestor"
    )
    return staged(
        join_staged_table(folder_ancestors, licensed_folders, "ancestor")
        .groupBy("folder")
        .agg(
            *aliased_columns(
                nearest="max(struct(length(ancestor) AS depth, license, ancestor))"
            )
        )
        .selectExpr(
            "folder",
            "nearest.license AS inherited_license",
            "nearest.ancestor AS inherited_from",
        )
    )
