"""Brute-force DuckDB reference SQL for the corpus queries that have exact results."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Reference query for the leading columns of ``assess_document_quality``.
QUALITY_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN}) AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeats FROM repeated, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Reference query for the leading columns of ``compute_benchmark_overlap``.
BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
        least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), windows AS (
    SELECT item, unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM items
), places AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS place,
        unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS run
    FROM texts, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS place FROM places JOIN windows USING (run)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]
    ) AS shingles, len(shingles) AS n_shingles
    FROM texts
), held AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Reference query for ``compute_periodic_run_digests``. A run is a span of consecutive positions whose words repeat
# at a fixed offset. If several periods produce the same span, the smallest is used.
PERIODIC_RUNS = f"""
WITH places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place, len(words) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM documents)
), echoes AS (
    SELECT doc_id, one.place, other.place - one.place AS period,
        one.place - row_number() OVER (PARTITION BY doc_id, period ORDER BY one.place) AS stretch
    FROM places one JOIN places other USING (doc_id, word) WHERE period BETWEEN 1 AND one.n // 4
), stretches AS (
    SELECT doc_id, min(place) AS start, count(*) + period AS length, period
    FROM echoes GROUP BY doc_id, period, stretch HAVING length >= greatest(6, 4 * period)
), runs AS (
    SELECT doc_id, start, length, min(period) AS period FROM stretches GROUP BY ALL
), dropped AS (
    SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
), kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM places ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
), found AS (
    SELECT doc_id, count(*) AS n_runs, first(runs ORDER BY length DESC, start, period) AS longest,
        string_agg(start || ',' || length || ',' || period || chr(10), '' ORDER BY start, period) AS listed
    FROM runs GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
    1000 * longest.length // longest.period AS exponent_milli,
    sha256(coalesce(listed, '')) AS runs_sha256, sha256(coalesce(collapsed, '')) AS collapsed_sha256
FROM documents LEFT JOIN found USING (doc_id) LEFT JOIN kept USING (doc_id)
"""

# Reference query for the leading columns of ``compute_chat_digests``. ``conversations`` holds the log's final messages.
CHAT_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), whole AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS said,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(said) AS turns_sha256, length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM whole
"""
