r"""SQL expressions for parsing delimited files whose contents are stored in a table column.

Spark's CSV source reads paths rather than column values, and tolerates malformed input that must fail a
delivery. The format is instead defined by these regular expressions, which run inside the JVM:

* Records end with LF or CRLF, which is optional for the last record. Empty lines are skipped.
* A field that starts with a double quote extends to its closing quote and may contain separators, line
  breaks and doubled quotes. Elsewhere, quotes and backslashes are literal characters.

All quantifiers are possessive, so matching takes linear time and constant stack space. A ``separator``
argument is an SQL expression that evaluates to ',' or '\t'.
"""

from larder.functions.sql import literal

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

IS_TABULAR = "file_name RLIKE " + literal(r"\A[^/]*\.(?:csv|tsv|txt)\z")

COMMA = literal(",")
TAB = literal("\t")

_BYTE_ORDER_MARK = "X'EFBBBF'"
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'
_EMPTY_LINES_PATTERN = r"(?:\r?\n)*+"
_RECORD_END_PATTERN = r"(?:\r?\n|\z)"
_NEXT_RECORD_PATTERN = rf"\G{_EMPTY_LINES_PATTERN}(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){_RECORD_END_PATTERN}"

# Matches an entire line that starts and ends outside quotes. Valid in both Java and Python.
COMPLETE_LINE_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# A record is valid if it has no unclosed quote and no more fields than the header.
_HEADER_WIDTH_PLACEHOLDER = "<header width>"
_VALID_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){_HEADER_WIDTH_PLACEHOLDER}{_RECORD_END_PATTERN}{_EMPTY_LINES_PATTERN}"


def _build_pattern_sql(template: str, separator: str, header: str | None = None) -> str:
    """Build SQL that adapts a comma-based regex template to the given separator and header width."""
    pattern = f"replace({literal(template)}, ',', {separator})"
    if header is None:
        return pattern
    return f"replace({pattern}, '{_HEADER_WIDTH_PLACEHOLDER}', concat('{{0,', array_size({header}) - 1, '}}+'))"


def detect_encoding(content: str) -> str:
    """Return 'utf-8' if the content is valid UTF-8, otherwise 'latin-1', which can decode any byte."""
    return f"IF(is_valid_utf8(string({content})), 'utf-8', 'latin-1')"


def decode_content(content: str, encoding: str) -> str:
    """Decode a file's bytes to text, stripping any UTF-8 byte-order mark."""
    without_bom = f"IF(substr({content}, 1, 3) = {_BYTE_ORDER_MARK}, substr({content}, 4), {content})"
    return f"IF({encoding} = 'utf-8', string({without_bom}), decode({content}, 'ISO-8859-1'))"


def records(text: str, separator: str = COMMA) -> str:
    """Split text into an array of records, stopping before the first one with an unclosed quote."""
    matches = f"regexp_extract_all({text}, {_build_pattern_sql(_NEXT_RECORD_PATTERN, separator)}, 1)"
    lines = rf"array_remove(split(replace({text}, '\r\n', '\n'), '\n'), '')"
    return f"""IF(contains({text}, '"'), {matches}, {lines})"""


def split_raw_fields(record: str, separator: str = COMMA) -> str:
    """Split a record into an array of fields, preserving their quotes."""
    matches = f"regexp_extract_all(concat({separator}, {record}), {_build_pattern_sql(f',({_FIELD_PATTERN})', separator)}, 1)"
    return f"""IF(contains({record}, '"'), {matches}, split({record}, {separator}))"""


def unquote_field(field: str) -> str:
    """Strip a field's outer quotes and unescape doubled quotes, keeping any text after the closing quote."""
    unquote_pattern = literal(r'(?s)\G([^"]*+)"(?:(")|(.*+))')
    return f"""IF(startswith({field}, '"'), regexp_replace(substr({field}, 2), {unquote_pattern}, '$1$2$3'), {field})"""


def null_if_missing(value: str) -> str:
    """Replace missing-value markers with null."""
    return f"IF({value} IN ({', '.join(map(literal, MISSING_MARKERS))}), NULL, {value})"


def parse_header(text: str, separator: str = COMMA) -> str:
    """Return the array of column names, or null if the header is missing or has an unclosed quote."""
    record = f"nullif(regexp_extract({text}, {_build_pattern_sql(_NEXT_RECORD_PATTERN, separator)}, 1), '')"
    return f"transform({split_raw_fields(record, separator)}, field -> {unquote_field('field')})"


def split_valid_blocks(text: str, header: str, block_size: int) -> str:
    """Split CSV text into blocks of up to ``block_size`` records, stopping before the first malformed record."""
    pattern = _build_pattern_sql(
        rf"\G{_EMPTY_LINES_PATTERN}(?:(?!\z){_VALID_RECORD_PATTERN}){{1,{block_size}}}+",
        COMMA,
        header,
    )
    return f"regexp_extract_all({text}, {pattern}, 0)"


def take_valid_records(
    text: str, header: str, count: int, separator: str = COMMA
) -> str:
    """Return the text of the first ``count`` records (all if there are fewer), or null if any of them is malformed."""
    pattern = _build_pattern_sql(
        rf"\A{_EMPTY_LINES_PATTERN}(?:{_VALID_RECORD_PATTERN}){{{count}}}+",
        separator,
        header,
    )
    return f"nullif(regexp_extract({text}, {pattern}, 0), '')"


def to_csv_line(values: str) -> str:
    """Format an array as a CSV record, quoting values where needed and writing nulls as empty fields."""
    special_chars_pattern = literal(r'[",\r\n]')
    field = f"""IF(value RLIKE {special_chars_pattern}, concat('"', replace(value, '"', '""'), '"'), value)"""
    return f"""coalesce(nullif(array_join(transform({values}, value -> {field}), ',', ''), ''), '""')"""


def ends_inside_quotes(line: str, starts_in_quotes: bool = False) -> str:
    """Check whether a CSV line ends inside a quoted field, given whether it starts inside one."""
    text = f"""concat('"', {line})""" if starts_in_quotes else line
    line_pattern = literal(rf"\A{COMPLETE_LINE_PATTERN}\z")
    return f"""IF(contains({line}, '"'), NOT {text} RLIKE {line_pattern}, {starts_in_quotes})"""
