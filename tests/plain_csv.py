"""Character-by-character reference CSV parser that the tests compare the library against."""

import math
import re
from collections.abc import Iterator

from larder.functions.delimited import MISSING_MARKERS


class UnclosedQuoteError(Exception):
    pass


def decode(content: bytes) -> tuple[str, str]:
    try:
        return content.decode("utf-8-sig"), "utf-8"
    except UnicodeDecodeError:
        return content.decode("latin-1"), "latin-1"


def records(text: str, separator: str = ",") -> Iterator[list[str]]:
    fields, state, position = [""], "record start", 0
    while position < len(text):
        char = text[position]
        newline_length = (
            1 if char == "\n" else 2 if text.startswith("\r\n", position) else 0
        )
        position += 1
        if state == "quoted":
            if char != '"':
                fields[-1] += char
            elif text.startswith('"', position):
                fields[-1] += '"'
                position += 1
            else:
                state = "plain"
        elif newline_length:
            if state != "record start":
                yield fields
            fields = [""]
            state = "record start"
            position = position + newline_length - 1
        elif char == separator:
            fields, state = [*fields, ""], "field start"
        elif char == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    if state == "quoted":
        raise UnclosedQuoteError
    if state != "record start":
        yield fields


def read(
    content: bytes, separator: str = ",", limit: float = math.inf
) -> tuple[list[str] | None, list[list] | None]:
    """Return the header and up to ``limit`` null-padded records, with ``None`` for whichever cannot be parsed."""
    header, rows = None, []
    try:
        for fields in records(decode(content)[0], separator):
            if header is None:
                header = fields
            elif len(fields) > len(header):
                return header, None
            else:
                padding = [None] * (len(header) - len(fields))
                rows.append(
                    [None if field in MISSING_MARKERS else field for field in fields]
                    + padding
                )
            if len(rows) >= limit:
                break
    except UnclosedQuoteError:
        return header, None
    return header, rows if header else None


def read_columns(content: bytes, columns) -> list[list]:
    header, rows = read(content)
    return [
        [row[header.index(name)] if name in header else None for name in columns]
        for row in rows or []
    ]


def parse_number(text: str | None) -> float | None:
    pattern = r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity) *"
    return (
        float(text)
        if text and re.fullmatch(pattern, text, re.IGNORECASE | re.ASCII)
        else None
    )


def whole(text: str | None) -> int | None:
    value = parse_number(text)
    return (
        int(value)
        if value is not None and abs(value) < 2**53 and value.is_integer()
        else None
    )
