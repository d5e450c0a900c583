"""Scan byte ranges of a delimited file for encoding and record boundaries. Fields are parsed separately, by Spark."""

import codecs
import re
import sys
from typing import BinaryIO

from pyspark import cloudpickle

from larder.functions import delimited

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCAN_RESULT_SCHEMA = "struct<first_record: bigint, ends_in_quotes: boolean>"
RANGE_SCAN_SCHEMA = f"struct<is_utf8: boolean, if_outside: {_SCAN_RESULT_SCHEMA}, if_inside: {_SCAN_RESULT_SCHEMA}>"
FILE_LAYOUT_SCHEMA = "struct<is_utf8: boolean, ends_in_quotes: boolean, head: binary, cuts: array<bigint>>"

_CONTINUATION_BYTES = re.compile(rb"[\x80-\xbf]{0,3}")
_CLOSED_LINE = delimited.COMPLETE_LINE_PATTERN.encode()

# A quote opens a quoted field only at the start of the field. Anywhere else it is a literal character.
_QUOTED_FIELD_TAIL = rb'[^"]*+(?:""[^"]*+)*+"'
_QUOTE_PATTERN = rb'(?<![^,\n])"%s|(?<=[^,\n])"' % _QUOTED_FIELD_TAIL
_CLOSED_TEXT = re.compile(rb'(?:[^"]++|%s)*+' % _QUOTE_PATTERN)
_REST_OF_RECORD = re.compile(
    rb'%s(?:[^"\n]++|%s)*+(?:\n|\Z)' % (_QUOTED_FIELD_TAIL, _QUOTE_PATTERN)
)


def is_utf8(stream: BinaryIO, start: int, end: int) -> bool:
    """Check whether a byte range is valid UTF-8. A multibyte character belongs to the range in which it starts."""
    stream.seek(start)
    chunk = stream.read(end - start) + _CONTINUATION_BYTES.match(stream.read(3))[0]
    return _is_valid_utf8(
        chunk[_CONTINUATION_BYTES.match(chunk).end() if start else 0 :]
    )


def read_first_records(
    stream: BinaryIO, is_utf8: bool, records: int, separator: bytes = b","
) -> bytes:
    """Read a file's first records as raw bytes. A record with an unclosed quote is truncated to its first line."""
    complete_line_pattern = re.compile(_CLOSED_LINE.replace(b",", separator))
    end = 0
    in_quotes = False
    stream.seek(0)
    while records and (line := stream.readline()):
        line = line.removeprefix(codecs.BOM_UTF8) if is_utf8 and not end else line
        was_in_quotes = in_quotes
        in_quotes = not complete_line_pattern.fullmatch(
            b'"' * in_quotes + line.removesuffix(b"\n")
        )
        end = end if was_in_quotes and in_quotes else stream.tell()
        records -= not in_quotes and line not in (b"\n", b"\r\n")
    stream.seek(0)
    return stream.read(end)


def trace(
    stream: BinaryIO, start: int, end: int, mark: bytes = codecs.BOM_UTF8
) -> dict:
    """Scan the lines that start in a byte range of a CSV file and return a ``RANGE_SCAN_SCHEMA`` struct.

    The range may start inside or outside quotes, so both cases are scanned. Each result gives the offset of
    the first record, if any, and whether the range ends inside quotes.
    """
    stream.seek(max(start - 1, 0))
    has_lines = not start or stream.readline(end - start).endswith(b"\n")
    lines = stream.read(end - stream.tell()) if has_lines else b""
    if lines and not lines.endswith(b"\n"):
        lines += stream.readline()
    lines = lines if start else lines.removeprefix(mark)

    def scan_from(offset: int) -> dict:
        first_record_offset = (
            stream.tell() - len(lines) + offset if offset < len(lines) else None
        )
        return {
            "first_record": first_record_offset,
            "ends_in_quotes": not _CLOSED_TEXT.fullmatch(lines, offset),
        }

    record_tail = _REST_OF_RECORD.match(lines)
    if_inside = (
        scan_from(record_tail.end())
        if record_tail
        else {"first_record": None, "ends_in_quotes": True}
    )
    return {
        "is_utf8": _is_valid_utf8(lines),
        "if_outside": scan_from(0),
        "if_inside": if_inside,
    }


def layout(stream: BinaryIO, pieces: list[dict]) -> dict:
    """Build a file's ``FILE_LAYOUT_SCHEMA`` struct from the ``end`` and ``trace`` of its ordered byte ranges.

    ``head`` holds the bytes through the end of the header. ``cuts`` are record boundaries, about one range apart.
    """
    scans = [byte_range["trace"] for byte_range in pieces]
    all_utf8 = all(scan["is_utf8"] for scan in scans)
    in_quotes = False
    boundaries = [pieces[-1]["end"]]
    if not all_utf8 and stream.read(3) == codecs.BOM_UTF8:
        scans[0] = trace(stream, 0, pieces[0]["end"], mark=b"")
    for scan in scans:
        first_record_offset, in_quotes = scan[
            "if_inside" if in_quotes else "if_outside"
        ].values()
        boundaries.append(first_record_offset or 0)
    # A record with an unclosed quote could span most of a huge file, so skip further reads in that case.
    header = b"" if in_quotes else read_first_records(stream, all_utf8, 1)
    split_offsets = (
        []
        if in_quotes
        else sorted({max(offset, len(header)) for offset in [0, *boundaries]})
    )
    return {
        "is_utf8": all_utf8,
        "ends_in_quotes": in_quotes,
        "head": header,
        "cuts": split_offsets,
    }


def _is_valid_utf8(data: bytes) -> bool:
    try:
        data.decode()
    except UnicodeDecodeError:
        return False
    return True
