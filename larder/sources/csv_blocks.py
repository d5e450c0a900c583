"""Vectorized parsing of well-formed CSV blocks with Arrow.

On these blocks Arrow's reader matches the rules of ``functions.delimited``. Other blocks fall back to those rules.
"""

import codecs
import re
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import csv
from pyspark import cloudpickle

from larder.functions.delimited import MISSING_MARKERS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BARE_CARRIAGE_RETURN = re.compile(rb"\r(?!\n)")


def try_parse_block(
    block: bytes, num_fields: int, field_indices: Sequence[int]
) -> tuple[int, list[pa.Array]] | None:
    """Parse a block of complete UTF-8 records into a record count and the selected columns; index -1 yields nulls.

    Returns ``None`` if a record does not have exactly ``num_fields`` fields, or if the block contains text that Arrow
    would not preserve: a carriage return without a line feed, or a leading byte-order mark.
    """
    if block.startswith(codecs.BOM_UTF8) or _BARE_CARRIAGE_RETURN.search(block):
        return None
    selected_columns = sorted({str(max(index, 0)) for index in field_indices}) or ["0"]
    column_names = list(map(str, range(num_fields)))
    read_options = csv.ReadOptions(
        column_names=column_names,
        block_size=min(len(block) + 1, 2**31 - 1),
        use_threads=False,
    )
    convert_options = csv.ConvertOptions(
        include_columns=selected_columns,
        column_types=dict.fromkeys(selected_columns, pa.string()),
        null_values=MISSING_MARKERS,
        strings_can_be_null=True,
    )
    try:
        table = csv.read_csv(
            pa.BufferReader(block),
            read_options,
            csv.ParseOptions(newlines_in_values=True),
            convert_options,
        )
    except pa.ArrowInvalid:
        return None
    null_column = pa.nulls(len(table), pa.string())
    return len(table), [
        table[str(index)].combine_chunks() if index >= 0 else null_column
        for index in field_indices
    ]
