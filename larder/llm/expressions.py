"""SQL expressions that the corpus operators share."""

from larder.functions.sql import literal

# A word is a run of anything but the space and the ASCII controls from tab to carriage return.
WORD_PATTERN = literal(r"[^\x20\x09-\x0D]+")


def let(body: str, **values: str) -> str:
    """``body`` with names for values, each computed once; a value may use the names before it.

    A column that is used inside a lambda may be inlined there, and then computed for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def total(numbers: str, zero: str = "0L") -> str:
    """The sum of an array, in the type of ``zero``."""
    return f"aggregate({numbers}, {zero}, (so_far, addend) -> so_far + addend)"


def word_count(text: str) -> str:
    """The number of words in a text; null has none."""
    return f"bigint(regexp_count(coalesce({text}, ''), {WORD_PATTERN}))"


def uniform(*inputs: object) -> str:
    """A pseudo-random number in (0, 1) that depends on the given expressions alone."""
    return f"((shiftrightunsigned(xxhash64({', '.join(map(str, inputs))}), 12) + 0.5D) / {2**52}D)"
