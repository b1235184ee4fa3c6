"""Parsing rules for number lines and key/value pair lines, as Spark Columns.

Number line: only ASCII digits 0-9 (at least one; leading zeros allowed; no
sign, space, byte-order mark or any other character) with a value that fits in
a signed 64-bit integer.

Pair line: split at every U+0020 space, keeping empty fields.  The line is
valid when it has at least two fields and each of the first two, trimmed of
ASCII white space (space, tab, LF, VT, FF, CR), is an optional sign followed by
ASCII digits with single underscores allowed between digits, and fits in a
signed 64-bit integer.  Later fields are ignored.

All checks run inside the JVM (regular expressions plus ``try_cast``), so they
stay within whole-stage code generation and never fail a job on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number line: ASCII digits only.  \A and \z anchor at the true ends of
# the string ($ would also match before a final newline).
UNSIGNED_LINE = r"\A[0-9]+\z"

# ASCII white space that may surround a pair field: space, tab, LF, VT, FF, CR.
ASCII_WS = " \t\n\x0b\x0c\r"
_WS_CLASS = r"[ \t\n\x0B\f\r]"

# One pair field: optional white space, optional sign, digit groups joined by
# single underscores, optional white space.  Group 1 is the signed number.
SIGNED_FIELD = r"\A" + _WS_CLASS + r"*([+-]?[0-9]+(?:_[0-9]+)*)" + _WS_CLASS + r"*\z"


def unsigned_value(line: Column) -> Column:
    """The value of a plain unsigned decimal line, else null.

    ``try_cast`` alone is too lenient (it accepts signs and surrounding
    space), so the digit-only pattern guards it; the cast then rejects values
    beyond 2^63-1 by returning null.
    """
    return F.when(line.rlike(UNSIGNED_LINE), line.try_cast("bigint"))


def split_fields(line: Column) -> Column:
    """All fields of a pair line, cut at every U+0020 space, empty ones kept."""
    return F.split(line, " ", -1)


def signed_field_value(field: Column) -> Column:
    """The integer in one pair field, or null when the field is not valid.

    The pattern admits only surrounding ASCII white space, a sign and digit
    groups; the cast then trims that white space, applies the sign and
    returns null beyond 64 bits.
    """
    return F.when(field.rlike(SIGNED_FIELD), F.replace(field, F.lit("_"), F.lit("")).try_cast("bigint"))


def pair_key_value(line: Column) -> tuple[Column, Column]:
    """(key, value) Columns for a pair line, each null when its field is invalid.

    The line is valid exactly when both are non-null (see ``pair_valid``).
    Only the first two fields are materialised (``split`` with limit 3), so a
    line thousands of characters long is not cut into thousands of pieces.
    Keeping the two parses unconditional lets Spark evaluate each once per
    line; apply ``pair_valid`` after any de-duplication, where it cannot be
    pushed back into the parse.
    """
    parts = F.split(line, " ", 3)
    return signed_field_value(F.get(parts, 0)), signed_field_value(F.get(parts, 1))


def pair_valid(key: Column, value: Column) -> Column:
    """A parsed pair line is valid when both fields parsed."""
    return key.isNotNull() & value.isNotNull()


def _plain_pair(line: Column) -> tuple[Column, Column, Column]:
    """The numbers at both ends of a line, and whether the line is just these two in canonical text.

    Most lines are, and comparing texts is cheaper than two regular expressions.
    """
    key, value = (F.substring_index(line, " ", n).try_cast("bigint") for n in (1, -1))
    return key, value, F.concat(key.cast("string"), F.lit(" "), value.cast("string")).eqNullSafe(line)


def pair_line_valid(line: Column) -> Column:
    """Whether a pair line is valid, for filters on lines that aren't parsed yet."""
    return _plain_pair(line)[2] | pair_valid(*pair_key_value(line))


def valid_key_value(line: Column) -> tuple[Column, Column]:
    """The same as ``pair_key_value``, for lines that ``pair_line_valid`` let through."""
    (key, value, plain), (any_key, any_value) = _plain_pair(line), pair_key_value(line)
    return F.when(plain, key).otherwise(any_key), F.when(plain, value).otherwise(any_value)


def canonical_number(n: Column) -> Column:
    """Decimal text of an integer: no leading zeros, '-' only for negatives."""
    return n.cast("string")


def canonical_pair(key: Column, value: Column) -> Column:
    """'key value' text with one space, the format the generator writes."""
    return F.concat_ws(" ", key.cast("string"), value.cast("string"))
