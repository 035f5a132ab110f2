"""Splitting one delimited record into fields, with double-quote quoting.

A record is split with one regular expression per delimiter: a field is either
a quoted run ``"..."`` (doubled quotes inside) followed by any text up to the
next delimiter, or any run of characters up to the next delimiter. Quoted
fields may hold delimiters and line feeds; text after a closing quote is kept
after the quoted value, a quote that never closes runs to the end of the
record, and a quote inside an unquoted field is an ordinary character, as
common CSV readers treat them. The look-behind keeps empty
fields, so ``a,,b`` gives three fields and ``a,`` gives two.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters whose patterns are literals, compiled once per task. Any other
# single character works too; its pattern is built from the row's delimiter.
COMMON_DELIMITERS = (",", ";", "|", "\t")

# A whole quoted field, written as an unrolled loop with possessive
# quantifiers so long values never recurse or backtrack per character.
QUOTED_RUN = r'"[^"]*+(?:""[^"]*+)*+"'
# A field that is one quoted run from start to end.
QUOTED_FIELD = "^" + QUOTED_RUN + r"\z"
# A quote that is never closed runs to the end of the record.
OPEN_QUOTE_TO_END = r'"[^"]*+(?:""[^"]*+)*+\z'
# A field that opens with a quoted run: group 1 its inside, group 2 what
# follows the closing quote.
QUOTED_START = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)\z'


def _fields_pattern(d):
    """Pattern parts, to be joined, whose group 1 matches each field of a record."""
    return ["(?:^|(?<=", d, f"))({QUOTED_RUN}[^", d, f"]*+|{OPEN_QUOTE_TO_END}|[^", d, "]*+)"]


def _open_end_pattern(d):
    """Pattern parts of text whose last field opens with a quote that is never closed."""
    return [f"^(?:(?:{QUOTED_RUN}[^", d, ']*+|(?!")[^', d, "]*+)", d, f")*+{OPEN_QUOTE_TO_END}"]


def _by_delimiter(delimiter: Column, parts, apply) -> Column:
    """``apply(pattern)`` with the pattern that ``parts`` gives for each row's delimiter."""
    code = F.concat(F.lit(r"\x{"), F.hex(F.ascii(delimiter)), F.lit("}"))
    built = F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts(code)])
    invalid = F.raise_error(F.concat(F.lit("a delimiter is one character, got: "), F.coalesce(delimiter, F.lit("none"))))
    out = F.when(F.coalesce(F.length(delimiter), F.lit(0)) != 1, invalid)
    for d in COMMON_DELIMITERS:
        out = out.when(delimiter == d, apply(F.lit("".join(parts(re.escape(d))))))
    return out.otherwise(apply(built))


def split_fields(text: Column, delimiter: Column | str) -> Column:
    """The raw fields of ``text`` as an array, quotes still in place.

    ``delimiter`` is one character, or a column holding that of each row's file.
    """

    def fields(pattern: Column) -> Column:
        return F.regexp_extract_all(text, pattern, 1)

    if isinstance(delimiter, str):
        return _after_unclosed_dropped(fields(F.lit("".join(_fields_pattern(re.escape(delimiter))))))
    return _after_unclosed_dropped(_by_delimiter(delimiter, _fields_pattern, fields))


def ends_in_quotes(text: Column, delimiter: Column) -> Column:
    """True when ``text`` ends inside a quoted field.

    Only a quote at the start of a field opens one; elsewhere in an unquoted
    field a quote is an ordinary character.
    """
    return _by_delimiter(delimiter, _open_end_pattern, lambda p: F.regexp_substr(text, p).isNotNull())


def has_closing_quote(text: Column) -> Column:
    """True when ``text``, which begins inside a quoted field, holds the quote that closes it."""
    return ~text.rlike(r'^[^"]*+(?:""[^"]*+)*+\z')


def _unclosed(field: Column) -> Column:
    return field.startswith('"') & ~field.rlike(QUOTED_START)


def _after_unclosed_dropped(fields: Column) -> Column:
    """Drops the empty match the scan finds after a field whose quote never closes.

    Such a field runs to the end of the record, delimiters included, so it
    can only be the last real field; the check looks at one element. The scan
    is bound to a lambda variable, so it runs once wherever this is used.
    """

    def checked(found: Column) -> Column:
        n = F.size(found)
        drop = (n >= 2) & F.coalesce(_unclosed(F.get(found, n - 2)), F.lit(False))
        return F.when(drop, F.slice(found, 1, n - 1)).otherwise(found)

    return F.get(F.transform(F.array(fields), checked), F.lit(0))


def unquote(field: Column) -> Column:
    """The value of one raw field: quotes removed, ``""`` made ``"``; empty is NULL.

    Cheap tests come first: most fields have no quote, and most quoted
    fields are quoted whole; only malformed ones reach the slower patterns.
    """
    whole = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    inside = F.replace(F.regexp_extract(field, QUOTED_START, 1), F.lit('""'), F.lit('"'))
    after = F.regexp_extract(field, QUOTED_START, 2)
    unclosed = F.replace(F.substring(field, F.lit(2), F.length(field)), F.lit('""'), F.lit('"'))
    # The value is empty only for these three raw fields.
    empty = field.isin("", '""', '"')
    return (
        F.when(empty, F.lit(None).cast("string"))
        .when(~field.startswith('"'), field)
        .when(field.rlike(QUOTED_FIELD), whole)
        .when(field.rlike(QUOTED_START), F.concat(inside, after))
        .otherwise(unclosed)
    )


def unquote_all(fields: Column) -> Column:
    """``unquote`` applied to every element of an array of raw fields."""
    return F.transform(fields, unquote)


def field_values(text: Column, delimiter: Column) -> Column:
    """The values of a record's fields; one without any quote is simply cut at its delimiters."""
    cut = _by_delimiter(delimiter, lambda d: [d], lambda pattern: F.split(text, pattern, -1))
    plain = F.transform(cut, lambda field: F.when(field != "", field))
    return F.when(~text.contains('"'), plain).otherwise(unquote_all(split_fields(text, delimiter)))


def strip_record_end(text: Column) -> Column:
    """Drops the carriage return that ends a CRLF record."""
    return F.when(text.endswith("\r"), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def strip_byte_order_mark(text: Column) -> Column:
    """Drops a leading U+FEFF, as found before some headers."""
    return F.regexp_replace(text, "^﻿", "")


def header_name(field_value: Column) -> Column:
    """Column name for a header field: lower case, spaces as underscores."""
    return F.replace(F.lower(field_value), F.lit(" "), F.lit("_"))
