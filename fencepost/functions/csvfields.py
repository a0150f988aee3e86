"""Splitting CSV export lines into fields with built-in column expressions.

Rules: one trailing carriage return is removed; fields are separated by
commas outside double quotes; a quoted field loses its enclosing quotes and
a doubled quote inside it stands for one quote.  A blank line is a single
empty field.  Splitting happens inside the JVM with a regular expression,
so a line of any width keeps all of its fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: quoted text up to the closing quote or the line's end with what follows
# it, or plain text. Possessive, so that the match never goes back and its depth doesn't grow.
_FIELD = r',(?:"((?:[^"]++|"")*+)"?+([^,]*+)|([^,]*+))'


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """``array<string>`` of the line's fields, unquoted, empty fields kept.

    A quote that is never closed runs to the end of the line. Lines without
    a quote, nearly all of them, take a plain split on commas.
    """
    text = F.concat(F.lit(","), line)
    quoted, rest, plain = (F.regexp_extract_all(text, F.lit(_FIELD), F.lit(i)) for i in (1, 2, 3))
    unquoted = F.transform(quoted, lambda field: F.replace(field, F.lit('""'), F.lit('"')))
    fields = F.zip_with(F.zip_with(unquoted, rest, lambda a, b: F.concat(a, b)), plain, lambda a, b: F.concat(a, b))
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ",", -1))
