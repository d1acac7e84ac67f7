"""Text cleaning expressions used by the structuring and validation rules.

Every function takes and returns a :class:`~pyspark.sql.Column`, so the work
stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property: tab, line feed,
# vertical tab, form feed, carriage return, space, next line, no-break space,
# ogham space mark, en quad through hair space, line separator, paragraph
# separator, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator between an error record's envelope and its reason.
REASON_SEPARATOR = "|"


def first_line(value: Column) -> Column:
    """First run of characters other than a line feed, NULL when there is none.

    An empty string, a string of only line feeds and NULL all give NULL, as
    :func:`lacks_text` tells at less cost. Leading line feeds are skipped, then the text is cut at the next one: the same
    result as the regular expression ``[^\\n]+`` at a fraction of its cost.
    """
    return F.nullif(F.substring_index(F.ltrim(value, F.lit("\n")), "\n", 1), F.lit(""))


def lacks_text(value: Column) -> Column:
    """True when :func:`first_line` is NULL: the "field is missing" test of the validation rules."""
    return F.coalesce(F.ltrim(value, F.lit("\n")) == "", F.lit(True))


def trim_text(value: Column) -> Column:
    """Strip Unicode white space from both ends; inner characters are kept."""
    return F.btrim(value, F.lit(UNICODE_WHITESPACE))


def _starts_visibly(value: Column) -> Column:
    """True when the first character is a visible ASCII one."""
    return (value >= "!") & (value < "\x7f")


def clean_text(value: Column) -> Column:
    """The usual cleaning of a text field: its first line, then trimmed.

    Most values are one line between two visible characters. They are told apart
    first and kept as they are, since looking for white space costs far more.
    """
    clean = _starts_visibly(value) & _starts_visibly(F.substring(value, -1, 1)) & ~has_newline(value)
    return F.when(clean, value).otherwise(trim_text(first_line(value)))


def flatten_newlines(value: Column) -> Column:
    """Replace every line feed with one space (runs are kept), then trim."""
    return trim_text(F.translate(value, "\n", " "))


def has_newline(value: Column) -> Column:
    """True when the text holds a line feed; NULL stays NULL."""
    return value.contains("\n")


def tag_reason(content: Column, reason: str) -> Column:
    """An error record: the envelope, a pipe, then the reason."""
    return F.concat(content, F.lit(REASON_SEPARATOR), F.lit(reason))


def reason_of(record: Column) -> Column:
    """The reason of an error record: the text after its last pipe."""
    return F.substring_index(record, REASON_SEPARATOR, -1)


def envelope_of(record: Column) -> Column:
    """The envelope of an error record: the text before its last pipe.

    Envelopes may hold pipes themselves, so only the last one splits.
    """
    return F.left(record, F.length(record) - F.length(reason_of(record)) - F.lit(1))
