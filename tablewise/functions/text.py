"""Text tidying and slicing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed from both ends of text: space, tab, new line, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (a character-set trim, no regular expression)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def strip_to_null(c) -> Column:
    """Strip surrounding white space and turn an empty result into NULL."""
    s = strip_ws(c)
    return F.when(F.length(s) > 0, s)


def collapse_ws(c) -> Column:
    """Collapse every run of white space to a single space."""
    return F.regexp_replace(_col(c), r"\s+", " ")


def capitalize_first(c) -> Column:
    """First character upper case, the rest lower case ('NORVANIA' -> 'Norvania')."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def slice_text(c, start: int, stop: int) -> Column:
    """Characters at 0-based positions start to stop, end excluded (a short text gives what it has)."""
    return F.substring(_col(c), start + 1, stop - start)


def shorten(c, width: int, marker: str = "...") -> Column:
    """The first ``width`` characters, followed by ``marker`` when the text is longer."""
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(slice_text(c, 0, width), F.lit(marker))).otherwise(c)


def zero_padded(c, digits: int) -> Column:
    """A whole number in decimal, left-padded with zeros to at least ``digits`` (never cut)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%0{digits}d", c))
