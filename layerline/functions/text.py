"""Text cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property (tab, line feed, vertical tab,
# form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad to hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space, ideographic space), plus the ASCII separators 0x1C-0x1F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space; null stays null (no regex: a plain trim)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_text(c: Column | str, upper: bool = True) -> Column:
    """Strip white space and, unless ``upper`` is false, upper-case (Unicode)."""
    stripped = strip_space(c)
    return F.upper(stripped) if upper else stripped
