"""Text cleaning that stays inside Spark's built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a value: the Unicode White_Space
# characters plus the information separators U+001C-U+001F, in code point
# order. These are exactly the characters for which Python's str.isspace()
# holds, so the result equals str.strip().
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode spaces, tabs and newlines.

    Inner spaces and case are kept; an all-blank value becomes '' and null
    stays null. Plain ``trim`` would remove only the ASCII space.
    """
    return F.btrim(col, F.lit(WHITESPACE))
