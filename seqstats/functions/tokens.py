"""Tokenizers as Spark column expressions.

Three tokenizations occur and none of them equals Spark's plain ``split``:

* ``words``: maximal runs of characters other than space, tab, LF, CR and form
  feed.  Vertical tab and no-break space are ordinary characters, and no token
  is ever empty.
* ``fields``: split at runs of whitespace (space, tab, LF, vertical tab, form
  feed, CR).  A leading run yields a first empty field, trailing runs yield
  nothing, an empty line is ``[""]`` and a whitespace-only line is ``[]``.
* ``clean_items``: strip characters up to U+0020 at both ends, delete every
  comma, then ``fields``.  ``A,B`` is the single item ``AB``.

All three are JVM-side expressions (regex and string built-ins), so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens in ``words``: space, tab, LF, CR, form feed.
WORD_PATTERN = r"[^ \t\n\r\f]+"
# Java's \s: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_RUN = r"\s+"
# Every character from U+0000 to U+0020, the set a Java-style trim removes.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """Tokens of a line as ``array<string>``; NULL for a NULL line."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def fields(c: Column | str) -> Column:
    """Split at whitespace runs, keeping a leading empty field and no trailing ones."""
    c = _col(c)
    return F.when(c.rlike(r"^\s+\z"), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r"\s+\z", ""), WHITESPACE_RUN)
    )


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (no-break space stays)."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for a line that is empty after ``strip_control``."""
    return strip_control(c) == F.lit("")


def clean_items(c: Column | str) -> Column:
    """Strip, delete commas, then split like ``fields``."""
    return fields(F.translate(strip_control(c), ",", ""))
