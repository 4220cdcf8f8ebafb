"""Strict integer parsing and Java-style number text.

``strict_int`` accepts exactly an optional sign followed by ASCII digits within
the signed 32-bit range; anything else (``-``, ``512.0``, `` 12``, non-ASCII
digits, overflow) is NULL.  ``try_cast`` alone would accept surrounding blanks.

``double_text`` and ``float_text`` print the shortest decimal that reads back
to the same value, with at least one fractional digit, in E notation below
10^-3 and from 10^7 (``1.0``, ``0.3333333333333333``, ``4.5E-4``, ``1.0E7``).
Spark's cast to string already follows this layout, but on some JVMs the digits
in E notation are not the shortest (``2.82879384806159008E17``).  Such text
only occurs with long mantissas, so only those are searched for a shorter
mantissa that reads back exactly; all other values keep the cast text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: Column | str) -> Column:
    """Parse like a strict 32-bit integer parser; NULL when invalid."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def _shortest_text(x: Column, kind: str, min_suspicious: int, tiny: float) -> Column:
    s = x.cast("string")
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).cast("int")
    negative = mantissa.startswith("-")
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    unsigned = F.ltrim(mantissa, F.lit("-"))
    all_digits = F.concat(F.substr(unsigned, F.lit(1), F.lit(1)), F.substr(unsigned, F.lit(3)))

    def candidate(k: Column) -> Column:
        """The mantissa digits rounded half-even to ``k`` significant digits, as Java-style text."""
        head = F.substr(all_digits, F.lit(1), k)
        next_digit = F.substr(all_digits, k + 1, F.lit(1))
        rest = F.rtrim(F.substr(all_digits, k + 2), F.lit("0"))
        odd = F.substr(head, k, F.lit(1)).isin("1", "3", "5", "7", "9")
        up = (next_digit > F.lit("5")) | ((next_digit == F.lit("5")) & ((rest != F.lit("")) | odd))
        bumped = F.when(up, (head.cast("decimal(20,0)") + F.lit(1)).cast("string")).otherwise(head)
        carried = F.length(bumped) > k
        kept = F.rtrim(F.substr(bumped, F.lit(1), k), F.lit("0"))
        frac = F.substr(kept, F.lit(2))
        body = F.concat(F.substr(kept, F.lit(1), F.lit(1)), F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
        exp = exponent + F.when(carried, 1).otherwise(0)
        return F.concat(sign, body, F.lit("E"), exp.cast("string"))

    # Java's text is longer than the shortest only for long mantissas (or subnormal
    # floats).  For those, try one digit fewer, then fewer again, keeping the last
    # candidate that reads back exactly; the search stops at the first that does not.
    digits = F.length(unsigned) - 1
    suspicious = s.contains("E") & (digits > 1) & ((digits >= F.lit(min_suspicious)) | (F.abs(x) < F.lit(tiny)))

    def step(acc: Column, k: Column) -> Column:
        c = candidate(k)
        keep = F.struct(acc["best"].alias("best"), F.lit(True).alias("done"))
        better = F.struct(c.alias("best"), F.lit(False).alias("done"))
        return F.when(acc["done"], acc).when(c.cast(kind) == x, better).otherwise(keep)

    start = F.struct(s.alias("best"), F.lit(False).alias("done"))
    search = F.aggregate(F.sequence(digits - 1, F.lit(1), F.lit(-1)), start, step)
    shorter_reads_back = candidate(digits - 1).cast(kind) == x
    return F.when(suspicious & shorter_reads_back, search["best"]).otherwise(s)


def double_text(c: Column | str) -> Column:
    """Shortest round-trip text of a double in Java's layout."""
    return _shortest_text(_col(c).cast("double"), "double", 16, 2.3e-308)


def float_text(c: Column | str) -> Column:
    """Shortest round-trip text of a single-precision float in Java's layout."""
    return _shortest_text(_col(c).cast("float"), "float", 8, 1.2e-38)
