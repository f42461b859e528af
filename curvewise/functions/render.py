"""Number text in the layout of the published result files.

Doubles print as the shortest decimal that reads back to the same value,
with at least one digit after the point, switching to ``d.dddE±n`` when the
magnitude is at least 10^7 or below 10^-3 (``1.2345678E7``, ``1.0E-4``).
Not every JVM's own rendering gives the shortest digits, so the number is
formatted with one digit, two digits and so on; the first text that reads back
equal has them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _laid_out(text: Column, plain: Column) -> Column:
    """Digits and exponent of a text such as ``-1.25e-03`` in the published layout; ``plain`` without an exponent."""
    exponent = F.substring_index(text, "e", -1).cast("int")
    digits = F.regexp_replace(F.substring_index(text, "e", 1), "[.-]", "")
    # The digits with enough zeros on either side for a point after the first place.
    whole = F.when(plain & (exponent < 0), F.concat(F.repeat(F.lit("0"), -exponent), digits)).otherwise(digits)
    places = F.when(plain & (exponent > 0), exponent).otherwise(0) + 1
    padded = F.rpad(whole, F.greatest(F.length(whole), places + 1), F.lit("0"))
    return F.concat(F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit("")), F.substring(padded, F.lit(1), places), F.lit("."),
                    F.substring(padded, places + 1, F.length(padded)),
                    F.when(plain, F.lit("")).otherwise(F.concat(F.lit("E"), exponent.cast("string"))))


def double_text(c: str | Column) -> Column:
    """Column rendering of a DOUBLE column; NULL stays NULL."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    formats = F.array(*[F.lit(f"%.{n}e") for n in range(17)])
    shortest = F.filter(F.transform(formats, lambda f: F.call_function("format_string", f, x)), lambda t: t.cast("double") == x)
    plain = (F.abs(x) >= 1e-3) & (F.abs(x) < 1e7)
    # Held in an array, the text is found once and laid out from there.
    laid_out = F.transform(F.slice(shortest, 1, 1), lambda t: _laid_out(t, plain))
    ordinary = (x != 0) & (F.abs(x) < float("inf"))
    return F.when(ordinary, F.get(laid_out, F.lit(0))).otherwise(x.cast("string"))


def int_text(c: str | Column) -> Column:
    """Integers print plainly."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def csv_field(c: str | Column) -> Column:
    """CSV quoting: a field holding a comma, quote or line break is quoted,
    inner quotes doubled."""
    c = F.col(c) if isinstance(c, str) else c
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')),
                                  F.lit('"'))).otherwise(c)
