"""Number formatting for the text formats.

Adjacency and rank text print a double the way Java's ``Double.toString``
does: the shortest digits that read back to the same value, in plain decimal
for magnitudes in [0.001, 10^7) with at least one digit after the point
(``0.25``, ``1.0``) and otherwise as ``d.ddd`` with an ``E`` exponent
(``1.0E-6``, ``1.0085E-4``).

Spark's double-to-string cast is ``Double.toString``. On older JVMs that
method occasionally prints more digits than needed (``1.0E23`` comes out as
``9.999999999999999E22``), so the expression below checks, per value, whether
one digit fewer still reads back to the same double and only then searches
for the shortest form. Everything stays inside JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_replace(text, "[eE].*$", "")
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    return F.regexp_replace(F.regexp_replace(digits, "^0+", ""), "0+$", "")


def _sci(x: Column, precision: Column | int) -> Column:
    """``x`` rounded to ``precision`` significant digits, in ``%e`` notation."""
    if isinstance(precision, int):
        return F.format_string(f"%.{precision - 1}e", x)
    fmt = F.concat(F.lit("%."), (precision - 1).cast("string"), F.lit("e"))
    return F.call_function("format_string", fmt, x)


def _java_from_sci(sci: Column) -> Column:
    """Rewrite a ``%e`` string (``-1.2500e-05``) in Java's double notation."""
    pattern = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    digits = F.regexp_replace(
        F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3)), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(sci, pattern, 4).cast("int")
    n = F.length(digits)
    int_part = F.rpad(digits, F.greatest(exp + 1, F.lit(1)).cast("int"), "0")
    int_part = F.when(n >= exp + 1, digits.substr(F.lit(1), exp + 1)).otherwise(int_part)
    frac_part = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain_ge1 = F.concat(int_part, F.lit("."), frac_part)
    plain_lt1 = F.concat(F.lit("0."), F.repeat(F.lit("0"), (-exp - 1).cast("int")), digits)
    plain = F.when(exp >= 0, plain_ge1).otherwise(plain_lt1)
    sci_java = F.concat(
        digits.substr(1, 1), F.lit("."),
        F.when(n > 1, digits.substr(F.lit(2), n)).otherwise(F.lit("0")),
        F.lit("E"), exp.cast("string"))
    return F.concat(sign, F.when((exp >= -3) & (exp < 7), plain).otherwise(sci_java))


def java_double_string(x: Column | str) -> Column:
    """Print a double column as Java's ``Double.toString`` with shortest digits."""
    x = F.col(x) if isinstance(x, str) else x
    fast = x.cast("string")
    d = F.length(_significant_digits(fast))
    # Only values whose Java spelling is not the shortest take the search below.
    # Java's spellings that are too long have 16 or more digits (or are subnormal); only
    # those pay for the formatted round-trip check.
    suspect = (d >= 16) | ((F.abs(x) < F.lit(2.3e-308)) & (x != 0))
    one_fewer_round_trips = suspect & (d > 1) & (
        _sci(x, F.greatest(d - 1, F.lit(1))).cast("double") == x)
    shortest = F.lit(17)
    for p in range(16, 0, -1):
        shortest = F.when(_sci(x, p).cast("double") == x, F.lit(p)).otherwise(shortest)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        one_fewer_round_trips,
        # a lambda binds the %e text once, so the rewrite does not repeat the search
        F.transform(F.array(_sci(x, shortest)), _java_from_sci).getItem(0)).otherwise(fast)
