"""Numbers as text, the way the all-text staging tables render them.

``six_digit_text`` keeps six significant digits, rounding halves away from
zero on the number's shortest decimal form, drops trailing fractional zeros
and a bare point, and writes values of 1e6 or more (or below 1e-4) in
exponent form with a sign and three exponent digits (1234567 gives
1.23457e+006). ``plain_number_text`` keeps up to four decimals instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strip_fraction_zeros(s: Column) -> Column:
    """'12.500' -> '12.5', '100.' -> '100'; the text must hold a point."""
    return F.rtrim(F.rtrim(s, F.lit("0")), F.lit("."))


def six_digit_text(c: Column | str) -> Column:
    """Render a double with six significant digits (see module doc); NULL stays NULL.

    Java's ``%e`` rounds the number's shortest decimal form to six digits,
    halves away from zero, so 12345.65 becomes 12345.7; what is left is to
    place the point. For subnormal doubles its last digit can differ.
    """
    x = F.col(c) if isinstance(c, str) else c
    text = F.format_string("%.5e", F.abs(x))  # 1.23457e+06
    e = F.substring(text, 9, 4).cast("int")
    digits = F.concat(F.substring(text, 1, 1), F.substring(text, 3, 5))
    body = (
        F.when(e.between(0, 5), _strip_fraction_zeros(F.concat(digits.substr(F.lit(1), e + 1), F.lit("."), digits.substr(e + 2, F.lit(6)))))
        .when(e.between(-4, -1), _strip_fraction_zeros(F.concat(F.lit("0."), F.lit("0000").substr(F.lit(1), -e - 1), digits)))
        .otherwise(F.concat(_strip_fraction_zeros(F.substring(text, 1, 7)), F.when(e < 0, F.lit("e-")).otherwise(F.lit("e+")), F.lpad(F.abs(e).cast("string"), 3, "0")))
    )
    return F.when(x == 0, F.lit("0")).when(x.isNotNull(), F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body))


def plain_number_text(c: Column | str, decimals: int = 4) -> Column:
    """Render a number with up to ``decimals`` decimals, trailing zeros dropped; NULL stays NULL."""
    x = F.col(c) if isinstance(c, str) else c
    return _strip_fraction_zeros(F.round(x.cast("decimal(38,18)"), decimals).cast("decimal(38,%d)" % decimals).cast("string"))
