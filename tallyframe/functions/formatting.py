"""Report-line formatting as column expressions.

Report lines are built per row inside the JVM (``format_string`` / ``concat``);
they never pass through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_double(value: Column) -> Column:
    """The shortest decimal that reads back as the same double, in plain notation.

    Spark writes a double as its shortest round-trip digits, switching to
    ``1.2345E7`` form outside [1e-3, 1e7). This moves the decimal point of
    that form back into place, so 12345678.9 reads ``12345678.9`` and 1e-5
    reads ``0.00001``. A whole number keeps one fractional digit (``5.0``).
    """
    text = value.cast("string")
    negative = text.startswith("-")
    body = F.regexp_replace(text, "^-", "")
    mantissa = F.split_part(body, F.lit("E"), F.lit(1))
    exponent = F.split_part(body, F.lit("E"), F.lit(2)).cast("int")
    int_part = F.split_part(mantissa, F.lit("."), F.lit(1))
    frac_part = F.split_part(mantissa, F.lit("."), F.lit(2))
    digits = F.concat(int_part, frac_part)
    point = F.length(int_part) + exponent
    n_digits = F.length(digits)
    large = F.when(
        point >= n_digits,
        F.concat(digits, F.repeat(F.lit("0"), point - n_digits), F.lit(".0")),
    ).otherwise(
        F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n_digits))
    )
    small = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -point), F.regexp_replace(digits, "0+$", "")
    )
    plain = F.when(F.instr(body, "E") == 0, body).when(exponent >= 0, large).otherwise(small)
    return F.when(value.isNotNull(), F.concat(F.when(negative, "-").otherwise(""), plain))
