"""Text-to-number casts with one parsing rule for every engine.

Staging stores codes and national numbers as text. The warehouse parses them the same
way everywhere: strip spaces at both ends, then an optional sign and digits only.
Leading zeros vanish, so '0001234567' and '1234567' become the same key. Fractions,
exponents, hexadecimal and empty text are not integers.

* strict casts fail the whole job on a non-NULL value that does not parse or overflows
  (``raise_error`` runs inside the generated code, so no row reaches a writer);
* the lenient cast turns such values into NULL.

All of these are plain Catalyst expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by at least one decimal digit, after trimming spaces.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: str | Column, to: str) -> Column:
    """Parse ``c`` as an integer of type ``to``; NULL when it is not one or overflows."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast(to))


def strict_cast(c: str | Column, to: str, label: str | None = None) -> Column:
    """Cast text to ``to``; NULL stays NULL and any other unparseable value fails the job."""
    src = _col(c)
    name = label or (c if isinstance(c, str) else str(c))
    parsed = integer_text(src, to)
    failure = F.raise_error(
        F.concat(F.lit(f"strict cast of {name} to {to} failed on value '"), src, F.lit("'"))
    ).cast(to)
    return F.when(src.isNull(), F.lit(None).cast(to)).when(parsed.isNotNull(), parsed).otherwise(failure)


def strict_int(c: str | Column, label: str | None = None) -> Column:
    return strict_cast(c, "int", label)


def strict_long(c: str | Column, label: str | None = None) -> Column:
    return strict_cast(c, "bigint", label)


def lenient_int(c: str | Column) -> Column:
    """Cast text to int, turning anything that is not an integer into NULL. Never fails."""
    return integer_text(c, "int")


# Diplomatic passports begin with these four characters of the raw passport number.
DIPLOMAT_PREFIX = "0000"


def diplomat_flag(passport: str | Column = "Passport_Number") -> Column:
    """1 when the raw passport text starts with '0000', else 0; never NULL."""
    return F.when(_col(passport).startswith(DIPLOMAT_PREFIX), F.lit(1)).otherwise(F.lit(0))
