"""Column expressions for codes, identifiers and flags.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The payment denial code that marks a denied claim.
DENIED_CODE = "0"

# Provider identifiers that stand for "no provider", compared after removing
# trailing blanks (null is invalid as well).
INVALID_PROVIDER_IDS = ("", "0000000000", "9999999999")

# Labels for the kinds of unusable provider identifier, in the order checked.
PROVIDER_ID_KINDS = (("blank", ""), ("zeros", "0000000000"), ("nines", "9999999999"))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c: str | Column, width: int = 5, fill: str = "0") -> Column:
    """Left-pad codes shorter than ``width``; longer codes stay unchanged.

    ``lpad`` alone would cut a longer code down to ``width`` characters.
    """
    c = col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, fill)).otherwise(c)


def denial_flag(code: str | Column, denied_code: str = DENIED_CODE) -> Column:
    """1 when the code, trailing blanks removed, equals the denied code; else 0.

    A null code gives 0; '00' and ' 0' are not denials.
    """
    return F.when(F.rtrim(col(code)) == F.lit(denied_code), F.lit(1)).otherwise(F.lit(0))


def is_valid_provider(npi: str | Column, invalid=INVALID_PROVIDER_IDS) -> Column:
    """True when the provider identifier is usable (never null)."""
    c = col(npi)
    return c.isNotNull() & ~F.rtrim(c).isin(list(invalid))


def provider_id_kind(npi: str | Column) -> Column:
    """'null', 'blank', 'zeros' or 'nines' for unusable identifiers, null for usable ones."""
    c = col(npi)
    trimmed = F.rtrim(c)
    expr = F.when(c.isNull(), F.lit("null"))
    for label, value in PROVIDER_ID_KINDS:
        expr = expr.when(trimmed == F.lit(value), F.lit(label))
    return expr


def whole_number(text: str | Column, truncate: bool = True) -> Column:
    """Integer value of a numeric text; null when not a number.

    '05', '5.0' and ' 5 ' give 5.  A fraction is truncated toward zero, or null without
    ``truncate``.  Casts to double also take texts such as '5d', so a pattern goes first.
    """
    bare = F.trim(col(text))
    as_double = F.when(bare.rlike(r"^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$"), bare.try_cast("double"))
    finite = as_double.isNotNull() & (F.abs(as_double) < F.lit(2147483648.0))
    if not truncate:
        finite &= as_double == F.floor(as_double)
    return F.when(finite, F.floor(F.abs(as_double)) * F.signum(as_double)).cast("int")


def empty_as_null(c: str | Column) -> Column:
    """Null for an empty string, the value otherwise."""
    c = col(c)
    return F.when(c == F.lit(""), F.lit(None)).otherwise(c)


def normalized_label(c: str | Column) -> Column:
    """Upper-cased text with surrounding blanks removed; null when empty."""
    return empty_as_null(F.upper(F.trim(col(c))))
