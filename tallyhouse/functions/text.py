"""Column expressions for normalising manually entered text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    substr,
    substring,
    upper,
    when,
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Lowercase representations of "true" used by the source systems.
TRUE_VALUES = ("true", "1", "yes")

BYTE_ORDER_MARK = "\ufeff"


def trim_whitespace(text: Column | str) -> Column:
    """Trim all Unicode whitespace; SQL ``trim`` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalised_sku(sku: Column | str) -> Column:
    """Trim and uppercase a SKU so that it matches across feeds. Blank values become null."""
    sku = col(sku) if isinstance(sku, str) else sku
    # Trimming by a character list is slow, so skip it when both ends are visible ASCII.
    is_trimmed = sku.between("!", "~") & substring(sku, -1, 1).between("!", "~")
    return upper(when(is_trimmed, sku).otherwise(nullif(trim_whitespace(sku), lit(""))))


def text_flag(text: Column | str) -> Column:
    """Parse a boolean flag, ignoring case. Nulls and values not in ``TRUE_VALUES`` are false."""
    return coalesce(lower(text).isin(*TRUE_VALUES), lit(False))


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the byte order mark (BOM) that spreadsheet programs write at the start of a file."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
