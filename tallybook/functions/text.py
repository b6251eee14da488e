"""Column expressions for the feed's text fields.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and can be used in batch and streaming plans alike.

Money is never handled as a double. Amount text is validated with a regular
expression and then rounded or truncated *as text*, digit by digit, before a
single cast to a decimal type, so no intermediate rounding can creep in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five transaction kinds the ledger understands, compared case-sensitively.
KINDS = ("deposit", "withdraw", "dispute", "resolve", "chargeback")
CONTROL_KINDS = ("dispute", "resolve", "chargeback")

# The characters of Unicode's White_Space property, the set trimmed from both
# ends of type and amount text (Spark's plain trim only removes spaces):
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad through hair space (U+2000-U+200A),
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A plain signed decimal with ASCII digits: 12, 12., .5, -3.25, +7. More than 34
# integer digits exceed the money type; such a row is quarantined.
_PLAIN_DECIMAL = r"^[+-]?(0*[0-9]{1,34}(\.[0-9]*)?|\.[0-9]+)$"

MONEY = "decimal(38,4)"
PRECISE = "decimal(38,10)"


def unicode_trim(col: Column) -> Column:
    """Trim Unicode white space from both ends of a string column."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def amount_is_valid(amount: Column) -> Column:
    """True when the amount text is null (meaning 0) or a plain decimal once trimmed."""
    return amount.isNull() | unicode_trim(amount).rlike(_PLAIN_DECIMAL)


def _parts(amount: Column) -> tuple[Column, Column, Column]:
    """Split valid amount text into (sign, integer digits, fraction digits).

    A null amount counts as zero. Callers must only use the result on rows
    where ``amount_is_valid`` holds.
    """
    t = F.coalesce(unicode_trim(amount), F.lit("0"))
    signed = t.startswith("-") | t.startswith("+")
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.when(signed, F.substring(t, 2, 1 << 30)).otherwise(t)
    int_digits = F.substring_index(body, ".", 1)
    int_digits = F.when(int_digits == "", F.lit("0")).otherwise(int_digits)
    frac_digits = F.when(body.contains("."), F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    return sign, int_digits, frac_digits


def _cut(amount: Column, places: int, dtype: str) -> Column:
    sign, int_digits, frac = _parts(amount)
    frac_n = F.rpad(F.substring(frac, 1, places), places, "0")
    return F.concat(sign, int_digits, F.lit("."), frac_n).try_cast(dtype)


def parse_amount(amount: Column) -> Column:
    """Exact value of the amount text as decimal(38,10), cut toward zero at 10 places."""
    return _cut(amount, 10, PRECISE)


def truncate_amount(amount: Column) -> Column:
    """Amount cut toward zero at 4 places, judged on every digit written (deposits)."""
    return _cut(amount, 4, MONEY)


def round_half_even_amount(amount: Column) -> Column:
    """Amount rounded to 4 places, ties to the even digit, on every digit written.

    The fifth fractional digit decides; on an exact 5 any later non-zero digit
    rounds away from zero, otherwise the fourth digit's parity decides. This
    avoids the double rounding a cast through a fixed scale would introduce.
    """
    sign, int_digits, frac = _parts(amount)
    frac4 = F.rpad(F.substring(frac, 1, 4), 4, "0")
    fifth = F.substring(F.concat(frac, F.lit("00000")), 5, 1)
    rest = F.substring(frac, 6, 1 << 30)
    rest_nonzero = rest.rlike("[1-9]")
    last_odd = F.substring(frac4, 4, 1).cast("int") % 2 == 1
    up = (fifth > "5") | ((fifth == "5") & (rest_nonzero | last_odd))
    magnitude = F.concat(int_digits, F.lit("."), frac4).try_cast(MONEY)
    magnitude = F.when(up, magnitude + F.lit("0.0001").cast(MONEY)).otherwise(magnitude)
    return F.when(sign == "-", -magnitude).otherwise(magnitude).cast(MONEY)


def with_amount_parts(df, amount: str = "amount"):
    """Add ``_sign``, ``_int`` and ``_frac`` (the pieces of the trimmed amount text).

    Done in separate projections so the trimmed text and its pieces are computed
    once per row and shared by every expression that posts the amount.
    """
    df = df.withColumn("_t", F.coalesce(unicode_trim(F.col(amount)), F.lit("0")))
    t = F.col("_t")
    signed = t.startswith("-") | t.startswith("+")
    df = df.withColumn("_sign", F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))).withColumn(
        "_body", F.when(signed, F.substring(t, 2, 1 << 30)).otherwise(t)
    )
    body = F.col("_body")
    int_digits = F.substring_index(body, ".", 1)
    df = df.withColumn("_int", F.when(int_digits == "", F.lit("0")).otherwise(int_digits)).withColumn(
        "_frac", F.when(body.contains("."), F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    )
    return df.drop("_t", "_body")


def posted_from_parts(kind: Column) -> Column:
    """The booked amount from ``with_amount_parts``: deposits cut, withdrawals half-even.

    Both use every digit written. The amount is cut at 4 places; a withdrawal then
    gains one unit of the last place if the digits left out are above a half, or
    exactly a half after an odd digit.
    """
    sign, int_digits, frac = F.col("_sign"), F.col("_int"), F.col("_frac")
    cut = F.concat(sign, int_digits, F.lit("."), F.rpad(F.substring(frac, 1, 4), 4, "0")).try_cast(MONEY)
    odd = F.substring(F.rpad(F.substring(frac, 1, 4), 4, "0"), 4, 1).isin("1", "3", "5", "7", "9")
    fifth = F.substring(frac, 5, 1)
    up = (fifth > "5") | ((fifth == "5") & (odd | F.substring(frac, 6, 1 << 30).rlike("[1-9]")))
    unit = F.when(sign == "-", F.lit("-0.0001")).otherwise(F.lit("0.0001")).cast(MONEY)
    rounded = F.when(up, cut + unit).otherwise(cut)
    return F.when(kind == "deposit", cut).when(kind == "withdraw", rounded).cast(MONEY)


def normalise_type(type_col: Column, type_aliases: dict[str, str] | None = None) -> Column:
    """Trimmed type text, with optional exact-match aliases applied (e.g. withdrawal)."""
    t = unicode_trim(type_col)
    for alias, kind in (type_aliases or {}).items():
        t = F.when(t == alias, F.lit(kind)).otherwise(t)
    return t


def type_is_valid(trimmed_type: Column) -> Column:
    return trimmed_type.isin(*KINDS)


def money_text(col: Column) -> Column:
    """Plain decimal text with exactly four fractional digits (0 -> 0.0000)."""
    return col.cast(MONEY).cast("string")
