"""Exact integer amounts carried as decimal text.

Token amounts are unsigned or signed 256-bit integers, up to 78 decimal
digits, far wider than Spark's 38-digit decimals and far beyond a double.
They travel as text; every operation here is a Column expression that stays
inside the JVM and whole-stage code generation:

* ``parse_amount``   - validate and canonicalise raw text.
* ``sort_key``       - fixed-width text whose order is numeric order.
* limbs              - a value split into three signed 26-digit limbs, each a
  ``decimal(38,0)``. Sums of limbs are ordinary decimal sums, so Spark keeps
  its partial (map-side) aggregation; a single carry at the end turns them
  back into exact text. Each limb sum has twelve spare digits, enough for
  10^12 rows per group; beyond that ANSI mode raises rather than wraps.
* ``scale_amount``, ``round_amount``, ``display_amount``, ``amount_to_double``
  - display helpers, all exact except the deliberate double.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Widest amount: 2^256 - 1 has 78 decimal digits.
AMOUNT_DIGITS = 78
LIMB_DIGITS = 26
LIMB_TYPE = DecimalType(38, 0)
ZERO_ADDRESS = "0x" + "0" * 40

_INTEGER_TEXT = r"\A-?[0-9]+\z"
_DIGITS_UP = "0123456789"
_DIGITS_DOWN = "9876543210"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing

# White space trimmed around raw amounts: space, tab, newline, vertical tab,
# form feed, carriage return.
_EDGE_CHARS = " \t\n\x0b\f\r"


def trimmed(c) -> Column:
    """Text with leading and trailing white space removed."""
    return F.btrim(_col(c), F.lit(_EDGE_CHARS))


def is_amount(c) -> Column:
    """True when the trimmed text is an optional '-' and ASCII digits."""
    return F.coalesce(trimmed(c).rlike(_INTEGER_TEXT), F.lit(False))


def parse_amount(c) -> Column:
    """Canonical integer text, or NULL when the text is not a plain integer.

    Leading zeros are dropped and '-0' becomes '0', so parsing the result
    again gives the same text. One pattern match per value; the rest are
    plain trims.
    """
    t = trimmed(c)
    negative = t.startswith("-")
    digits = F.ltrim(F.when(negative, F.substring(t, 2, 1 << 20)).otherwise(t), F.lit("0"))
    magnitude = F.when(digits == "", F.lit("0")).otherwise(digits)
    canonical = F.when(negative & (magnitude != "0"), F.concat(F.lit("-"), magnitude)) \
        .otherwise(magnitude)
    return F.when(t.rlike(_INTEGER_TEXT), canonical)


def _sign_and_magnitude(canon) -> tuple[Column, Column]:
    c = _col(canon)
    negative = c.startswith("-")
    magnitude = F.when(negative, F.substring(c, 2, 1 << 20)).otherwise(c)
    return negative, magnitude


def _guard_width(magnitude: Column, width: int = AMOUNT_DIGITS) -> Column:
    return F.when(F.length(magnitude) > width,
                  F.raise_error(F.lit(f"amount wider than {width} digits"))).otherwise(magnitude)


# ---------------------------------------------------------------- sort key

def sort_key(canon) -> Column:
    """79-character key whose text order is the signed numeric order.

    Non-negative values: '1' then the value padded to 78 digits. Negative
    values: '0' then the nines' complement of the padded magnitude, so larger
    magnitudes sort first. NULL stays NULL. Input must be canonical.
    """
    c = _col(canon)
    negative, magnitude = _sign_and_magnitude(c)
    padded = F.lpad(_guard_width(magnitude), AMOUNT_DIGITS, "0")
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .when(negative, F.concat(F.lit("0"), F.translate(padded, _DIGITS_UP, _DIGITS_DOWN))) \
        .otherwise(F.concat(F.lit("1"), padded))


def numeric_order(canon) -> tuple[Column, Column]:
    """Two keys that sort canonical amounts of any width in numeric order.

    Numbers sort by sign and length first, then by their digits; of negative
    ones the longer and the larger digits come first.
    """
    negative, magnitude = _sign_and_magnitude(_col(canon))
    return (F.when(negative, -F.length(magnitude)).otherwise(F.length(magnitude)),
            F.when(negative, F.translate(magnitude, _DIGITS_UP, _DIGITS_DOWN)).otherwise(magnitude))


# ---------------------------------------------------------------- limbs

@dataclass(frozen=True)
class Limbs:
    """A signed integer as high * B^2 + mid * B + low with B = 10^26."""

    high: Column
    mid: Column
    low: Column

    def alias(self, prefix: str) -> list[Column]:
        return [self.high.alias(f"{prefix}_h"), self.mid.alias(f"{prefix}_m"),
                self.low.alias(f"{prefix}_l")]

    def sum(self) -> "Limbs":
        return Limbs(F.sum(self.high), F.sum(self.mid), F.sum(self.low))

    def over(self, window) -> "Limbs":
        return Limbs(self.high.over(window), self.mid.over(window), self.low.over(window))

    def coalesce_zero(self) -> "Limbs":
        z = F.lit(0).cast(LIMB_TYPE)
        return Limbs(F.coalesce(self.high, z), F.coalesce(self.mid, z), F.coalesce(self.low, z))

    def __add__(self, other: "Limbs") -> "Limbs":
        return Limbs((self.high + other.high).cast(LIMB_TYPE),
                     (self.mid + other.mid).cast(LIMB_TYPE),
                     (self.low + other.low).cast(LIMB_TYPE))

    def __neg__(self) -> "Limbs":
        return Limbs((-self.high).cast(LIMB_TYPE), (-self.mid).cast(LIMB_TYPE),
                     (-self.low).cast(LIMB_TYPE))

    def __sub__(self, other: "Limbs") -> "Limbs":
        return self + (-other)

    def text(self) -> Column:
        return limbs_to_text(self)


def limbs_of(prefix: str) -> Limbs:
    """Limbs stored as columns ``<prefix>_h``, ``<prefix>_m``, ``<prefix>_l``."""
    return Limbs(F.col(f"{prefix}_h"), F.col(f"{prefix}_m"), F.col(f"{prefix}_l"))


def to_limbs(canon) -> Limbs:
    """Split canonical integer text into three signed limbs (NULL stays NULL)."""
    negative, magnitude = _sign_and_magnitude(canon)
    padded = F.lpad(_guard_width(magnitude), AMOUNT_DIGITS, "0")

    def part(start: int) -> Column:
        value = F.substring(padded, start, LIMB_DIGITS).cast(LIMB_TYPE)
        return F.when(negative, -value).otherwise(value).cast(LIMB_TYPE)

    return Limbs(part(1), part(1 + LIMB_DIGITS), part(1 + 2 * LIMB_DIGITS))


def constant_limbs(value: int) -> Limbs:
    """Limbs of a Python integer literal."""
    sign = -1 if value < 0 else 1
    base = 10 ** LIMB_DIGITS
    mag = abs(value)
    parts = [(mag // base ** 2), (mag // base) % base, mag % base]
    if parts[0] >= 10 ** 38:
        raise ValueError("constant too wide")
    return Limbs(*[F.lit(str(sign * p)).cast(LIMB_TYPE) for p in parts])


def _carry(l: Column, m: Column, h: Column) -> tuple[Column, Column, Column]:
    """Move everything above 10^26 upwards; low and mid end in [0, 10^26)."""
    base = F.lit(str(10 ** LIMB_DIGITS)).cast(LIMB_TYPE)
    low = F.pmod(l, base).cast(LIMB_TYPE)
    mid_in = (m + ((l - low) / base).cast(LIMB_TYPE)).cast(LIMB_TYPE)
    mid = F.pmod(mid_in, base).cast(LIMB_TYPE)
    high = (h + ((mid_in - mid) / base).cast(LIMB_TYPE)).cast(LIMB_TYPE)
    return low, mid, high


def is_positive(limbs: Limbs) -> Column:
    """Whether summed limbs stand for a number above 0."""
    low, mid, high = _carry(limbs.low, limbs.mid, limbs.high)
    return (high >= 0) & (F.greatest(low, mid, high) > 0)


def comparable(limbs: Limbs) -> Column:
    """Summed limbs as a struct (h, m, l) that compares like the number."""
    low, mid, high = _carry(limbs.low, limbs.mid, limbs.high)
    return F.struct(high.alias("h"), mid.alias("m"), low.alias("l"))


def limbs_to_text(limbs: Limbs) -> Column:
    """Exact signed integer text of summed limbs: no leading zeros, no '-0'.

    After one carry low and mid lie in [0, 10^26) and only high can be
    negative, in which case the whole value is negative. Its magnitude is
    then (-high - 1) * B^2 + (B^2 - mid * B - low), written limb by limb
    with the borrow decided by which lower limbs are zero.
    """
    low, mid, high = _carry(limbs.low, limbs.mid, limbs.high)
    base = F.lit(str(10 ** LIMB_DIGITS)).cast(LIMB_TYPE)
    negative = high < 0
    low_zero = low == 0
    both_zero = low_zero & (mid == 0)
    n_high = F.when(both_zero, -high).otherwise(-high - 1)
    n_mid = F.when(both_zero, F.lit(0)).when(low_zero, base - mid).otherwise(base - mid - 1)
    n_low = F.when(low_zero, F.lit(0)).otherwise(base - low)

    def digits(h: Column, m: Column, l: Column) -> Column:
        return F.concat(h.cast(LIMB_TYPE).cast("string"),
                        F.lpad(m.cast(LIMB_TYPE).cast("string"), LIMB_DIGITS, "0"),
                        F.lpad(l.cast(LIMB_TYPE).cast("string"), LIMB_DIGITS, "0"))

    text = F.when(negative, F.concat(F.lit("-"), digits(n_high, n_mid, n_low))) \
        .otherwise(digits(high, mid, low))
    return F.regexp_replace(text, "^(-?)0+(?=[0-9])", "$1")


def sum_amount(canon) -> Column:
    """Aggregate: exact sum of canonical integer text, '0' for no values."""
    return limbs_to_text(to_limbs(canon).sum().coalesce_zero())


def decrement_digits(digits) -> Column:
    """Digit text (at least 1) minus one, borrowing through trailing zeros."""
    pattern = "^([0-9]*?)([1-9])(0*)$"
    d = _col(digits)
    shrunk = F.concat(F.regexp_extract(d, pattern, 1),
                      (F.regexp_extract(d, pattern, 2).cast("int") - 1).cast("string"),
                      F.translate(F.regexp_extract(d, pattern, 3), "0", "9"))
    return F.regexp_replace(shrunk, "^0+(?=[0-9])", "")


def plus_one(canon) -> Column:
    """Exact ``canon + 1`` as canonical text (NULL stays NULL)."""
    c = _col(canon)
    negative, magnitude = _sign_and_magnitude(c)
    smaller = decrement_digits(magnitude)
    return F.when(negative, F.when(smaller == "0", F.lit("0"))
                  .otherwise(F.concat(F.lit("-"), smaller))) \
        .otherwise(increment_digits(magnitude))


# ---------------------------------------------------------------- display

def _abs_text(canon) -> tuple[Column, Column]:
    return _sign_and_magnitude(canon)


def group_thousands(digits) -> Column:
    """Insert ',' between groups of three digits counted from the right."""
    return F.regexp_replace(_col(digits), r"(?<=[0-9])(?=([0-9]{3})+$)", ",")


def scale_amount(canon, decimals: int, trim_zeros: bool = True) -> Column:
    """Exact decimal rendering of an integer amount at ``decimals`` places.

    The magnitude is padded to at least ``decimals + 1`` digits, the last
    ``decimals`` digits become the fraction (trailing zeros dropped when
    ``trim_zeros``), the whole part is grouped in threes. No rounding.
    """
    c = _col(canon)
    negative, magnitude = _abs_text(c)
    if decimals == 0:
        body = group_thousands(magnitude)
    else:
        padded = F.lpad(magnitude, F.greatest(F.length(magnitude), F.lit(decimals + 1)), "0")
        dotted = F.regexp_replace(padded, "^([0-9]+)([0-9]{%d})$" % decimals, "$1.$2")
        body = F.regexp_replace(dotted, r"(?<=[0-9])(?=([0-9]{3})+\.)", ",")
        if trim_zeros:
            body = F.regexp_replace(F.regexp_replace(body, "0+$", ""), r"\.$", "")
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), body)
    return F.when(c.isNull(), F.lit(None).cast("string")) \
        .otherwise(F.regexp_replace(signed, r"^-(?=0(\.0*)?$)", ""))


def increment_digits(digits) -> Column:
    """Digit text plus one, with the carry rippling through trailing nines.

    The digits are split as head + last non-nine digit + trailing nines;
    a leading '0' guard makes an all-nines text grow by one digit.
    """
    guarded = F.concat(F.lit("0"), _col(digits))
    head = F.regexp_extract(guarded, "^([0-9]*?)([0-8])(9*)$", 1)
    last = F.regexp_extract(guarded, "^([0-9]*?)([0-8])(9*)$", 2)
    nines = F.regexp_extract(guarded, "^([0-9]*?)([0-8])(9*)$", 3)
    grown = F.concat(head, (last.cast("int") + 1).cast("string"), F.translate(nines, "9", "0"))
    return F.regexp_replace(grown, "^0+(?=[0-9])", "")


def round_amount(canon, decimals: int, keep: int) -> Column:
    """Round from ``decimals`` to ``keep`` places, half away from zero.

    Returns the integer text of the value in units of 10^-keep:
    floor((|v| + 5 * 10^(drop-1)) / 10^drop) with the sign restored, where
    drop = decimals - keep. Done on the digits: cut the last ``drop`` digits
    and add one when the first cut digit is 5 or more. No '-0'.
    """
    drop = decimals - keep
    c = _col(canon)
    if drop <= 0:
        return c if drop == 0 else F.when(c.isNull() | (c == "0"), c) \
            .otherwise(F.concat(c, F.lit("0" * (-drop))))
    negative, magnitude = _abs_text(c)
    padded = F.lpad(magnitude, F.greatest(F.length(magnitude), F.lit(drop + 1)), "0")
    kept = F.regexp_extract(padded, "^([0-9]+)[0-9]{%d}$" % drop, 1)
    round_up = F.regexp_extract(padded, "([0-9])[0-9]{%d}$" % (drop - 1), 1) >= "5"
    rounded = F.when(round_up, increment_digits(kept)) \
        .otherwise(F.regexp_replace(kept, "^0+(?=[0-9])", ""))
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), rounded)
    return F.when(c.isNotNull(), F.regexp_replace(signed, "^-(?=0$)", ""))


def display_amount(canon, decimals: int) -> Column:
    """Display text: the full fraction below one unit, else two padded places.

    keep = decimals when |v| < 10^decimals, otherwise min(2, decimals); the
    value is rounded to ``keep`` places (half away from zero) and rendered
    with grouping and exactly ``keep`` fraction digits.
    """
    c = _col(canon)
    _, magnitude = _abs_text(c)
    keep = min(2, decimals)
    below_one = F.length(magnitude) <= decimals
    small = scale_amount(c, decimals, trim_zeros=False)
    large = scale_amount(round_amount(c, decimals, keep), keep, trim_zeros=False)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(below_one, small).otherwise(large)


def amount_to_double(canon, decimals: int) -> Column:
    """Approximate magnitude v / 10^decimals for charts.

    The whole units and the remainder are split exactly on the text first,
    each converted to double, then added, so the only error is the final
    rounding to double.
    """
    negative, magnitude = _abs_text(canon)
    if decimals == 0:
        value = magnitude.cast("double")
    else:
        padded = F.lpad(magnitude, F.greatest(F.length(magnitude), F.lit(decimals + 1)), "0")
        whole = padded.substr(F.lit(1), F.length(padded) - decimals).cast("double")
        rest = padded.substr(F.length(padded) - decimals + 1, F.lit(decimals)).cast("double")
        value = whole + rest / F.lit(10.0 ** decimals)
    return F.when(_col(canon).isNull(), F.lit(None).cast("double")) \
        .when(negative, -value).otherwise(value)


# ---------------------------------------------------------------- staged text
#
# ``limbs_to_text`` reuses intermediate values several times; as one Column
# tree it grows large and slows analysis and code generation. The DataFrame
# helpers below compute the same result in three small projections, each
# referring to the previous one's columns. Spark does not merge projections
# when that would copy non-trivial expressions, so every step is evaluated
# once per row.

def limb_sums(canon, prefix: str) -> list[Column]:
    """Aggregate expressions: the limb sums of ``canon`` as ``<prefix>_h/_m/_l``
    (0 when there are no values)."""
    return to_limbs(canon).sum().coalesce_zero().alias(prefix)


def with_limb_difference(df, left: str, right: str, prefix: str):
    """Add ``<prefix>_*`` = ``<left>_*`` - ``<right>_*`` (limb by limb)."""
    return df.select("*", *(limbs_of(left) - limbs_of(right)).alias(prefix))


def with_limb_text(df, prefix: str, name: str, drop: bool = True):
    """Add column ``name``: the exact integer text of limbs ``<prefix>_*``.

    Written as SQL expressions, one parse per projection, which keeps plan
    construction cheap when a job renders several sums.
    """
    base = f"CAST('{10 ** LIMB_DIGITS}' AS DECIMAL(38,0))"
    dec = "DECIMAL(38,0)"
    h, m, low = (f"`{prefix}_{p}`" for p in "hml")
    lo, mi_in, mi, hi = (f"`_{prefix}_{t}`" for t in ("lo", "mi_in", "mi", "hi"))
    step1 = df.selectExpr(
        "*", f"CAST(pmod({low}, {base}) AS {dec}) AS {lo}",
        f"CAST({m} + CAST(({low} - pmod({low}, {base})) / {base} AS {dec}) AS {dec}) AS {mi_in}")
    step2 = step1.selectExpr(
        "*", f"CAST(pmod({mi_in}, {base}) AS {dec}) AS {mi}",
        f"CAST({h} + CAST(({mi_in} - pmod({mi_in}, {base})) / {base} AS {dec}) AS {dec}) AS {hi}")

    def digits(a: str, b: str, c: str) -> str:
        return (f"concat(CAST(CAST({a} AS {dec}) AS STRING), "
                f"lpad(CAST(CAST({b} AS {dec}) AS STRING), {LIMB_DIGITS}, '0'), "
                f"lpad(CAST(CAST({c} AS {dec}) AS STRING), {LIMB_DIGITS}, '0'))")

    both_zero = f"({lo} = 0 AND {mi} = 0)"
    n_high = f"CASE WHEN {both_zero} THEN -{hi} ELSE -{hi} - 1 END"
    n_mid = (f"CASE WHEN {both_zero} THEN 0 WHEN {lo} = 0 THEN {base} - {mi} "
             f"ELSE {base} - {mi} - 1 END")
    n_low = f"CASE WHEN {lo} = 0 THEN 0 ELSE {base} - {lo} END"
    text = (f"CASE WHEN {hi} < 0 THEN concat('-', {digits(n_high, n_mid, n_low)}) "
            f"ELSE {digits(hi, mi, lo)} END")
    out = step2.selectExpr("*", f"regexp_replace({text}, '^(-?)0+(?=[0-9])', '$1') AS `{name}`") \
        .drop(*(t.strip("`") for t in (lo, mi_in, mi, hi)))
    if drop:
        out = out.drop(f"{prefix}_h", f"{prefix}_m", f"{prefix}_l")
    return out
