"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value of an unsigned 64-bit integer; wei amounts are clamped to it.
UINT64_MAX = 18446744073709551615


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round halves to even at ``digits`` places.

    The value is scaled to a whole number first, so Spark and DuckDB agree on
    near ties (0.545 to two places) instead of depending on decimal text.
    """
    c = col(c)
    if digits == 0:
        return F.bround(c, 0)
    scale = float(10 ** digits)
    return F.bround(c * F.lit(scale), 0) / F.lit(scale)


def clamp_uint64(c: str | Column) -> Column:
    """Clamp a wei amount to the unsigned 64-bit maximum, keeping decimal(20,0)."""
    c = col(c)
    cap = F.lit(str(UINT64_MAX)).cast("decimal(38,0)")
    return F.least(c.cast("decimal(38,0)"), cap).cast("decimal(20,0)")


def like_any(c: str | Column, patterns: Sequence[str]) -> Column:
    """SQL LIKE against any of the patterns ('_' matches one character)."""
    c = col(c)
    out = None
    for p in patterns:
        cond = c.like(p)
        out = cond if out is None else (out | cond)
    return out


def first_like(c: str | Column, cases: Sequence[tuple[str, str]]) -> Column:
    """Label of the first (pattern, label) whose LIKE pattern matches, else null."""
    c = col(c)
    expr = None
    for pattern, label in cases:
        expr = F.when(c.like(pattern), F.lit(label)) if expr is None else expr.when(c.like(pattern), F.lit(label))
    return expr


def classify(rules: Sequence[tuple[Column, str | Column]], default: str | Column | None = None) -> Column:
    """The label of the first (condition, label) whose condition holds, else ``default``.

    A CASE WHEN chain: a null condition counts as false, so rules are tested
    in order exactly as written.
    """
    def lit(v):
        return v if isinstance(v, Column) else F.lit(v)

    expr = None
    for cond, label in rules:
        expr = F.when(cond, lit(label)) if expr is None else expr.when(cond, lit(label))
    return expr if default is None else expr.otherwise(lit(default))


def wrap_native_symbols(pair_symbols: Iterable[str | Column]) -> list[Column]:
    """Map whole symbols ETH to WETH and BNB to WBNB; other symbols unchanged."""
    out = []
    for s in pair_symbols:
        s = col(s)
        out.append(F.when(s == "ETH", F.lit("WETH")).when(s == "BNB", F.lit("WBNB")).otherwise(s))
    return out


def wrapped_ticker_pair(ticker: str | Column) -> Column:
    """``ETH/USDT`` to ``WETHUSDT``: wrap each whole symbol, then drop the slash."""
    parts = F.split(col(ticker), "/")
    return F.array_join(
        F.transform(parts, lambda s: F.when(s == "ETH", F.lit("WETH")).when(s == "BNB", F.lit("WBNB")).otherwise(s)),
        "",
    )



def hours_between(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from start to end (10:59 to 11:01 is 1)."""
    s = F.unix_micros(F.date_trunc("hour", col(start)))
    e = F.unix_micros(F.date_trunc("hour", col(end)))
    return ((e - s) / F.lit(3_600_000_000)).cast("bigint")


def micros_between(start: str | Column, end: str | Column) -> Column:
    return F.unix_micros(col(end)) - F.unix_micros(col(start))


def ms_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in microseconds divided by 1000, as a double."""
    return micros_between(start, end).cast("double") / F.lit(1000.0)



def is_epoch(c: str | Column) -> Column:
    """True for the 1970-01-01 00:00:00 placeholder that means 'unknown'."""
    return F.unix_micros(col(c)) == F.lit(0)


def hex_to_decimal(c: str | Column) -> Column:
    """Hex quantity (``0x…``, up to 256 bits) to ``decimal(38,0)``.

    ``conv`` overflows above 64 bits, so the digits are split into 15-digit
    pieces, each converted and scaled by a power of 16. Values beyond 38
    decimal digits give NULL.
    """
    digits = F.lower(F.regexp_replace(col(c), "^0[xX]", ""))
    padded = F.lpad(digits, 75, "0")
    total = None
    for i in range(5):
        piece = F.conv(F.substring(padded, i * 15 + 1, 15), 16, 10).cast("decimal(38,0)")
        scale = 16 ** (15 * (4 - i))
        weight = F.lit(str(scale)).cast("decimal(38,0)") if scale < 10 ** 38 else None
        if weight is None:
            # The top piece would overflow unless it is zero.
            term = F.when(piece == 0, F.lit(0).cast("decimal(38,0)"))
        else:
            term = F.try_multiply(piece, weight)
        total = term if total is None else F.try_add(total, term)
    return F.when(F.length(digits) <= 75, total)


def parse_double_text(c: str | Column) -> Column:
    """Numeric text to double; empty, 'NaN', infinities and junk give NULL."""
    v = F.expr(f"try_cast({_sql(c)} as double)") if isinstance(c, str) else c.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _sql(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def blank_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(c != "", c)
