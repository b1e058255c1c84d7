"""Exact decimal arithmetic as built-in Spark column expressions.

Spark divides decimals with a result scale that can shrink to six places, and
averages a decimal by first rounding to a few places, so ``round(avg(x), 2)``
can round a value that was below a half-cent boundary upwards.  The helpers
here keep every quotient exact: both operands are scaled to integers and one
integral division yields the rounded result directly.  All of them are plain
``Column`` expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martcraft.config import DEFAULT_CONFIG, MartConfig

# Ten times the least common multiple of 1..20.  A per-order mean score s/c
# becomes the integer s * RATING_UNITS / c, cut off below one unit.  It is exact
# for up to 20 rated reviews and, for any number, whenever the mean lies on a
# half-cent: 200 divides this number.  Sums of cut-off means fall short by less
# than a unit each, which the final rounding makes up for.
RATING_UNITS = 2_327_925_600

_WIDE = "decimal(38,0)"


def integral_div(a: Column, b: Column) -> Column:
    """``a div b``: the quotient truncated toward zero, as a long."""
    return F.call_function("div", a, b)


def round_div(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must be integral.  The result is ``decimal(18, scale)``
    (a long for ``scale == 0``) and is NULL when either side is NULL or the
    denominator is zero.  For a positive denominator the rounded value in units
    of ``10**-scale`` is ``(2 * 10**scale * |num| + den) div (2 * den)``.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    unit = 10 ** scale
    magnitude = integral_div(F.abs(n) * F.lit(2 * unit) + F.abs(d), F.abs(d) * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    if scale == 0:
        value = signed.cast("bigint")
    else:
        step = F.lit(Decimal(1).scaleb(-scale))
        value = (signed.cast("decimal(18,0)") * step).cast(f"decimal(18,{scale})")
    return F.when(d != 0, value)


def money_cents(amount: Column) -> Column:
    """A two-place decimal amount as an integral number of hundredths."""
    return (amount * F.lit(100)).cast(_WIDE)


def pct_text(num: Column, den: Column) -> Column:
    """``100 * num / den`` to two places, printed with two decimals and ``%``."""
    return F.concat(round_div(num * F.lit(100), den, 2).cast("string"), F.lit("%"))


def rescale_score(score: Column, config: MartConfig = DEFAULT_CONFIG, integral: bool = True) -> Column:
    """Brings ten-point scores back to the five-point scale.

    A score above ``max_score`` is divided by ``score_divisor``.  Integral
    scores drop the fraction (45 gives 4, 7 gives 0), as integer division does;
    fractional scores keep it (35.0 gives 3.5).  Other scores stay as they are.
    """
    if integral:
        scaled = integral_div(score, F.lit(config.score_divisor)).cast("int")
    else:
        scaled = score / F.lit(config.score_divisor)
    return F.when(score > config.max_score, scaled).otherwise(score)


def rating_units(score_sum: Column, score_count: Column) -> Column:
    """The mean ``score_sum / score_count`` in units of ``1 / RATING_UNITS``."""
    return integral_div(score_sum.cast(_WIDE) * F.lit(RATING_UNITS), score_count.cast(_WIDE))


def segment_label(total_orders: Column, config: MartConfig = DEFAULT_CONFIG) -> Column:
    """Order-count segment label of a mart row; bounds are inclusive."""
    expr = None
    for low, high, label in config.segments:
        test = total_orders >= low if high is None else total_orders.between(low, high)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(config.unknown_segment)


def segment_position(segment: Column, config: MartConfig = DEFAULT_CONFIG) -> Column:
    """Sort position of a segment label: configured order, unknown last."""
    expr = None
    for pos, (_, _, label) in enumerate(config.segments, start=1):
        expr = F.when(segment == label, pos) if expr is None else expr.when(segment == label, pos)
    return expr.otherwise(len(config.segments) + 1)


def month_name(ts: Column, config: MartConfig = DEFAULT_CONFIG) -> Column:
    """Localised name of the calendar month of ``ts``."""
    return F.element_at(F.array(*[F.lit(n) for n in config.month_names]), F.month(ts))


def whole_days(interval: Column) -> Column:
    """Whole days of a day-time interval; part days are dropped."""
    return F.extract(F.lit("DAY"), interval).cast("bigint")


# The same arithmetic as DuckDB SQL text, for check queries stated in SQL.

def sql_round_div(num: str, den: str, scale: int = 2) -> str:
    """DuckDB expression: ``num / den`` rounded half away from zero to ``scale`` places."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    q = f"({sign} * ((2 * {10 ** scale} * abs({n}) + abs({d})) // (2 * abs({d}))))"
    if scale == 0:
        value = f"CAST({q} AS BIGINT)"
    else:
        step = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))"
        value = f"CAST(CAST({q} AS DECIMAL(18,0)) * {step} AS DECIMAL(18,{scale}))"
    return f"(CASE WHEN {d} <> 0 THEN {value} END)"


def sql_money_cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def sql_pct_text(num: str, den: str) -> str:
    return f"(CAST({sql_round_div(f'({num}) * 100', den, 2)} AS VARCHAR) || '%')"


def sql_segment_label(total_orders: str, config: MartConfig = DEFAULT_CONFIG) -> str:
    parts = []
    for low, high, label in config.segments:
        test = f"{total_orders} >= {low}" if high is None else f"{total_orders} BETWEEN {low} AND {high}"
        parts.append(f"WHEN {test} THEN '{label}'")
    return f"(CASE {' '.join(parts)} ELSE '{config.unknown_segment}' END)"


def sql_segment_position(segment: str, config: MartConfig = DEFAULT_CONFIG) -> str:
    parts = [f"WHEN {segment} = '{label}' THEN {pos}" for pos, (_, _, label) in enumerate(config.segments, 1)]
    return f"(CASE {' '.join(parts)} ELSE {len(config.segments) + 1} END)"


def sql_month_name(ts: str, config: MartConfig = DEFAULT_CONFIG) -> str:
    names = ", ".join(f"'{n}'" for n in config.month_names)
    return f"([{names}])[month({ts})]"
