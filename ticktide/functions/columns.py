"""Scalar column expressions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share of a sale the seller keeps after the exchange's tax.
TAX_KEEP = 0.98
# Fixed cost of one redemption (the rune spent on it), in coins.
REDEMPTION_FEE = 100
# Time zone the analysts read prices in.
DEFAULT_TZ = "America/New_York"

# Exact decimal used for money arithmetic, so rounding ties and sums do not
# depend on binary floating point or on the order rows are added in.
_MONEY = "decimal(38,10)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the decimal value, returned as double."""
    return F.round(_col(c).cast(_MONEY), scale).cast("double")


def line_cost(price: Column | str, qty: Column | str) -> Column:
    """Cost of one recipe line, ``round(price * qty, 1)``, as an exact decimal.

    Kept as a decimal so that summing line costs is exact; cast the sum to
    double at the end.
    """
    return F.round((_col(price).cast("double") * _col(qty)).cast(_MONEY), 1)


def after_tax(revenue: Column | str, cost: Column | str, keep: float = TAX_KEEP,
              scale: int = 2) -> Column:
    """``round(keep * revenue - cost, scale)`` in exact decimal, as double."""
    keep_dec = F.lit(str(keep)).cast("decimal(10,6)")
    value = keep_dec * _col(revenue).cast(_MONEY) - _col(cost).cast(_MONEY)
    return F.round(value, scale).cast("double")


def redemption_margin(value: Column | str, price: Column | str,
                      fee: int = REDEMPTION_FEE) -> Column:
    """Coins made by buying at ``price`` and redeeming for ``value``, 1 dp."""
    return round_half_up(_col(value).cast("double") - _col(price) - F.lit(fee), 1)


def parse_grouped_int(c: Column | str) -> Column:
    """Text price with thousands separators to int: ``"1,600"`` -> 1600.

    Anything that is not an integer once the commas are gone (``Not sold``,
    ``N/A``, empty) becomes null.
    """
    return F.regexp_replace(_col(c), ",", "").try_cast("int")


def file_epoch(path: Column | str) -> Column:
    """Epoch embedded in a landed file name ``..._<digits>.json``, else null."""
    digits = F.regexp_extract(_col(path), r"_(\d+)\.json$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def epoch_to_ntz(epoch: Column | str) -> Column:
    """Unix seconds to a zone-less UTC timestamp, whatever the session zone."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return origin + F.make_dt_interval(secs=_col(epoch).cast("decimal(18,6)"))


def local_time(epoch: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Unix seconds as wall-clock text ``yyyy-MM-dd HH:mm:ss`` in ``tz``."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), epoch_to_ntz(epoch))
    # A zone-less time as text; formatting it would pass through the session's zone.
    return local.cast("timestamp_ntz").cast("string")
