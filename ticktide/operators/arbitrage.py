"""Shop-versus-market arbitrage.

Shop listings are a small dimension; each listing is joined to every bronze
bar of its item, so the output grows with the bar history. Margins are
computed in 64-bit integers: a price times a currency rate can exceed the
32-bit range, and ANSI mode would raise on overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The shop that prices in units of a traded currency item, not in coins.
CURRENCY_STORE = "Glass Token Exchange"


def _long(c: str):
    return F.col(c).cast("bigint")


def shop_arbitrage(shops: DataFrame, bars: DataFrame,
                   exclude_stores: tuple[str, ...] = (CURRENCY_STORE,)) -> DataFrame:
    """Four margins per coin-priced listing and hour, without tax.

    ``sell_to_shop_* = buy_price - P``; ``buy_from_shop_* = P - sell_price``
    for ``P`` the hour's high or low price.
    """
    coin = shops.where(~F.col("store").isin(list(exclude_stores)))
    joined = coin.join(bars.select("id", "time", "avg1HourHigh", "avg1HourLow"), "id")
    return joined.select(
        "store", "name", "id", "stock", "time",
        (_long("buy_price") - _long("avg1HourHigh")).alias("sell_to_shop_high"),
        (_long("buy_price") - _long("avg1HourLow")).alias("sell_to_shop_low"),
        (_long("avg1HourHigh") - _long("sell_price")).alias("buy_from_shop_high"),
        (_long("avg1HourLow") - _long("sell_price")).alias("buy_from_shop_low"),
    )


def currency_rates(bars: DataFrame, currency: DataFrame) -> DataFrame:
    """Hourly high and low price of the currency item (``currency``: one id).

    Hours with several bars use the maximum of each price.
    """
    return (bars.join(currency.select("id"), "id", "left_semi").groupBy("time")
            .agg(F.max("avg1HourHigh").alias("rh"), F.max("avg1HourLow").alias("rl")))


def shop_arbitrage_fx(shops: DataFrame, bars: DataFrame, currency: DataFrame,
                      store: str = CURRENCY_STORE) -> DataFrame:
    """Eight margins for a shop priced in a traded currency item.

    For ``P`` in {high, low} and rate ``R`` in {high, low} of the currency
    that hour: ``sell_P_R = buy_price * R - P`` and
    ``buy_P_R = P - sell_price * R``; buying needs stock on hand.
    """
    listed = shops.where(F.col("store") == store)
    rates = currency_rates(bars, currency)
    joined = (listed.join(bars.select("id", "time", "avg1HourHigh", "avg1HourLow"), "id")
              .join(rates, "time"))
    in_stock = F.col("stock") > 0
    cols = []
    for p_name, p in (("h", "avg1HourHigh"), ("l", "avg1HourLow")):
        for r_name, r in (("rh", "rh"), ("rl", "rl")):
            cols.append((_long("buy_price") * _long(r) - _long(p)).alias(f"sell_{p_name}_{r_name}"))
    for p_name, p in (("h", "avg1HourHigh"), ("l", "avg1HourLow")):
        for r_name, r in (("rh", "rh"), ("rl", "rl")):
            cols.append(F.when(in_stock, _long(p) - _long("sell_price") * _long(r))
                        .alias(f"buy_{p_name}_{r_name}"))
    return joined.select("name", "id", "time", *cols)
