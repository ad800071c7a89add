"""What it costs to make items, recipe by recipe.

Unlike :mod:`ticktide.operators.recipes`, which prices all lines of an output together,
every sheet row is a recipe of its own here: alternatives compete instead of adding up.
An input is named, not numbered; of several items with its name the cheapest counts.
Recipes and item costs are dimensions; only the newest price per item is read from the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticktide.functions import after_tax, line_cost
from ticktide.operators.prices import filter_liquid
from ticktide.sources.dimensions import TIMES, catalog_names


def row_key(*columns: str) -> Column:
    """A short key for long text columns; equal values have equal keys."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)


def whole_recipes(sheets: DataFrame, catalog: DataFrame, min_qty: float | None = None) -> DataFrame:
    """``recipe, skill, output, xp, n_lines, qty, input``: the lines of fully readable sheet rows.

    Every line must be ``<qty> × <name>`` with a number (above ``min_qty``, if given), and the
    output and all inputs must be names of the catalog. Repeated sheet rows count once. ``xp`` is
    null where the sheet has no number.
    """
    rows = (sheets.where(F.col("level").isNotNull() & F.col("input_cost").isNotNull())
            .select("skill", F.col("level").alias("output"), "input_cost",
                    F.trim("num_needed").try_cast("double").alias("xp"),
                    row_key("skill", "level", "input_cost", "num_needed").alias("recipe"))
            .dropDuplicates(["recipe"]))
    parts = F.split("line", TIMES, 2)
    lines = rows.select("recipe", "skill", "output", "xp", F.explode(F.split("input_cost", "\n")).alias("line")) \
        .select("recipe", "skill", "output", "xp",
                F.trim(parts[0]).try_cast("double").alias("qty"),
                F.regexp_replace(F.get(parts, F.lit(1)), r"^\s+", "").alias("input"))
    names = catalog_names(catalog).select("name").distinct()
    known = (lines.join(names.select(F.col("name").alias("output")), "output", "left_semi")
             .join(names.select(F.col("name").alias("input"), F.lit(True).alias("found")), "input", "left"))
    good = F.col("found") & F.col("qty").isNotNull()
    if min_qty is not None:
        good = good & (F.col("qty") > min_qty)
    whole = (known.groupBy("recipe").agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(good).alias("n_good"))
             .where("n_lines = n_good").select("recipe", "n_lines"))
    return known.join(whole, "recipe").select("recipe", "skill", "output", "xp", "n_lines", "qty", "input")


def newest_prices(bars: DataFrame) -> DataFrame:
    """``id, high, low`` of each item's newest liquid bar; of several, the highest and the lowest.

    Only bars with all the prices asked for should be given. Partial maxima per item keep a
    much traded item out of a single task.
    """
    return (filter_liquid(bars).groupBy("id").agg(
        F.max(F.struct("time", F.col("avg1HourHigh").alias("price"))).alias("h"),
        F.max(F.struct("time", (-F.col("avg1HourLow")).alias("price"))).alias("l"))
        .select("id", F.col("h.price").alias("high"), (-F.col("l.price")).alias("low")))


def make_or_buy_cost(bars: DataFrame, sheets: DataFrame, catalog: DataFrame, rounds: int = 5) -> DataFrame:
    """The least each recipe item costs, bought or made: ``id, buy_price, cost``.

    A round prices every recipe with the costs of the round before, so chains of up to
    ``rounds`` recipes are found, and recipes that need each other come to an end. Recipes with
    an input that nobody sells or makes are left out. Each round's costs, one row per item, are
    checkpointed: plans stay as short as one round, and a lost executor repeats only that.
    """
    lines = whole_recipes(sheets, catalog, min_qty=0).checkpoint()
    names = catalog_names(catalog)
    recipe_names = lines.select(F.explode(F.array("output", "input")).alias("name")).distinct()
    buy = newest_prices(bars.where(F.col("avg1HourHigh").isNotNull()))
    items = (names.join(recipe_names, "name", "left_semi")
             .join(buy.select("id", F.col("high").alias("buy_price")), "id", "left"))
    costs = items.select("id", "name", "buy_price", F.col("buy_price").cast("double").alias("cost")).checkpoint()
    for _ in range(rounds):
        inputs = costs.groupBy(F.col("name").alias("input")).agg(F.min("cost").alias("input_cost"))
        made = (lines.join(inputs, "input").groupBy("recipe", "output", "n_lines")
                .agg(F.count("input_cost").alias("n_priced"), F.sum(F.col("qty") * F.col("input_cost")).alias("made"))
                .where("n_priced = n_lines").groupBy(F.col("output").alias("name")).agg(F.min("made").alias("made")))
        costs = costs.join(made, "name", "left").select(
            "id", "name", "buy_price", F.least(F.col("buy_price").cast("double"), "made").alias("cost")).checkpoint()
    return costs.where(F.col("cost").isNotNull()).select("id", "buy_price", "cost")


def skill_training_cost(bars: DataFrame, sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Worst-case profit per point of xp of every recipe, each skill's best first.

    Inputs are bought at their high price and the output is sold, taxed, at its low one, both
    from the item's newest liquid bar of any age. Recipes without xp or without a price for
    some item are left out.
    """
    both = bars.where(F.col("avg1HourHigh").isNotNull() & F.col("avg1HourLow").isNotNull())
    prices = newest_prices(both).join(catalog_names(catalog), "id")
    inputs = prices.groupBy(F.col("name").alias("input")).agg(F.min("high").alias("price"))
    costs = (whole_recipes(sheets, catalog).where("xp > 0").join(inputs, "input")
             .groupBy("recipe", "skill", "output", "xp", "n_lines")
             .agg(F.count(F.lit(1)).alias("n_priced"), F.sum(line_cost("price", "qty")).alias("cost"))
             .where("n_priced = n_lines"))
    sold = prices.select(F.col("name").alias("output"), F.col("id").alias("id_output"), "low")
    profit = costs.join(sold, "output").withColumn("profit_low_est", after_tax("low", "cost"))
    return (profit.select("skill", "id_output", "output", "xp", "profit_low_est",
                          (F.col("profit_low_est") / F.col("xp")).alias("profit_per_xp"))
            .orderBy("skill", F.desc("profit_per_xp"), "id_output"))
