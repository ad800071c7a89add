"""Recipe (bill-of-materials) pricing.

A recipe turns input items into one output item. Resolved recipe lines are
``output, input_qty, input, skill, id_output, id_input``; all lines of all
sheet rows with the same ``(id_output, skill)`` form one recipe, repeats
included, exactly as the sheets list them.

Prices are hourly bars. The pricing functions take a price frame with one
row per ``(id, time)``. Every line becomes two legs, its recipe's output and
its input, and the legs are joined to the price frame once; one aggregate
then yields, per ``(time, id_output, skill)``, the output's price, the number
of priced input lines and the summed line costs, so a recipe is only
reported when its output and every input are priced.

Money is summed as exact decimals and cast to double at the end: a line
cost is ``round(price * qty, 1)``, half away from zero, and the sums do not
depend on the order rows are added in.

Scale: recipe lines are a small dimension; the work grows with items x
hours of the price history. Grids of item x hour are built by exploding the
set of observed hours, whose size is bounded by the length of the history
(one value per hour), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticktide.functions import after_tax, line_cost, round_half_up
from ticktide.functions.columns import TAX_KEEP
from ticktide.operators.prices import (
    MEASURES,
    latest_per_item,
    latest_time,
    one_bar_per_hour,
)
from ticktide.sources.dimensions import (
    TIMES,
    read_recipe_lines,
    resolve_recipe_lines,
)

_BAR_STRUCT = ("struct<time: bigint, avg1HourHigh: int, avg1HourHighVolume: int, "
               "avg1HourLow: int, avg1HourLowVolume: int>")

PROFIT_COLUMNS = [
    "time", "output", "skill", "output_avg_high", "output_high_volume",
    "output_avg_low", "output_low_volume", "id_output", "total_input_cost_high",
    "total_input_cost_low", "profit_low_est", "profit_high_est",
]


def recipe_lines(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readable sheet lines resolved to catalog ids by exact name."""
    return resolve_recipe_lines(read_recipe_lines(sheets), catalog)


def recipe_item_universe(lines: DataFrame) -> DataFrame:
    """Distinct ids that are the output or an input of some line."""
    return (lines.select(F.explode(F.array("id_output", "id_input")).alias("id"))
            .distinct())


def traded_recipe_items(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Recipe items that traded, with their number of distinct hours."""
    return (bars.join(universe, "id", "left_semi").groupBy("id")
            .agg(F.count_distinct("time").cast("bigint").alias("hours")))


def observed_hours(bars: DataFrame) -> Column:
    """Sorted array of the distinct hours in ``bars``, as a scalar subquery.

    Its length is the number of distinct hours in the history (bounded by
    the time span, one entry per hour), not the number of rows.
    """
    return bars.select(F.sort_array(F.collect_set("time"))).scalar()


def _legs(lines: DataFrame) -> DataFrame:
    """Each line as two legs: its recipe's output and its input.

    Joining legs to a price frame once prices outputs and inputs together,
    so the price frame is computed and shuffled a single time. ``n_lines``
    (lines per recipe) rides along; lines are a small dimension.
    """
    per_recipe = Window.partitionBy("id_output", "skill")
    counted = lines.withColumn("n_lines", F.count(F.lit(1)).over(per_recipe))
    leg = F.explode(F.array(
        F.struct(F.lit(True).alias("is_output"), F.col("id_output").alias("id"),
                 F.lit(None).cast("double").alias("qty")),
        F.struct(F.lit(False).alias("is_output"), F.col("id_input").alias("id"),
                 F.col("input_qty").alias("qty"))))
    return counted.select("id_output", "skill", "output", "n_lines", leg.alias("leg")) \
        .select("id_output", "skill", "output", "n_lines", "leg.*")


def recipe_costs(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Per ``(time, id_output, skill)`` where the output or an input is
    priced: the output's price, line counts, and summed line costs on both
    sides (null line costs skipped).

    ``prices`` holds one row per ``(id, time)``.
    """
    priced = _legs(lines).join(prices, "id")
    out = F.col("is_output")
    inp = ~F.col("is_output")

    def out_max(c: str):
        return F.max(F.when(out, F.col(c)))

    def in_sum(c: str):
        return F.sum(F.when(inp, line_cost(c, "qty")))

    return priced.groupBy("time", "id_output", "skill", "output").agg(
        F.max("n_lines").alias("n_lines"),
        F.count_if(out).alias("n_output"),
        F.count_if(inp).alias("n_priced"),
        out_max("avg1HourHigh").alias("output_avg_high"),
        out_max("avg1HourHighVolume").alias("output_high_volume"),
        out_max("avg1HourLow").alias("output_avg_low"),
        out_max("avg1HourLowVolume").alias("output_low_volume"),
        in_sum("avg1HourHigh").alias("cost_high"),
        in_sum("avg1HourLow").alias("cost_low"),
        F.count(F.when(inp, F.col("avg1HourHigh"))).alias("n_high"),
        F.count(F.when(inp, F.col("avg1HourLow"))).alias("n_low"),
        F.sum(F.when(inp, F.col("avg1HourHigh") * F.col("qty"))).alias("sum_high"),
        F.sum(F.when(inp, F.col("avg1HourLow") * F.col("qty"))).alias("sum_low"),
    )


def profit_from_prices(lines: DataFrame, prices: DataFrame, keep: float = TAX_KEEP,
                       allow_partial: bool = False) -> DataFrame:
    """Worst- and best-case after-tax profit per recipe and priced hour.

    Sides cross: the worst case sells the output at its low price and buys
    inputs at their high price. By default only recipes whose every input is
    priced are reported; ``allow_partial`` sums the priced lines instead.
    """
    costs = recipe_costs(lines, prices).where(F.col("n_output") > 0)
    if not allow_partial:
        costs = costs.where(F.col("n_priced") == F.col("n_lines"))
    return costs.select(
        "time", "output", "skill", "output_avg_high", "output_high_volume",
        "output_avg_low", "output_low_volume", "id_output",
        F.col("cost_high").cast("double").alias("total_input_cost_high"),
        F.col("cost_low").cast("double").alias("total_input_cost_low"),
        after_tax("output_avg_low", "cost_high", keep).alias("profit_low_est"),
        after_tax("output_avg_high", "cost_low", keep).alias("profit_high_est"),
    )


def latest_prices(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Each item's bar at its own newest time, one row per item.

    One partial aggregate: ``max`` over ``(time, measures)`` picks the newest
    time and, among repeated bars of that hour, the largest high price (then
    volumes and low price), matching :func:`one_bar_per_hour`.
    """
    own = bars.join(items.select("id").distinct(), "id", "left_semi")
    newest = F.max(F.struct("time", *MEASURES)).alias("_bar")
    return (own.groupBy("id").agg(newest)
            .select("id", *[F.col(f"_bar.{m}").alias(m) for m in MEASURES],
                    F.col("_bar.time").alias("time")))


def recipe_profit(bars: DataFrame, lines: DataFrame, keep: float = TAX_KEEP,
                  allow_partial: bool = False) -> DataFrame:
    """Recipe profit for the newest hour, imputing last-known prices.

    ``bars`` are the priced bars (liquid, catalogued; repeated rows change
    nothing); ``T`` is their newest time. Each recipe item is priced at its bar at ``T``, or
    else at its last-known bar (volumes included) restamped to ``T``, as in
    :func:`ticktide.operators.prices.impute_latest_prices`. Items never
    priced make their recipes drop out unless ``allow_partial``.
    """
    prices = latest_prices(bars, recipe_item_universe(lines)) \
        .withColumn("time", latest_time(bars))
    return profit_from_prices(lines, prices, keep, allow_partial)


def recipe_input_cost(bars: DataFrame, lines: DataFrame) -> DataFrame:
    """Summed input cost per recipe for the newest hour, observed prices only.

    A recipe is reported when every line's input has a bar in that hour;
    its output need not be priced.
    """
    at_now = one_bar_per_hour(latest_snapshot_of(bars))
    costs = recipe_costs(lines, at_now).where(F.col("n_priced") == F.col("n_lines"))
    return costs.select(
        "time", "id_output", "skill",
        F.col("cost_high").cast("double").alias("total_input_cost_high"),
        F.col("cost_low").cast("double").alias("total_input_cost_low"),
    )


def latest_snapshot_of(bars: DataFrame) -> DataFrame:
    """Bars at the table-wide newest time."""
    return bars.where(F.col("time") == latest_time(bars))


def recipe_profit_same_side(bars: DataFrame, lines: DataFrame, keep: float = TAX_KEEP) -> DataFrame:
    """Unrounded profit from observed prices only, high against high and
    low against low, for every hour where the output and all inputs have a
    bar. A null price anywhere in a recipe makes that side null."""
    costs = recipe_costs(lines, one_bar_per_hour(bars))
    full = costs.where((F.col("n_output") > 0) & (F.col("n_priced") == F.col("n_lines")))
    return full.select(
        "time", "id_output", "skill",
        F.when(F.col("n_high") == F.col("n_lines"),
               F.lit(keep) * F.col("output_avg_high") - F.col("sum_high"))
         .alias("high_side_profit"),
        F.when(F.col("n_low") == F.col("n_lines"),
               F.lit(keep) * F.col("output_avg_low") - F.col("sum_low"))
         .alias("low_side_profit"),
    )


def fill_price_gaps(bars: DataFrame, items: DataFrame, mode: str = "previous") -> DataFrame:
    """Dense item x hour price history, gaps filled.

    Hours are the distinct observed hours of ``bars`` (not a calendar);
    items are the ids of ``items`` that have some bar.

    * ``mode="previous"``: rows from each item's first bar on; a gap takes
      the item's latest earlier bar, restamped. Never reads a later hour.
    * ``mode="latest"``: every hour; a gap takes the item's newest bar,
      which can lie in the future of that hour.

    ``filled`` marks restamped rows; observed rows are never altered.
    """
    hours = observed_hours(bars)
    own = one_bar_per_hour(bars.join(items.select("id").distinct(), "id", "left_semi"))
    if mode == "latest":
        newest = latest_per_item(own).select(
            "id", *[F.col(m).alias(f"_last_{m}") for m in MEASURES])
        grid = newest.select("id", F.explode(hours).alias("time"), *newest.columns[1:])
        dense = grid.join(own.withColumn("_seen", F.lit(True)), ["id", "time"], "left")
        return dense.select(
            "id", "time",
            *[F.when(F.col("_seen").isNotNull(), F.col(m)).otherwise(F.col(f"_last_{m}"))
              .alias(m) for m in MEASURES],
            F.col("_seen").isNull().alias("filled"))
    if mode != "previous":
        raise ValueError(f"unknown fill mode {mode!r}")
    # Grid rows and observed bars share one window per item: observed rows
    # sort before the grid row of their hour, and each grid row carries the
    # last bar seen so far. One shuffle (by item) instead of a join followed
    # by a window.
    first = own.groupBy("id").agg(F.min("time").alias("_first"))
    grid = (first.select("id", "_first", F.explode(hours).alias("time"))
            .where(F.col("time") >= F.col("_first"))
            .select("id", "time", F.lit(None).cast(_BAR_STRUCT).alias("_bar"),
                    F.lit(True).alias("_grid")))
    observed = own.select("id", "time", F.struct("time", *MEASURES).alias("_bar"),
                          F.lit(False).alias("_grid"))
    w = (Window.partitionBy("id").orderBy("time", "_grid")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (grid.unionByName(observed)
               .withColumn("_fill", F.last("_bar", ignorenulls=True).over(w))
               .where("_grid"))
    return carried.select(
        "id", "time", *[F.col(f"_fill.{m}").alias(m) for m in MEASURES],
        (F.col("_fill.time") != F.col("time")).alias("filled"))


def recipe_profit_history(bars: DataFrame, lines: DataFrame, mode: str = "previous",
                          since: int | None = None, keep: float = TAX_KEEP) -> DataFrame:
    """Recipe profit for every observed hour on a gap-filled history.

    One row per ``(time, id_output, skill)``. With ``mode="previous"`` no
    hour uses a later price, and the newest hour equals
    :func:`recipe_profit`. ``since`` keeps hours ``>= since``; of the time
    before, only each item's last bar is then needed.
    """
    if since is not None and mode == "previous":
        last = latest_per_item(bars.where(F.col("time") < since))
        bars = bars.where(F.col("time") >= since).unionByName(last)
    filled =fill_price_gaps(bars, recipe_item_universe(lines), mode)
    if since is not None:
        filled = filled.where(F.col("time") >= since)
    return profit_from_prices(lines, filled, keep)


def average_recipe_profit(history: DataFrame) -> DataFrame:
    """Mean worst- and best-case profit per recipe across its hours."""
    return history.groupBy("id_output", "output", "skill").agg(
        F.count(F.lit(1)).alias("n_hours"),
        round_half_up(F.avg("profit_low_est"), 2).alias("avg_profit_low_est"),
        round_half_up(F.avg("profit_high_est"), 2).alias("avg_profit_high_est"),
    )


def dedupe_profit_by_key(profits: DataFrame, keys: tuple[str, ...] = ("output", "skill")) -> DataFrame:
    """One profit row per key: the newest hour, then the highest low estimate.

    A ``max`` over a struct ordered by those two columns, so it is a partial
    aggregate rather than a sort of every group.
    """
    rest = [c for c in profits.columns if c not in keys and c not in ("time", "profit_low_est")]
    best = F.max(F.struct("time", "profit_low_est", *rest)).alias("_best")
    picked = profits.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c)
                                  for c in ["time", "profit_low_est", *rest]]) \
        .select(*profits.columns)


def reconcile_recipe_inputs(bars: DataFrame, lines: DataFrame, since: int,
                            min_volume: int = 10) -> DataFrame:
    """Full outer match of input needs against liquid input prices per hour.

    Needs are every resolved input id in every hour since ``since``; prices
    are liquid bars in that span. ``needed``/``priced`` tell which side has
    each ``(id, time)``.
    """
    recent = bars.where(F.col("time") >= since)
    hours = observed_hours(recent)
    needs = (lines.select(F.col("id_input").alias("id")).distinct()
             .select("id", F.explode(hours).alias("time"))
             .withColumn("needed", F.lit(True)))
    prices = (recent.where((F.col("avg1HourHighVolume") > min_volume)
                           & (F.col("avg1HourLowVolume") > min_volume))
              .select("id", "time").distinct().withColumn("priced", F.lit(True)))
    both = needs.join(prices, ["id", "time"], "full")
    return both.select("id", "time", F.coalesce("needed", F.lit(False)).alias("needed"),
                       F.coalesce("priced", F.lit(False)).alias("priced"))


def conversion_spread(bars: DataFrame, sheets: DataFrame, catalog: DataFrame,
                      keep: float = TAX_KEEP) -> DataFrame:
    """Hourly after-tax spread between a recipe's output and its inputs.

    ``round((H_out - sum of H_in) * keep, 0)`` with ``H`` an item's highest
    hourly high price; quantities are ignored. Only sheet rows whose output
    and every line resolve to exactly one catalog id take part; the spread
    is null in an hour where any leg has no price. One row per sheet row
    (repeated rows repeat) and hour in which the output has a bar.
    """
    unique_names = (catalog.groupBy("name").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("id").alias("id"))
                    .where(F.col("_n") == 1).select("name", "id"))
    rows = (sheets.where(F.col("level").isNotNull() & F.col("input_cost").isNotNull())
            .groupBy("skill", "level", "input_cost").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("recipe", F.md5(F.to_json(F.struct("skill", "level", "input_cost")))))
    lines = rows.select("recipe", F.posexplode(F.split("input_cost", "\n")).alias("pos", "line"))
    at = F.instr("line", TIMES)
    qty = F.when(at > 0, F.trim(F.substring(F.col("line"), F.lit(1), at - 1)).try_cast("double"))
    name = F.when(at > 0, F.regexp_replace(
        F.expr(f"substring(line, instr(line, '{TIMES}') + 1)"), r"^\s+", ""))
    parsed = lines.select("recipe", "pos", qty.alias("qty"), name.alias("name"))
    resolved = parsed.join(unique_names, "name", "left").select(
        "recipe", "pos", F.when(F.col("qty").isNotNull(), F.col("id")).alias("id_input"))
    complete = (resolved.groupBy("recipe")
                .agg(F.count(F.lit(1)).alias("n_lines"), F.count("id_input").alias("n_ok"))
                .where(F.col("n_lines") == F.col("n_ok")).select("recipe"))
    outputs = (rows.join(complete, "recipe", "left_semi")
               .join(unique_names.select(F.col("name").alias("level"),
                                         F.col("id").alias("id_output")), "level")
               .select("recipe", "skill", "copies", "id_output"))
    high = bars.groupBy("id", "time").agg(F.max("avg1HourHigh").alias("H"))
    out_h = outputs.join(high.select(F.col("id").alias("id_output"), "time",
                                     F.col("H").alias("H_out")), "id_output")
    in_h = high.select(F.col("id").alias("id_input"), "time", F.col("H").alias("H_in"))
    legs = (out_h.join(resolved, "recipe")
            .join(in_h, ["id_input", "time"], "left"))
    per_hour = legs.groupBy("recipe", "skill", "copies", "id_output", "time", "H_out").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("H_in").alias("n_in"),
        F.sum("H_in").alias("sum_in"))
    value = (F.col("H_out").cast("decimal(38,10)") - F.col("sum_in").cast("decimal(38,10)")) \
        * F.lit(str(keep)).cast("decimal(10,6)")
    spread = F.when(F.col("n_in") == F.col("n_lines"), F.round(value, 0).cast("double"))
    return (per_hour
            .select("id_output", "skill", "time", spread.alias("spread"),
                    F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .drop("_copy"))


def item_time_grid(items: DataFrame, bars: DataFrame) -> DataFrame:
    """Every item of ``items`` at every observed hour of ``bars``.

    Built by exploding the bounded set of observed hours per item.
    """
    return items.select("id").distinct().select("id", F.explode(observed_hours(bars))
                                                 .alias("time"))


def densify_prices(bars: DataFrame, grid: DataFrame) -> DataFrame:
    """Grid rows with their bar where one exists, null measures otherwise."""
    return grid.join(bars.select("id", "time", *MEASURES), ["id", "time"], "left")


def recipe_profit_partial(bars: DataFrame, lines: DataFrame, keep: float = TAX_KEEP) -> DataFrame:
    """Recipes of the newest hour that cannot be fully priced.

    Prices as :func:`recipe_profit`; reports each recipe whose output is
    priced but some input never traded, with the number of lines, the
    number priced, and the costs and profits over the priced lines only.
    Such recipes look cheaper than they are when their lines are summed
    blindly, so they are listed rather than silently costed.
    """
    prices = latest_prices(bars, recipe_item_universe(lines)) \
        .withColumn("time", latest_time(bars))
    costs = recipe_costs(lines, prices)
    partial = costs.where((F.col("n_output") > 0) & (F.col("n_priced") < F.col("n_lines")))
    return partial.select(
        "time", "output", "skill", "id_output", "n_lines", "n_priced",
        F.col("cost_high").cast("double").alias("total_input_cost_high"),
        F.col("cost_low").cast("double").alias("total_input_cost_low"),
        after_tax("output_avg_low", "cost_high", keep).alias("profit_low_est"),
        after_tax("output_avg_high", "cost_low", keep).alias("profit_high_est"),
    )
