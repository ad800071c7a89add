"""Dimension sources: item catalog, recipe sheets and shop listings.

All three are small, slowly changing tables that are replaced whole. They
are parsed with built-in string functions; the scraped text is dirty, so
every parser returns the rows it could not read separately instead of
failing or silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticktide.functions import parse_grouped_int

CATALOG_COLUMNS = ["id", "name", "highalch", "limit", "members"]
LINE_COLUMNS = ["output", "input_qty", "input", "skill"]

# Separator between quantity and material name on a recipe line (U+00D7).
TIMES = "×"


def load_item_catalog(raw: DataFrame) -> DataFrame:
    """Item mapping: ``id, name, highalch, limit`` as ints and ``members`` as
    the text ``'true'``/``'false'``. Null values stay null."""
    return raw.select(
        F.col("id").cast("int").alias("id"),
        F.col("name"),
        F.col("highalch").cast("int").alias("highalch"),
        F.col("limit").cast("int").alias("limit"),
        F.lower(F.col("members").cast("string")).alias("members"),
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    """``(id, name)`` pairs for exact-name resolution."""
    return catalog.select("id", "name")


def _recipe_line_parts(sheets: DataFrame) -> DataFrame:
    """Every material line of every sheet row, split at the first ``×``."""
    rows = sheets.where(F.col("level").isNotNull() & F.col("input_cost").isNotNull())
    lines = rows.select(
        F.col("level").alias("output"), "skill",
        F.explode(F.split("input_cost", "\n")).alias("line"))
    pos = F.instr("line", TIMES)
    return lines.select(
        "output", "skill", "line",
        (pos > 0).alias("has_times"),
        F.when(pos > 0, F.trim(F.substring(F.col("line"), F.lit(1), pos - 1)))
         .alias("qty_text"),
        F.when(pos > 0, F.regexp_replace(
            F.expr(f"substring(line, instr(line, '{TIMES}') + 1)"), r"^\s+", ""))
         .alias("input"),
    )


def recipe_lines_with_rejects(sheets: DataFrame) -> DataFrame:
    """All material lines with ``input_qty`` and a ``rejected`` flag.

    A line is rejected when it has no ``×`` or its quantity is not a number.
    The input name keeps trailing spaces and its case, as scraped.
    """
    parts = _recipe_line_parts(sheets)
    qty = F.col("qty_text").try_cast("double")
    return parts.select(
        "output", qty.alias("input_qty"), "input", "skill", "line", "qty_text",
        (~F.col("has_times") | qty.isNull()).alias("rejected"))


def read_recipe_lines(sheets: DataFrame) -> DataFrame:
    """One row per readable material line: ``output, input_qty, input, skill``."""
    return recipe_lines_with_rejects(sheets).where(~F.col("rejected")).select(*LINE_COLUMNS)


def rejected_recipe_lines(sheets: DataFrame) -> DataFrame:
    """Lines that could not be read, for the quarantine table."""
    return (recipe_lines_with_rejects(sheets).where(F.col("rejected"))
            .select("output", "skill", "line"))


def read_recipe_xp(sheets: DataFrame) -> DataFrame:
    """Each sheet row's output, xp reward and skill.

    The sheets' headers are shifted as scraped: ``level`` holds the output
    name and ``num_needed`` the xp reward as text. Text that is not a plain
    number (empty, ``N/A``, ``1,200``) gives a null xp.
    """
    return (sheets.where(F.col("level").isNotNull())
            .select(F.col("level").alias("output"),
                    F.trim("num_needed").try_cast("double").alias("xp"),
                    "skill"))


def resolve_recipe_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``id_output`` and ``id_input`` by exact catalog name.

    Lines whose output or input names no item are dropped (see
    :func:`unresolved_recipe_lines`); a name held by several ids gives one
    row per id.
    """
    names = catalog_names(catalog)
    out_ids = names.select(F.col("name").alias("output"), F.col("id").alias("id_output"))
    in_ids = names.select(F.col("name").alias("input"), F.col("id").alias("id_input"))
    return (lines.join(out_ids, "output").join(in_ids, "input")
            .select(*LINE_COLUMNS, "id_output", "id_input"))


def unresolved_recipe_lines(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines with a ``×`` whose output or input matches no catalog name.

    Such lines silently lower a recipe's cost, so they are reported.
    """
    parts = _recipe_line_parts(sheets).where("has_times")
    names = catalog_names(catalog).select("name").distinct()
    out_names = names.select(F.col("name").alias("output"), F.lit(True).alias("output_found"))
    in_names = names.select(F.col("name").alias("input"), F.lit(True).alias("input_found"))
    flagged = (parts.join(out_names, "output", "left").join(in_names, "input", "left")
               .select("skill", "output", "input", "qty_text",
                       F.coalesce("output_found", F.lit(False)).alias("output_found"),
                       F.coalesce("input_found", F.lit(False)).alias("input_found")))
    return flagged.where(~F.col("output_found") | ~F.col("input_found"))


def resolve_recipe_xp(xp: DataFrame, catalog: DataFrame) -> DataFrame:
    """Xp rows with a number, joined to catalog ids by exact output name."""
    ids = catalog_names(catalog).select(F.col("name").alias("output"), "id")
    return (xp.where(F.col("xp").isNotNull()).join(ids, "output")
            .select("output", "xp", "skill", "id"))


def load_shop_listing(raw: DataFrame) -> DataFrame:
    """Shop listings to ``name, stock, sell_price, buy_price, store``.

    ``sell_price`` is what the shop charges and ``buy_price`` what it pays.
    """
    return raw.select(
        "name", "stock",
        parse_grouped_int("sell_price").alias("sell_price"),
        parse_grouped_int("buy_price").alias("buy_price"),
        "store",
    )


def resolve_shop_items(shops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach catalog ids to listings by exact name; unmatched names vanish."""
    ids = catalog_names(catalog)
    return shops.join(ids, "name").select("name", "stock", "sell_price",
                                          "buy_price", "store", "id")


def filter_shop_allowlist(shops: DataFrame, ids: DataFrame | None = None,
                          stores: list[str] | None = None) -> DataFrame:
    """Keep listings whose item id is in ``ids`` or whose store is listed.

    ``ids`` is a one-column DataFrame of item ids, so the list can be of any
    length; it is matched with a left join rather than an ``IN`` literal.
    """
    store_ok = F.col("store").isin(stores or [])
    if ids is None:
        return shops.where(store_ok)
    flags = ids.select(F.col("id").alias("_allow_id")).distinct() \
        .withColumn("_listed", F.lit(True))
    joined = shops.join(flags, shops["id"] == flags["_allow_id"], "left")
    return (joined.where(store_ok | F.coalesce("_listed", F.lit(False)))
            .select(*shops.columns))


# Scraped sheet header -> recipe_sheets column. The sheets' headers are
# shifted: "Level" holds the output item's name, "Input Cost" the
# materials and "# Needed" the xp reward.
SHEET_COLUMNS = {"Level": "level", "Input Cost": "input_cost", "# Needed": "num_needed"}
LISTING_COLUMNS = {"name": "name", "stock": "stock", "sell_price": "sell_price", "buy_price": "buy_price"}


def read_recipe_sheet(spark: SparkSession, path: str, skill: str,
                      columns: dict[str, str] | None = None) -> DataFrame:
    """Read one scraped recipe sheet (multi-line JSON records) as rows of its ``skill``."""
    columns = columns or SHEET_COLUMNS
    schema = ", ".join(f"`{h}` string" for h in columns)
    raw = spark.read.schema(schema).option("multiLine", "true").json(path)
    return raw.select(F.lit(skill).alias("skill"), *[F.col(f"`{h}`").alias(c) for h, c in columns.items()])


def read_source_files(spark: SparkSession, folder: str, source: str, columns: dict[str, str]) -> DataFrame:
    """Scraped JSON records of all sources in ``folder``, together, with their ``source`` column.

    Each source has its file in a folder named ``<source>=<value>``. One scan reads them all by a
    fixed schema, so a record that can't be read is a row of nulls and stops neither its file nor
    the others. ``columns`` maps the files' headers to column names.
    """
    schema = ", ".join(f"`{h}` string" for h in [*columns, source])
    return spark.read.schema(schema).json(folder).select(
        F.coalesce(source, F.lit("")).alias(source), *[F.col(f"`{h}`").alias(c) for h, c in columns.items()])


def recipe_file_outcomes(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per skill: sheet rows, and material lines that were loaded, rejected and resolved."""
    names = catalog_names(catalog).select("name").distinct()
    lines = (recipe_lines_with_rejects(sheets)
             .join(names.select(F.col("name").alias("output"), F.lit(True).alias("output_found")), "output", "left")
             .join(names.select(F.col("name").alias("input"), F.lit(True).alias("input_found")), "input", "left"))
    counts = lines.groupBy("skill").agg(
        F.count_if(~F.col("rejected")).alias("n_loaded"), F.count_if("rejected").alias("n_rejected"),
        F.count_if(~F.col("rejected") & F.col("output_found") & F.col("input_found")).alias("n_resolved"))
    return (sheets.groupBy("skill").agg(F.count(F.lit(1)).alias("n_read")).join(counts, "skill", "left")
            .select(F.lit("recipe").alias("kind"), F.col("skill").alias("source"), "n_read",
                    *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_loaded", "n_rejected", "n_resolved")]))


def shop_file_outcomes(shops: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per store: listings that were read, all of which load, and those that name an item."""
    names = catalog_names(catalog).select("name", F.lit(True).alias("found")).distinct()
    return (shops.join(names, "name", "left").groupBy(F.lit("shop").alias("kind"), F.col("store").alias("source"))
            .agg(F.count(F.lit(1)).alias("n_read"), F.count(F.lit(1)).alias("n_loaded"),
                 F.lit(0).cast("bigint").alias("n_rejected"), F.count("found").alias("n_resolved")))


def union_listings(*frames: DataFrame) -> DataFrame:
    """Union-all of listings (or any frames) aligned by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def recipe_item_ids(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ids of items named as an output or input on a readable recipe line.

    Each name is resolved on its own, so an input still counts when its
    recipe's output is missing from the catalog (unlike resolved lines,
    which need both names).
    """
    lines = recipe_lines_with_rejects(sheets).where(~F.col("rejected"))
    names = lines.select(F.explode(F.array("output", "input")).alias("name")).distinct()
    return catalog_names(catalog).join(names, "name", "left_semi").select("id").distinct()
