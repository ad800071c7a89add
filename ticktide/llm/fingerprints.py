"""Fingerprints of document versions by invertible Bloom lookup sketches, in SQL functions.

A text is cut into short paragraphs wherever its own signs say so, so an edit only changes
the paragraphs it touches. Sentence marks end a paragraph; so do certain bytes after its
first 32, and its 64th byte does in any case. This needs neither marks nor blanks and works
in every script. Their digests are XORed into the cells of a sketch. The
sketches of two versions are subtracted cell by cell, again by XOR: shared paragraphs
vanish. A digest checks itself, so a cell with a single one left gives it away; taking it
out of its other cells frees more of them, until the digests of all differing paragraphs
are known. Where this gets stuck, a larger sketch is tried.

A text's sketch consists of small ones, each for a few paragraphs by digest, so the work
grows with the length of the text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: Cells of a small sketch at each try (at most 63), and which digest bits choose them.
TRIES = ((12, 8), (27, 9), (57, 10), (57, 3))
_PER_SKETCH = 3
_MARKS = r".!?|\n"
#: Letters of any script have such bytes in UTF-8: every sixteenth one.
_ENDS = "".join(rf"\x{b:02x}" for b in range(5, 256, 16))
_PARAGRAPH = rf"[^{_MARKS} ][^{_MARKS}]{{0,31}}+[^{_MARKS}{_ENDS}]{{0,31}}+[^{_MARKS}]?"
_CHECK = (1 << 24) - 1
_DIGESTS = "array<bigint>"


def _check(high: Column) -> Column:
    """The bits that end a digest, from those before them."""
    return F.xxhash64(high).bitwiseAND(F.lit(_CHECK))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; none for an empty text.

    A digest has 40 bits of the paragraph's hash and 24 bits that check these.
    """
    # Each byte as one character.
    as_bytes = F.decode(text.cast("binary"), "ISO-8859-1")
    parts = F.regexp_extract_all(as_bytes, F.lit(_PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(F.transform(parts, lambda p: F.xxhash64(p)), lambda h: (
        h.bitwiseAND(F.lit(~_CHECK)).bitwiseOR(_check(F.shiftrightunsigned(h, 24))))))


def fingerprint(digests: Column) -> Column:
    """A text's own sketch, folded into eight cells, as hexadecimal text."""
    def cell(i: int) -> Column:
        own = F.filter(digests, lambda d: F.shiftrightunsigned(d, 61) == i)
        return F.hex(F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d)))

    cells = [cell(i) for i in range(8)]
    return F.concat_ws("-", F.size(digests).cast("string"), *cells)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed only once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _cells_of(digest: Column, size: int, shift: int) -> Column:
    """A digest's three cells, one in each third of the sketch, as bits of a number."""
    third, one = size // 3, F.lit(1).cast("long")
    places = [F.pmod(F.shiftrightunsigned(digest, shift + 18 * i), F.lit(third)).cast("int")
              + i * third for i in range(3)]
    return F.call_function("shiftleft", one, places[0]).bitwiseOR(
        F.call_function("shiftleft", one, places[1])).bitwiseOR(
        F.call_function("shiftleft", one, places[2]))


def _is_digest(cell: Column) -> Column:
    """Whether one digest is all that a cell holds."""
    return (cell != 0) & (cell.bitwiseAND(F.lit(_CHECK)) == _check(F.shiftrightunsigned(cell, 24)))


def _held_by(places: Column, i: Column | int) -> Column:
    return F.getbit(places, F.lit(i) if isinstance(i, int) else i) == 1


def peeled(cells: Column, most: Column, size: int, shift: int, listed: bool = True) -> Column:
    """The digests, ``most`` at most, that the cells hold; null if peeling gets stuck.

    Without ``listed`` only their number, which takes less time.
    """
    def step(s: Column, _: Column) -> Column:
        pure = F.get(F.filter(s["cells"], _is_digest), F.lit(0))

        def without(p: Column) -> Column:
            rest = _let(_cells_of(p, size, shift), lambda places: F.transform(
                s["cells"], lambda c, i: F.when(_held_by(places, i), c.bitwiseXOR(p)).otherwise(c)))
            return F.struct(rest.alias("cells"), (F.concat(s["found"], F.array(p)) if listed else s["found"] + 1).alias("found"))

        return _let(pure, lambda p: F.when(p.isNull(), s).otherwise(without(p)))

    def empty(cells: Column) -> Column:
        return F.forall(cells, lambda c: c == 0)

    none = F.array().cast(_DIGESTS) if listed else F.lit(0)
    start = F.struct(cells.alias("cells"), none.alias("found"))
    return F.when(empty(cells), none).otherwise(F.aggregate(
        F.sequence(F.lit(1), most), start, step, lambda s: F.when(empty(s["cells"]), s["found"])))


def peeled_again(digests: Column, size: int, shift: int, listed: bool = True) -> Column:
    """The same from a new sketch of both versions' ``digests``."""
    def cells(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.aggregate(
            F.filter(items, lambda x: _held_by(x["places"], i)), F.lit(0).cast("long"),
            lambda a, x: a.bitwiseXOR(x["digest"])))

    items = F.transform(digests, lambda d: F.struct(
        d.alias("digest"), _cells_of(d, size, shift).alias("places")))
    return _let(_let(items, cells), lambda c: peeled(c, F.size(digests), size, shift, listed))


def differing_digests(texts: DataFrame, keys: list[str], head: Column, pairs: list[tuple[str, str]],
                      listed: bool = True) -> DataFrame:
    """Peels the difference of two columns of digests, for each of ``pairs``.

    ``keys`` tell the rows of ``texts`` apart. Returns several rows for each: ``keys``, ``head``
    (null in some of them), ``other`` (the pair's second column) and in ``differ`` a part of the
    digests that only one of the two has, or without ``listed`` their number. Where no sketch can
    be peeled, the digests are compared.
    """
    def dealt(column: str, one: str, other: str) -> Column:
        sketches = F.floor((F.size(one) + F.size(other)) / _PER_SKETCH) + 1
        return F.transform(column, lambda d: F.struct(
            F.lit(other).alias("other"), F.pmod(d, sketches).alias("sketch"), d.alias("digest")))

    # One row for the head, with the first digest, and one for each other digest.
    digests = F.concat(*[dealt(column, *pair) for pair in pairs for column in pair])
    rows = (texts.select(*keys, head.alias("head"), digests.alias("digests"))
            .select(*keys, "head", F.posexplode_outer("digests").alias("at", "x"))
            .select(*keys, F.when(F.coalesce("at", F.lit(0)) == 0, F.col("head")).alias("head"), "x.*")
            .withColumn("places", _cells_of(F.col("digest"), *TRIES[0])))
    # XOR subtracts one version's cells from the other's.
    cells = [F.coalesce(F.bit_xor(F.when(_held_by(F.col("places"), i), F.col("digest"))), F.lit(0))
             for i in range(TRIES[0][0])]
    compared = F.filter("digests", lambda d: F.size(F.filter("digests", lambda e: e == d)) == 1)
    return (rows.groupBy(*keys, "other", "sketch")
            .agg(F.first("head", ignorenulls=True).alias("head"), F.array(*cells).alias("cells"),
                 F.collect_list("digest").alias("digests"))
            .select(*keys, "head", "other", F.coalesce(
                peeled(F.col("cells"), F.size("digests"), *TRIES[0], listed),
                *[peeled_again(F.col("digests"), *t, listed) for t in TRIES[1:]],
                compared if listed else F.size(compared)).alias("differ")))


def compare_versions(versions: DataFrame, key: str = "doc_id") -> DataFrame:
    """Which paragraphs differ between the texts ``old`` and ``new`` of each row.

    Returns ``key``, ``removed`` and ``added``: digests as :func:`paragraph_digests` gives them, in
    the order of the texts. Null texts count as empty, and repeated rows as one; a key may have
    several pairs of versions.
    """
    texts = (versions.select(key, *[F.coalesce(c, F.lit("")).alias(c) for c in ("old", "new")])
             .withColumn("pair", F.md5(F.to_json(F.struct("old", "new")))).dropDuplicates([key, "pair"])
             .select(key, "pair", *[paragraph_digests(F.col(c)).alias(c) for c in ("old", "new")]))
    found = (differing_digests(texts, [key, "pair"], F.struct("old", "new"), [("old", "new")])
             .groupBy(key, "pair").agg(F.first("head", ignorenulls=True).alias("head"),
                                       F.flatten(F.collect_list("differ")).alias("differ")))
    return found.select(key, *[F.array_intersect(f"head.{c}", "differ").alias(name)
                               for c, name in (("old", "removed"), ("new", "added"))])


def id_ranges(docs: DataFrame, rows_in_range: int = 2000, most: int = 1 << 14) -> Column:
    """The number of the range of ``doc_id`` that a row is in; null for a null id.

    Ranges hold about equally many ids of any type, however these are spread. There are ``most`` of
    them at most; their bounds come from a sample of 16 ids for each.
    """
    ranges = min(docs.count() // rows_in_range, most)
    if not ranges:
        return F.when(F.col("doc_id").isNotNull(), 0)
    drawn = (docs.select("doc_id").where(F.col("doc_id").isNotNull()).distinct()
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(16 * ranges)
             .agg(F.sort_array(F.collect_list("doc_id")).alias("ids")))
    bounds = F.filter("ids", lambda _, i: i % 16 == 0)
    # In groups, so that a row is compared with few of them.
    size = isqrt(ranges) + 1
    groups = F.transform(F.sequence(F.lit(0), F.lit(ranges // size)),
                         lambda g: F.slice(bounds, g * size + 1, size))
    text = drawn.select(F.to_json(F.filter(groups, lambda g: F.size(g) > 0))).first()[0]
    kind = docs.schema["doc_id"].dataType.simpleString()
    grouped = F.from_json(F.lit(text), f"array<array<{kind}>>")

    def up_to(items: Column, first: Callable[[Column], Column]) -> Column:
        return F.size(F.filter(items, lambda x: first(x) <= F.col("doc_id")))

    group = F.greatest(up_to(grouped, lambda g: F.get(g, F.lit(0))) - 1, F.lit(0))
    return F.when(F.col("doc_id").isNotNull(), _let(
        group, lambda g: g * size + up_to(F.get(grouped, g), lambda x: x)))


def with_next_text(docs: DataFrame, rows_in_range: int = 2000) -> DataFrame:
    """``doc_id, text`` with ``part, row`` and the text of the next document.

    Documents follow one another by falling ``doc_id`` (null last), then falling text; the
    first comes after the last. They are dealt by ranges of ids, and only the first text of
    each range goes to the range before it.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("part", F.coalesce(id_ranges(docs, rows_in_range), F.lit(-1)))
    falling = W.partitionBy("part").orderBy(F.desc_nulls_last("doc_id"), F.desc("text"))
    # One narrow row for each range.
    over = W.orderBy(F.desc("part"))
    parts = docs.groupBy("part").agg(F.max(F.struct("doc_id", "text")).getField("text").alias("head"))
    follows = (docs.select("part").distinct()
               .withColumn("after", F.coalesce(F.lead("part").over(over), F.max("part").over(
                   over.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)))))
    heads = follows.join(parts.withColumnRenamed("part", "after"), "after").select("part", "head")
    return (docs.withColumns({"row": F.row_number().over(falling),
                              "next": F.lead("text").over(falling)})
            .join(heads, "part")
            .withColumn("next", F.coalesce("next", "head")).drop("head"))


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text, of an edited version, and their likeness.

    The edited version has its last half (of code points, rounded down) replaced by the
    beginning of the next document. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. Likeness is the share of paragraphs that
    two texts have in common among all that either has; it is 1 for two texts without any.
    Null texts count as empty. A table of one document has itself as the next one.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    texts = with_next_text(docs).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next", F.lit(1), half)))
    texts = texts.select(
        "part", "row", "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        *[paragraph_digests(F.col(c)).alias(c) for c in ("text", "edited", "next")])
    head = F.struct("doc_id", "n_chars", "edited_sha256", fingerprint(F.col("text")).alias("fingerprint"),
                    fingerprint(F.col("edited")).alias("edited_fingerprint"),
                    *[F.size(c).alias(f"n_{c}") for c in ("text", "edited", "next")])

    small = differing_digests(texts, ["part", "row"], head, [("text", "edited"), ("text", "next")],
                              listed=False)
    both = small.groupBy("part", "row").agg(
        F.first("head", ignorenulls=True).alias("head"),
        *[F.coalesce(F.sum(F.when(F.col("other") == o, F.col("differ"))), F.lit(0)).alias(o)
          for o in ("edited", "next")])

    def likeness(other: str) -> Column:
        total = F.col("head.n_text") + F.col(f"head.n_{other}")
        return F.when(total == 0, 1.0).otherwise((total - F.col(other)) / (total + F.col(other)))

    return both.select(*[f"head.{c}" for c in ("doc_id", "n_chars", "edited_sha256", "fingerprint",
                                               "edited_fingerprint")],
                       likeness("edited").alias("near_edited"), likeness("next").alias("near_next"))
