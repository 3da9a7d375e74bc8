"""Mixing sources to target weights by cutting each source's shuffled documents at an exact number of words.

Every document gets a hash-random key.  Within a source, documents are taken in
key order until the source's budget is used up, beginning anew when the source
is smaller than its budget.  Where that point lies follows from prefix sums:
keys are uniform, so equal ranges of them hold equal shares of a source, the
ranges' sums say in which range the cut falls, and only that range is sorted.
All other rows just compare their key with the cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharfline.operators.ordinal import checkpoint_dir

SPACE = r"\x20\x09-\x0D"
#: Rows of one key range, which one task sorts.
RANGE_ROWS = 50_000
#: Sources up to which their table, of about 100 bytes a row, is broadcast.
BROADCAST_SOURCES = 200_000


def _keyed(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    size = F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")
    # Rows that share an id differ in their content; rows without one are spread by it.
    content = F.xxhash64(text_column, source_column)
    key = F.xxhash64(id_column, F.lit("mix"), F.when(F.col(id_column).isNull(), content))
    return docs.select(
        F.struct(F.shiftrightunsigned(key, 33).alias("k"), F.col(id_column).cast("string").alias("id"), content.alias("content")).alias("place"),
        size.alias("size"), F.col(source_column).cast("string").alias("source"), F.struct("*").alias("row"),
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Adds ``target``: all sizes shared by weight, none above ``most_repeats`` times its source's size.

    Weights go to the sources in order of their names, null last, and repeat.
    With sources ordered by the level at which they reach their limit, the
    level of the rest is the greatest that any prefix of limits leaves.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    shares = F.array(*[F.lit(float(w)) for w in weights])
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    return (
        sources.withColumn("weight", F.element_at(shares, ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("left", F.sum("source_size").over(whole) - F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most"))
        .withColumn("level", F.col("left") / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(whole)))
        .drop("weight", "most", "left", "level")
    )


def source_cuts(keyed: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """One row per source: its size and target, whole ``rounds``, and in the last round the ``cut`` document and its ``cut_words``."""
    checkpoint_dir(keyed.sparkSession)
    sizes = keyed.select("place", "size", "source").checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    sources = (
        source_targets(sources, weights, most_repeats)
        .withColumn("budget", F.round("target").cast("long"))
        .withColumn("rounds", F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0)))
        .withColumn("rest", F.col("budget") - F.col("rounds") * F.col("source_size"))
        .withColumn("ranges", F.ceil(F.col("rows") / RANGE_ROWS))
        .checkpoint()
    )
    few = _small(sources)
    ranged = sizes.withColumnRenamed("source", "of").join(few, F.col("of").eqNullSafe(F.col("source"))).where("size > 0").withColumn(
        "range", F.shiftright(F.col("place.k") * F.col("ranges"), 31)
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    cut_ranges = (
        ranged.groupBy("source", "range", "rest").agg(F.sum("size").alias("in_range"))
        .withColumn("before", F.coalesce(F.sum("in_range").over(before), F.lit(0)))
        .where("before <= rest and rest < before + in_range")
        .select(F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "before")
    )
    running = Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranged.join(_small(cut_ranges), F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("range") == F.col("cut_range")))
        .groupBy("source", "place", "rest", "before").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("alike"))
        .withColumn("upto", F.col("before") + F.sum("size").over(running))
        .where("upto > rest")
        .groupBy("source").agg(F.min(F.struct("place", F.expr("(rest - upto + size) div alike").alias("words"))).alias("cut"))
        .select(F.col("source").alias("cut_source"), F.col("cut.place").alias("cut"), F.col("cut.words").alias("cut_words"))
    )
    return (
        sources.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(F.col("source").alias("of_source"), "source_size", "target", "rounds", "cut", "cut_words").checkpoint()
    )


def _small(table: DataFrame) -> DataFrame:
    """Marked for broadcast if it has few enough rows; with more of them Spark shuffles."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
) -> DataFrame:
    """Every document as ``row``, with ``size``, ``source_size``, ``target`` and ``taken``, the words that the mix takes of it.

    Sizes are counts of words, runs of anything but ASCII white space; the mix
    has as many words as all documents.  A null or blank text has size 0 and
    nothing is taken of it.  Rows without a source form a source of their own.
    Ids may be missing or repeat; rows that are equal in id, text and source
    are taken alike, which may miss the budget by a word for each of them.
    The same rows give the same mix.
    """
    keyed = _keyed(docs, id_column, text_column, source_column)
    cuts = source_cuts(keyed, weights, most_repeats)
    last = F.when(F.col("place") < F.col("cut"), F.col("size")).when(F.col("place") == F.col("cut"), F.col("cut_words")).otherwise(0)
    return keyed.join(_small(cuts), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "row", "size", "source_size", "target", (F.col("rounds") * F.col("size") + last).alias("taken")
    )


def first_words(text: str, words: str) -> str:
    """SQL for the part of a text that ends with its n-th word."""
    return f"array_join(slice(split({text}, '(?<=[^{SPACE}])(?=[{SPACE}])'), 1, cast({words} as int)), '')".replace("\\", "\\\\")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, text_column: str = "text", **columns: str) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a row for each time that a document is taken, the last one cut where the budget ends."""
    taken = mix(docs, weights, most_repeats, text_column=text_column, **columns).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.expr("sequence(1L, (taken + size - 1) div size)")))
    words = F.expr("least(size, taken - (copy - 1) * size)")
    text = F.when(words < F.col("size"), F.expr(first_words(f"row.`{text_column}`", "taken - (copy - 1) * size"))).otherwise(F.col(f"row.`{text_column}`"))
    return copies.select(*[text.alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns])
