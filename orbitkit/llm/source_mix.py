"""Mixing sources to target weights by weighted sampling without replacement, in Spark SQL only.

Every document draws the key ``-ln(u) / weight`` from a seeded hash, so
that taking the smallest keys of a source is a weighted random sample
(Efraimidis and Spirakis).  A source whose target exceeds its size is taken
whole as often as that fits; the rest of its target is filled in key order.

A source is never sorted as one group.  Keys fall into ``KEY_RANGES``
ranges per source; the range where the target ends is found from sums, and
only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitkit.llm.line_quality import let
from orbitkit.llm.shared import read_documents, words_of
from orbitkit.session import store_table

#: Weights given to the sources in code-point order of their names, repeating; the null source comes last.
SOURCE_WEIGHTS = (1, 2, 3)
#: Most times that a source may be repeated.
MOST_EPOCHS = 3
#: Key ranges that a source is summed over.
KEY_RANGES = 4096
#: Parts in which the rows of a source meet its plan, so that no task holds a whole source.
SOURCE_PARTS = 128
#: Quality weight of a text that repeats one word; a text of different words has 1.
LEAST_QUALITY = 0.1


def measured(documents: DataFrame, seed: int) -> DataFrame:
    """One narrow row per document: doc_id, source, size in words, and its sampling key mapped to 0..1.

    With u uniform in (0, 1), ``1 - u ** (1 / weight)`` grows with
    ``-ln(u) / weight``, so it sorts documents the same way.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = documents.select(
        "doc_id",
        "source",
        F.xxhash64(F.lit(seed), "doc_id", text).alias("draw"),
        let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("size"), F.size(F.array_distinct(w)).alias("different"))).alias("words"),
    )
    u = (F.pmod("draw", F.lit(1 << 52)) + 0.5) / float(1 << 52)
    quality = F.greatest(F.lit(LEAST_QUALITY), F.col("words.different") / F.greatest(F.col("words.size"), F.lit(1)))
    return sized.select("doc_id", "source", "draw", F.col("words.size").alias("size"), (1 - F.pow(u, 1 / quality)).alias("key"))


def source_targets(rows: DataFrame) -> DataFrame:
    """Words wanted from each source: shares by weight, none above ``MOST_EPOCHS`` times the source's size.

    What a capped source cannot give is shared among the others by weight.
    Sources are ordered by the level at which they reach their cap; the
    common level is the first that the following source can still meet.
    There is one row per source, so ordering them in one task is cheap.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (place % len(SOURCE_WEIGHTS) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", MOST_EPOCHS * F.col("source_size"))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, everything = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = capped.withColumn("level", level)
    reached = F.min(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least(F.col("cap").cast("double"), F.coalesce(reached, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def range_of(key: Column) -> Column:
    return F.least(F.floor(key * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int")


def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and ``taken`` words of every document; needs doc_id, text and source.

    ``taken`` is the document's size times the number of copies that the
    mix holds.  A source ends within half a document of its target.  Null
    texts have size 0; a null source is a source of its own.  Reruns agree.
    """
    rows = store_table(measured(documents, seed).withColumn("key_range", range_of(F.col("key"))), "mix-keys")
    targets = source_targets(rows)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    # The range in which each source's rest ends, and what is left to take there.
    sums = rows.groupBy("source", "key_range").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("source").orderBy("key_range")) - F.col("words")
    sums = sums.withColumn("earlier", earlier).withColumnRenamed("source", "range_source")
    last = wanted.join(sums, F.col("source").eqNullSafe(F.col("range_source")) & (F.col("earlier") < F.col("rest")))
    last = last.groupBy("source", "source_size", "target", "epochs", "rest").agg(F.max(F.struct("key_range", "earlier")).alias("last"))
    plans = wanted.join(last.select(F.col("source").alias("last_source"), "last"), F.col("source").eqNullSafe(F.col("last_source")), "left")
    plans = plans.select(
        F.col("source").alias("plan_source"),
        "source_size",
        "target",
        "epochs",
        F.coalesce(F.col("last.key_range"), F.lit(-1)).alias("last_range"),
        (F.col("rest") - F.coalesce(F.col("last.earlier"), F.lit(0))).alias("left"),
        F.explode(F.sequence(F.lit(0), F.lit(SOURCE_PARTS - 1))).alias("part"),
    )
    planned = rows.join(plans, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("key_range") % SOURCE_PARTS == F.col("part")))
    whole = planned.where(F.col("key_range") != F.col("last_range")).withColumn("chosen", F.col("key_range") < F.col("last_range"))
    ordered = Window.partitionBy("plan_source").orderBy("key", "draw", "doc_id")
    split = planned.where(F.col("key_range") == F.col("last_range"))
    split = split.withColumn("chosen", F.sum("size").over(ordered) - F.col("size") / 2 <= F.col("left"))
    copies = F.col("epochs") + F.col("chosen").cast("long")
    return whole.unionByName(split).select("doc_id", "size", "source_size", "target", (copies * F.col("size")).cast("long").alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sources(read_documents(spark, data_dir))
