"""Uniform shuffling of a corpus into equal shards, in two passes.

The first pass scatters records by a seeded hash into buckets that fit a
task's memory.  The second shuffles every bucket (Fisher-Yates) and writes
it.  Buckets follow each other in one global order, which is cut into
shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitkit.llm.shared import read_documents
from orbitkit.session import shared_dir

#: Text bytes in a bucket, about.
BUCKET_BYTES = 16 << 20
#: Most buckets; the table of their sizes is broadcast, 16 bytes each.
MOST_BUCKETS = 1 << 20
SHARDS = 24


def shuffled_bucket(seed: int):
    """A function that gives every record of one bucket its place in a seeded random order."""

    def shuffle(bucket: pa.Table) -> pa.Table:
        number = bucket["bucket"][0].as_py()
        # Arrival order may change when a task runs again, so start from the order of the hashes.
        order = np.argsort(bucket["draw"].to_numpy(), kind="stable")
        order = order[np.random.default_rng([seed, number]).permutation(len(order))]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return pa.table({"record": bucket["record"], "bucket": bucket["bucket"], "place": place})

    return shuffle


def write_shards(documents: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Write ``documents`` to ``shards`` folders in random order; return them with ``shard`` and ``slot``.

    Needs doc_id and text; all other columns are kept, but for any named
    shard or slot.  ``slot`` counts from 0 within a shard and rows lie in
    slot order.  Rows equal in id and text share a bucket, where they are
    shuffled like any others.  An empty table gives an empty one.
    """
    spark = documents.sparkSession
    documents = documents.drop("shard", "slot")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    n_bytes = documents.agg(F.sum(size)).first()[0] or 0
    n_buckets = min(MOST_BUCKETS, 1 + n_bytes // BUCKET_BYTES)
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    scattered = documents.select(F.struct("*").alias("record"), draw.alias("draw")).withColumn("bucket", F.pmod("draw", F.lit(n_buckets)).cast("int"))
    sizes = documents.select(F.pmod(draw, F.lit(n_buckets)).cast("int").alias("bucket")).groupBy("bucket").count()
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    starts = sizes.select("bucket", (F.sum("count").over(Window.orderBy("bucket")) - F.col("count")).alias("start"), total.alias("total"))
    kind = T.StructType([scattered.schema["record"], scattered.schema["bucket"], T.StructField("place", T.LongType())])
    placed = scattered.groupBy("bucket").applyInArrow(shuffled_bucket(seed), kind).join(F.broadcast(starts), "bucket")
    # Shard s begins at the first place p of the global order with p * shards >= s * total.
    shard = F.expr(f"cast((start + place) * {shards} div total as int)")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    dealt = placed.withColumn("shard", shard).withColumn("slot", F.col("start") + F.col("place") - first).select("record.*", "slot", "shard")
    path = shared_dir(spark, "shards")
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, read from the written shards."""
    written = write_shards(read_documents(spark, data_dir).select("doc_id", "text"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
