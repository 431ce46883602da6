"""Catalog text files of any size, read line by line and framed into records.

Spark splits a large file into blocks, and a record may begin in one block
and end in the next.  Each block is framed by itself; its first and last
lines and its number of records then travel as one row per block, which
gives every block its neighbouring lines and its place in the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines under ``path`` that are not blank: file_name, block, line_id and line.

    ``block`` is where the line's split begins in its file, and ``line_id``
    grows within a block.  Byte-order marks at a line's start and carriage
    returns at its end are dropped.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_replace("value", r"^\uFEFF+|\r$", "").alias("line"),
    )
    return raw.where(F.col("line").rlike(r"\S"))


def frame_lines(lines: DataFrame) -> DataFrame:
    """One row per record of :func:`read_catalog_lines`: file_name, record_no, line0, line1 and line2.

    A record opens at each line that starts ``1 ``.  ``line2`` is the next
    line if it starts ``2 `` and ``line0`` the one before if it starts
    ``0 ``.  ``record_no`` counts from 1 through the whole file, however the
    file was split.
    """
    opens = F.col("line").startswith("1 ").cast("long")
    edges = lines.groupBy("file_name", "block").agg(
        F.min_by("line", "line_id").alias("first"), F.max_by("line", "line_id").alias("last"), F.sum(opens).alias("records")
    )
    blocks = Window.partitionBy("file_name").orderBy("block")
    edges = edges.select(
        F.col("file_name").alias("edge_file"),
        F.col("block").alias("edge_block"),
        F.lag("last").over(blocks).alias("line_before"),
        F.lead("first").over(blocks).alias("line_after"),
        (F.sum("records").over(blocks) - F.col("records")).alias("records_before"),
    )
    within = Window.partitionBy("file_name", "block").orderBy("line_id")
    framed = lines.select(
        "file_name", "block", "line",
        F.lag("line").over(within).alias("before"), F.lead("line").over(within).alias("after"), F.sum(opens).over(within).alias("nth"),
    ).where(F.col("line").startswith("1 "))
    joined = framed.join(edges, (F.col("file_name") == F.col("edge_file")) & (F.col("block") == F.col("edge_block")))
    before, after = F.coalesce("before", "line_before"), F.coalesce("after", "line_after")
    return joined.select(
        "file_name",
        (F.col("records_before") + F.col("nth")).alias("record_no"),
        F.when(before.startswith("0 "), before).alias("line0"),
        F.col("line").alias("line1"),
        F.when(after.startswith("2 "), after).alias("line2"),
    )


def read_catalog_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the catalog text files under ``path``."""
    return frame_lines(read_catalog_lines(spark, path))
