"""Access to the stored input tables: one Parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``.

    Files are split by row group; ``spark.sql.files.maxPartitionBytes`` sets the size of a task's share.
    """
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
