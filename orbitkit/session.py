"""Session helpers: a local session for tests and tools, and shared folders.

Scratch output (staged tracks, report folders, streaming checkpoints) must
live on storage that every executor can reach.  It is placed under the
folder the cluster names in ``spark.checkpoint.dir``; a local session sets
that setting only when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app: str = "orbitkit", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC session time and no UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder; a local session without one gets a private one."""
    sc = spark.sparkContext
    current = (
        sc.getConf().get(CHECKPOINT_KEY, None)
        or spark.conf.get(CHECKPOINT_KEY, None)
        or sc.getCheckpointDir()
    )
    if not current:
        if sc.master.split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="orbitkit-ckpt-")
        try:
            spark.conf.set(CHECKPOINT_KEY, current)
        except Exception:
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's output."""
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root, "orbitkit", f"{purpose}-{uuid.uuid4().hex[:12]}")


def store_table(df, purpose: str):
    """Write ``df`` as a Parquet table in the shared folder and return it read back.

    Used to cut lineage before a DataFrame is read more than once (for
    example both sides of a self-join over a propagated ephemeris): the
    expensive plan runs once, and a lost executor re-reads files instead
    of recomputing.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query as soon as it ends.

    For steps that store their results and never read a shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


_SHIPPED: set = set()
#: Jobs started side by side from several threads ship the package once.
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Steps that run Python on executors (``mapInArrow`` propagation,
    message sending) pickle functions by reference to this package.  The
    package is zipped once per application into the shared folder and
    added with ``addPyFile``, so it does not matter how the driver was
    started.
    """
    with _SHIPPING:
        if spark.sparkContext.applicationId not in _SHIPPED:
            _add_package(spark)
            _SHIPPED.add(spark.sparkContext.applicationId)


def _add_package(spark: SparkSession) -> None:
    import zipfile

    import orbitkit

    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(orbitkit.__file__))
    root = os.path.dirname(pkg_dir)
    root_dir = ensure_checkpoint_dir(spark)
    if "://" in root_dir and not root_dir.startswith("file:"):
        # The shared folder is remote; addPyFile serves a driver-side copy to the executors.
        target_dir = tempfile.mkdtemp(prefix="orbitkit-pyfiles-")
    else:
        target_dir = shared_dir(spark, "pyfiles").removeprefix("file:")
        os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, "orbitkit.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
