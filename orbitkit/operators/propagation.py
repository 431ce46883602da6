"""Orbit propagation as a DataFrame operator, plus time grids and ephemerides.

``propagate`` runs the vectorised SGP4/SDP4 kernel over Arrow batches with
``mapInArrow``: each Spark task converts a batch of (element set, instant)
rows to NumPy arrays, propagates them all at once and appends the TEME
state.  Everything around it (grids, joins, frames) stays in Spark SQL.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orbitkit.operators import sgp4_kernel as K

ELEMENT_INPUTS = [
    "epoch_ts", "bstar", "eccentricity", "arg_perigee_deg", "inclination_deg",
    "mean_anomaly_deg", "mean_motion_rev_day", "raan_deg",
]
STATE_FIELDS = ["x_km", "y_km", "z_km", "vx_km_s", "vy_km_s", "vz_km_s"]
# Grid instants generated from one row at a time; longer grids are made of several blocks.
GRID_BLOCK_STEPS = 100_000


def _micros(arr: pa.Array) -> np.ndarray:
    if pa.types.is_timestamp(arr.type):
        arr = arr.cast(pa.timestamp("us", tz=arr.type.tz)).cast(pa.int64())
    return np.asarray(arr.to_numpy(zero_copy_only=False), dtype=np.float64)


def _floats(arr: pa.Array) -> np.ndarray:
    return np.asarray(arr.cast(pa.float64()).to_numpy(zero_copy_only=False), dtype=np.float64)


def propagate_batch(batch: pa.RecordBatch, ts_col: str) -> pa.RecordBatch:
    """Append TEME position/velocity, ``model_error`` and ``ok`` to one Arrow batch."""
    n = batch.num_rows
    elements = _element_arrays(batch, "")
    epoch_us, ts_us = elements[0], _micros(batch.column(ts_col))
    if n:
        r, v, err = K.sgp4_propagate(_orbits(elements), (ts_us - epoch_us) / 60e6)
        missing = ~np.isfinite(epoch_us) | ~np.isfinite(ts_us)
        err = np.where(missing & (err == 0), 5, err)
    else:
        r = v = np.zeros((0, 3))
        err = np.zeros(0, dtype=np.int8)
    bad = err != 0
    arrays = list(batch.columns)
    names = list(batch.schema.names)
    values = [r[:, 0], r[:, 1], r[:, 2], v[:, 0], v[:, 1], v[:, 2]]
    for name, vals in zip(STATE_FIELDS, values):
        arrays.append(pa.array(vals, type=pa.float64(), mask=bad))
        names.append(name)
    arrays.append(pa.array(err.astype(np.int32), type=pa.int32()))
    names.append("model_error")
    arrays.append(pa.array(~bad, type=pa.bool_()))
    names.append("ok")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def propagate(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """State of each row's element set at its instant ``ts_col``, in the TEME frame.

    Adds ``x_km, y_km, z_km, vx_km_s, vy_km_s, vz_km_s`` (null when the
    model fails), ``model_error`` (0 when ok) and ``ok``.  Filters placed
    after this operator do not reach the scan, so select rows first.
    """
    from orbitkit.session import ship_package

    ship_package(df.sparkSession)
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(c, T.DoubleType()) for c in STATE_FIELDS]
        + [T.StructField("model_error", T.IntegerType()), T.StructField("ok", T.BooleanType())]
    )

    def run(batches):
        for b in batches:
            yield propagate_batch(b, ts_col)

    return df.mapInArrow(run, schema)


def grid_steps(step_sec: int, hours: float) -> int:
    """Number of grid instants: floor(hours * 3600 / step_sec), the end excluded."""
    if step_sec is None or step_sec <= 0:
        raise ValueError(f"grid step must be positive, got {step_sec}")
    n = int((int(hours) * 3600) // int(step_sec)) if float(hours).is_integer() else int(np.floor(hours * 3600 / step_sec))
    return max(n, 0)


def time_grid(spark: SparkSession, start: _dt.datetime, step_sec: int, hours: float) -> DataFrame:
    """Instants ``start + k * step_sec`` for k in 0..n-1 as (seq_no int, ts timestamp)."""
    n = grid_steps(step_sec, hours)
    start_us = _to_micros(start)
    return spark.range(n).select(
        F.col("id").cast("int").alias("seq_no"),
        F.timestamp_micros(F.lit(start_us) + F.col("id") * F.lit(int(step_sec) * 1_000_000)).alias("ts"),
    )


def spread(catalog: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition a catalog by object so propagation work is spread over the cluster.

    An explicit partition count is kept by adaptive execution, so a small
    catalog that expands into many grid rows still gets many tasks.
    """
    spark = catalog.sparkSession
    p = partitions or spark.sparkContext.defaultParallelism
    return catalog.repartition(int(p), "sat_no")


def grid_rows(catalog: DataFrame, start: _dt.datetime, step_sec: int, hours: float) -> DataFrame:
    """Every catalog row once per grid instant, with ``seq_no`` and ``ts``.

    The instants are generated per row, in blocks so that no long grid is
    ever held as one array; no join or broadcast is involved.
    """
    n = grid_steps(step_sec, hours)
    if n == 0:
        return catalog.select("*", F.lit(0).alias("seq_no"), F.lit(None).cast("timestamp").alias("ts")).where(F.lit(False))
    start_us = _to_micros(start)
    blocks = catalog.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1), F.lit(GRID_BLOCK_STEPS))).alias("_first"))
    last = F.least(F.col("_first") + GRID_BLOCK_STEPS - 1, F.lit(n - 1))
    steps = blocks.select("*", F.explode(F.sequence(F.col("_first"), last)).alias("seq_no")).drop("_first")
    ts = F.timestamp_micros(F.lit(start_us) + F.col("seq_no").cast("long") * F.lit(int(step_sec) * 1_000_000))
    return steps.withColumn("ts", ts)


def ephemeris_teme(catalog: DataFrame, start: _dt.datetime, step_sec: int, hours: float, partitions: int | None = None) -> DataFrame:
    """Every catalog object at every grid instant, TEME state plus ``ok``."""
    return propagate(grid_rows(spread(catalog, partitions), start, step_sec, hours))


def _to_micros(at: _dt.datetime) -> int:
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return int(round(at.timestamp() * 1_000_000))


def states_at(catalog: DataFrame, at: _dt.datetime, partitions: int | None = None) -> DataFrame:
    """The whole catalog at one instant (TEME state plus ``ok``)."""
    rows = spread(catalog, partitions).withColumn("ts", F.timestamp_micros(F.lit(_to_micros(at))))
    return propagate(rows)


def utc(text: str) -> _dt.datetime:
    """Parse an ISO 8601 instant for job parameters; no offset means UTC."""
    value = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)


def _element_arrays(batch: pa.RecordBatch, prefix: str) -> list[np.ndarray]:
    return [_micros(batch.column(prefix + "epoch_ts"))] + [
        _floats(batch.column(prefix + c)) for c in ELEMENT_INPUTS[1:]
    ]


def _orbits(elements: list[np.ndarray]) -> dict:
    """The model's state for every row; neighbouring rows with equal elements, such as those of a grid, are set up once."""
    changed = np.zeros(len(elements[0]), bool)
    changed[:1] = True
    for e in elements:
        changed[1:] |= e[1:] != e[:-1]
    first = [e[changed] for e in elements]
    state = K.sgp4_init(first[0] / 86_400e6 + 2440587.5, *first[1:])
    return state if changed.all() else K.repeated(state, np.cumsum(changed) - 1)


def _positions(elements: list[np.ndarray], t_us: np.ndarray, reps: int):
    repeated = [np.repeat(e, reps) for e in elements]
    r, _, err = K.sgp4_propagate(_orbits(repeated), (t_us - repeated[0]) / 60e6)
    return r, err


#: Seconds on either side of a minimum at which squared distance is sampled for its last refinement.
FIT_SECONDS = np.linspace(-4.0, 4.0, 9)
FIT = np.linalg.pinv(np.vander(FIT_SECONDS, 5, increasing=True))


def fitted_minimum(squared: np.ndarray) -> np.ndarray:
    """Seconds from the middle sample to the least squared distance, by a fourth-degree fit over all samples.

    Next to a minimum, distances are equal to rounding; a fit over seconds
    still sees where it lies.
    """
    c = (FIT @ squared.T)[:, :, None]
    t = np.zeros((squared.shape[0], 1))
    for _ in range(6):
        slope = c[1] + 2 * c[2] * t + 3 * c[3] * t**2 + 4 * c[4] * t**3
        bend = 2 * c[2] + 6 * c[3] * t + 12 * c[4] * t**2
        t = np.clip(t - np.where(bend > 0, slope / np.where(bend > 0, bend, 1), np.sign(slope)), -8, 8)
    return t[:, 0]


def closest_approach_batch(batch: pa.RecordBatch, window_s: float, scan_step_s: float, chunk: int = 256) -> pa.RecordBatch:
    """For each (pair, instant) row, the instant of least distance within +-``window_s``.

    The window is scanned at ``scan_step_s``.  Every local minimum of the
    scan is refined, since fast objects cross far closer than the scan shows,
    and the least distance of all wins, the earliest on ties.  The instant
    itself is a scan point, so the result never exceeds the sample distance.
    Where an object fails, distances count as infinite.
    """
    n = batch.num_rows
    ts_us = _micros(batch.column("ts"))
    ea, eb = _element_arrays(batch, "a_"), _element_arrays(batch, "b_")
    offsets = np.arange(-window_s, window_s + 1e-9, scan_step_s) * 1e6
    m = offsets.shape[0]
    tca = np.full(n, np.nan)
    miss = np.full(n, np.nan)

    def distances(rows: np.ndarray, t_us: np.ndarray) -> np.ndarray:
        """Distance of each row's pair at its own instants, a (rows, instants) array."""
        k = t_us.shape[1]
        ra, erra = _positions([e[rows] for e in ea], t_us.ravel(), k)
        rb, errb = _positions([e[rows] for e in eb], t_us.ravel(), k)
        return np.where((erra == 0) & (errb == 0), np.linalg.norm(ra - rb, axis=1), np.inf).reshape(t_us.shape)

    for lo in range(0, n, chunk):
        rows = np.arange(lo, min(n, lo + chunk))
        d = distances(rows, ts_us[rows, None] + offsets)
        best = np.argmin(d, axis=1)
        tca[rows] = ts_us[rows] + offsets[best]
        miss[rows] = d[np.arange(len(rows)), best]
        row, at = np.nonzero(np.isfinite(d[:, 1:-1]) & (d[:, 1:-1] <= d[:, :-2]) & (d[:, 1:-1] <= d[:, 2:]))
        at += 1
        # A parabola through three scan points starts the search, fits over a few seconds end it.
        left, middle, right = (d[row, at + k] ** 2 for k in (-1, 0, 1))
        bend = left - 2 * middle + right
        known = np.isfinite(bend) & (bend > 0)
        shift = np.where(known, (left - right) / np.where(known, 2 * bend, 1), 0.0)
        rows_of = rows[row]
        low, high = (ts_us[rows_of] + offsets[at + k] for k in (-1, 1))
        t = ts_us[rows_of] + offsets[at] + np.clip(shift, -1, 1) * scan_step_s * 1e6
        for _ in range(4):
            squared = distances(rows_of, t[:, None] + FIT_SECONDS * 1e6) ** 2
            usable = np.isfinite(squared).all(axis=1)
            step = fitted_minimum(np.where(usable[:, None], squared, 0))
            t = np.clip(t + np.where(usable, step, 0) * 1e6, low, high)
        t = np.round(t)
        found = distances(rows_of, t[:, None])[:, 0]
        for i in np.lexsort([t, found])[::-1]:  # the least distance is written last
            if found[i] <= miss[rows_of[i]] + 1e-9:
                tca[rows_of[i]], miss[rows_of[i]] = t[i], min(found[i], miss[rows_of[i]])
    arrays = list(batch.columns) + [
        pa.array(np.round(tca).astype("int64"), type=pa.int64()),
        pa.array(np.where(np.isfinite(miss), miss, np.nan), type=pa.float64()),
    ]
    return pa.RecordBatch.from_arrays(arrays, names=list(batch.schema.names) + ["tca_us", "miss_km"])


def refine_closest_approach(pairs: DataFrame, window_s: float = 3600.0, scan_step_s: float = 10.0) -> DataFrame:
    """Add ``tca`` and ``miss_km`` to rows of (ts, a_<elements>, b_<elements>)."""
    from orbitkit.session import ship_package

    ship_package(pairs.sparkSession)
    schema = T.StructType(
        list(pairs.schema.fields) + [T.StructField("tca_us", T.LongType()), T.StructField("miss_km", T.DoubleType())]
    )

    def run(batches):
        for b in batches:
            yield closest_approach_batch(b, window_s, scan_step_s)

    out = pairs.mapInArrow(run, schema)
    return out.withColumn("tca", F.timestamp_micros("tca_us")).drop("tca_us")
