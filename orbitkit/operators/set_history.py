"""The element sets of an object in the order of their epochs, and how long each stays in force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitkit.operators import propagation as PR
from orbitkit.operators.catalog import decode_elements
from orbitkit.session import store_table


def sets_by_epoch(element_sets: DataFrame) -> DataFrame:
    """One valid set per catalog number and epoch: the one fetched last, then the largest set_id.

    The result is stored, since its users read it more than once.
    """
    keep = ["set_id", "source", *[c for c in PR.ELEMENT_INPUTS if c != "epoch_ts"]]
    winner = F.max_by(F.struct("valid", *keep), F.struct("valid", "fetched_at", "set_id")).alias("winner")
    decoded = decode_elements(element_sets).where(F.col("sat_no").isNotNull() & F.col("epoch_ts").isNotNull())
    sets = decoded.groupBy("sat_no", "epoch_ts").agg(winner).where("winner.valid")
    return store_table(sets.select("sat_no", "epoch_ts", *[f"winner.{c}" for c in keep]), "sets-by-epoch")


def with_neighbour(sets: DataFrame, fields: list[str], later: bool = False) -> DataFrame:
    """Add ``neighbour``: ``fields`` of the same object's set of the next earlier (or later) epoch, or null.

    Sets are ordered within each day, and days are linked by one row each,
    so an object with very many sets is never sorted in one task.
    """
    shift, edge = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    dated = sets.withColumn("day", F.date_trunc("day", "epoch_ts"))
    values = F.struct(*fields)
    days = dated.groupBy("sat_no", "day").agg(edge(values, F.col("epoch_ts")).alias("edge"))
    days = days.select("sat_no", "day", shift("edge").over(Window.partitionBy("sat_no").orderBy("day")).alias("other_day"))
    same_day = shift(values).over(Window.partitionBy("sat_no", "day").orderBy("epoch_ts"))
    linked = dated.withColumn("same_day", same_day).join(days, ["sat_no", "day"])
    return linked.withColumn("neighbour", F.coalesce("same_day", "other_day")).drop("day", "same_day", "other_day")


def sets_in_force(sets: DataFrame, start: dt.datetime, step_sec: int, steps: int) -> DataFrame:
    """Each set once per grid instant ``ts`` from its epoch until the object's next set begins."""
    start_us, step_us = int(start.timestamp()) * 1_000_000, step_sec * 1_000_000

    def first_step(ts):
        """The first grid step at or after an instant."""
        return F.ceil((F.unix_micros(ts) - start_us) / step_us)

    linked = with_neighbour(sets, ["epoch_ts"], later=True)
    linked = linked.withColumn("first", F.greatest(first_step(F.col("epoch_ts")), F.lit(0)))
    linked = linked.withColumn("last", F.least(F.coalesce(first_step(F.col("neighbour.epoch_ts")), F.lit(steps)), F.lit(steps)) - 1)
    spread = linked.where("first <= last").repartition(sets.sparkSession.sparkContext.defaultParallelism, "sat_no", "epoch_ts")
    each = spread.withColumn("step", F.explode(F.sequence("first", "last")))
    return each.withColumn("ts", F.timestamp_micros(F.col("step") * step_us + start_us)).drop("first", "last", "step", "neighbour")


def failure_gaps(states: DataFrame) -> DataFrame:
    """Unbroken runs of failing instants that lie between succeeding ones: sat_no, first_ts, last_ts, failed_steps.

    ``states`` has one row per object and grid instant with a boolean
    ``failed``.  A run is known by the number of successes before it.
    """
    by_object = Window.partitionBy("sat_no")
    succeeded = F.sum((~F.col("failed")).cast("int"))
    counted = states.select("sat_no", "ts", "failed", succeeded.over(by_object.orderBy("ts")).alias("before"), succeeded.over(by_object).alias("all"))
    inside = counted.where(F.col("failed") & (F.col("before") > 0) & (F.col("before") < F.col("all")))
    runs = inside.groupBy("sat_no", "before").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").cast("int").alias("failed_steps"))
    return runs.drop("before")


def errors_of_age(sets: DataFrame) -> DataFrame:
    """How far each set's position is from that of the object's next set, at the next set's epoch.

    Rows are (sat_no, epoch_ts, next_epoch_ts, error_km).  The last set of
    an object has nothing to be compared with; comparisons in which the orbit
    model fails for either set are left out.
    """
    linked = with_neighbour(sets, PR.ELEMENT_INPUTS, later=True).where(F.col("neighbour").isNotNull())
    spread = linked.repartition(sets.sparkSession.sparkContext.defaultParallelism, "sat_no", "epoch_ts")
    aged = PR.propagate(spread.select("sat_no", *PR.ELEMENT_INPUTS, "neighbour", F.col("neighbour.epoch_ts").alias("ts"))).where("ok")
    position = F.struct("x_km", "y_km", "z_km")
    fresh = PR.propagate(aged.select("sat_no", F.col("epoch_ts").alias("since"), position.alias("aged"), "ts", "neighbour.*")).where("ok")
    return fresh.select("sat_no", F.col("since").alias("epoch_ts"), F.col("ts").alias("next_epoch_ts"), F.sqrt(sum(((F.col(f"aged.{c}") - F.col(c)) ** 2 for c in ("x_km", "y_km", "z_km")), F.lit(0.0))).alias("error_km"))


def error_by_age(errors: DataFrame) -> DataFrame:
    """Number, mean and greatest of the errors for each age of a set in whole days."""
    age = F.floor((F.unix_micros("next_epoch_ts") - F.unix_micros("epoch_ts")) / 86_400_000_000).cast("int")
    return errors.groupBy(age.alias("age_days")).agg(
        F.count("*").alias("comparisons"), F.avg("error_km").alias("mean_km"), F.max("error_km").alias("max_km")
    )
