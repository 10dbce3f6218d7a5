"""Sessions: runs of events per entity with no gap longer than a threshold.

A window over each entity's whole history puts an entity that holds a third of all events in
one task. Sessions are instead cut inside (entity, day) slices, which bounds each sort by one
day of one entity, and then stitched across day boundaries using one summary row per slice:
that second window has at most one row per active day of an entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(df: DataFrame, entity: str, ts: str, gap_seconds: int) -> DataFrame:
    """Columns entity, session_start, session_end, events: one row per session.

    A new session starts at an entity's first event and at every event that comes more than
    ``gap_seconds`` after the previous one. Null times are ignored.
    """
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(gap_seconds))
    ev = df.where(F.col(ts).isNotNull()).select(F.col(entity), F.col(ts).alias("_t")).withColumn(
        "_day", F.to_date("_t")
    )
    w_slice = Window.partitionBy(entity, "_day").orderBy("_t")
    prev = F.lag("_t").over(w_slice)
    ev = ev.withColumn("_new", F.when(prev.isNull() | (F.col("_t") > prev + gap), 1).otherwise(0))
    ev = ev.withColumn("_local", F.sum("_new").over(w_slice.rowsBetween(Window.unboundedPreceding, 0)))
    local = ev.groupBy(entity, "_day", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"), F.count(F.lit(1)).alias("_n")
    )

    slices = local.groupBy(entity, "_day").agg(
        F.min("_start").alias("_first_start"),
        F.max("_end").alias("_last_end"),
        F.max("_start").alias("_last_start"),
        F.max("_local").alias("_pieces"),
    )
    w_days = Window.partitionBy(entity).orderBy("_day")
    prev_end = F.lag("_last_end").over(w_days)
    slices = slices.withColumn("_continues", prev_end.isNotNull() & (F.col("_first_start") <= prev_end + gap))
    # where the session that is open at the end of this slice started, unless it comes from before
    anchor = F.when(F.col("_continues") & (F.col("_pieces") == 1), F.lit(None)).otherwise(F.col("_last_start"))
    slices = slices.withColumn("_anchor", anchor)
    carried = F.last("_anchor", ignorenulls=True).over(w_days.rowsBetween(Window.unboundedPreceding, 0))
    slices = slices.withColumn("_open_start", carried)
    slices = slices.withColumn(
        "_first_session_start",
        F.when(F.col("_continues"), F.lag("_open_start").over(w_days)).otherwise(F.col("_first_start")),
    )
    starts = slices.select(entity, "_day", "_first_session_start", "_open_start")
    tagged = local.join(starts, [entity, "_day"]).withColumn(
        "_session",
        F.when(F.col("_local") == 1, F.col("_first_session_start")).otherwise(F.col("_start")),
    )
    return tagged.groupBy(entity, "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_end").alias("session_end"),
        F.sum("_n").cast("long").alias("events"),
    ).select(entity, "session_start", "session_end", "events")
