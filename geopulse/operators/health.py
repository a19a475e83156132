"""Health of all stages by the hour: what each received, could not read, and where the flow stalled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geopulse.functions.json import as_text, json_array
from geopulse.operators.decode import is_json_object


def stage_health_hourly(polls: DataFrame, raw: DataFrame, aggregates: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per stage and hour, from the first to the last hour in which any stage has a record.

    ``unreadable`` records are not the JSON array (feed) or object (others) that the stage should
    receive. ``last_record`` is the stage's latest time up to that hour. A stage is ``stalled`` in
    an hour without records if the stage before it has some; the feed, in any such hour.
    """
    stages: list[tuple[str, DataFrame, str, Column]] = [
        ("feed", polls, "fetched_at", json_array(F.col("body")).isNotNull()),
        ("raw", raw, "timestamp", is_json_object(as_text("value"))),
        ("aggregates", aggregates, "timestamp", is_json_object(as_text("value"))),
        ("landed", landed, "synced_at", is_json_object(as_text("value")))]
    hourly = reduce(DataFrame.unionByName, (
        table.groupBy(F.date_trunc("hour", clock).alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("records"), F.count(F.when(~F.coalesce(readable, F.lit(False)), 1)).alias("unreadable"), F.max(clock).alias("last"))
             .withColumn("stage", F.lit(name)) for name, table, clock, readable in stages))
    # Reads the time columns only.
    ends = reduce(DataFrame.unionByName, (table.agg(F.min(clock).alias("first"), F.max(clock).alias("last")) for _, table, clock, _ in stages))
    hours = ends.agg(F.date_trunc("hour", F.min("first")).alias("first"), F.date_trunc("hour", F.max("last")).alias("last")) \
        .select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    rows = (hours.select("hour_start", F.posexplode(F.array(*(F.lit(name) for name, *_ in stages))).alias("place", "stage"))
                 .join(hourly, ["stage", "hour_start"], "left").fillna(0, ["records", "unreadable"]))
    before = F.lag("records").over(Window.partitionBy("hour_start").orderBy("place"))
    return rows.select("stage", "hour_start", "records", "unreadable",
                       F.max("last").over(Window.partitionBy("stage").orderBy("hour_start")).alias("last_record"),
                       ((F.col("records") == 0) & F.coalesce(before > 0, F.lit(True))).alias("stalled"))
