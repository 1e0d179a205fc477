"""Whether repairs last: the next request at the same place after one was closed.

This is an as-of join of closings with creations.  Both are sorted together, and each
closing takes the creation that comes next.  A place is sorted day by day, so that a
fallback location with a large share of all requests is many small groups; a day
without a further creation looks to the first one of the days after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavesafe.config import DEFAULT, HazardConfig
from pavesafe.functions.grid import cell_index
from pavesafe.functions.parsing import parse_double, parse_iso_time, seconds_text

PLACE = ["lat_idx5", "lon_idx5"]


def placed_requests(current: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """id, place, created and closed (to the second) of requests within the valid ranges."""
    parsed = current.select(
        F.col("service_request_number").alias("id"),
        parse_double("latitude").alias("lat"),
        parse_double("longitude").alias("lon"),
        seconds_text(parse_iso_time("creation_date")).cast("timestamp_ntz").alias("created"),
        seconds_text(parse_iso_time("closed_date")).cast("timestamp_ntz").alias("closed"),
    )
    inside = F.col("lat").between(config.lat_min, config.lat_max) & F.col("lon").between(config.lon_min, config.lon_max)
    return parsed.where(inside).select(
        "id",
        cell_index("lat", config.dedup_precision).alias(PLACE[0]),
        cell_index("lon", config.dedup_precision).alias(PLACE[1]),
        "created",
        "closed",
    )


def repair_recurrence(current: DataFrame, config: HazardConfig = DEFAULT) -> DataFrame:
    """The next other request at the place of every closed one.

    Created later than the closing, to the second; equal times go to the smallest
    id.  ``current`` has one row for each service_request_number.  Requests without
    a place or a readable closing time have no row.
    """
    requests = placed_requests(current, config)
    creation = F.struct(F.col("created").alias("at"), F.lit(0).alias("after"), "id")
    made = requests.where(F.col("created").isNotNull()).select(*PLACE, F.lit(None).cast("string").alias("asked"), creation.alias("key"))
    # A closing comes after all creations of its second.  A request that was closed before it was created would
    # find itself, so it asks for the creation after its own as well.
    closing = F.struct(F.col("closed").alias("at"), F.lit(1).alias("after"), "id")
    asks = F.array(closing, F.when(F.col("created") > F.col("closed"), creation))
    asked = (
        requests.where(F.col("closed").isNotNull())
        .select(*PLACE, F.col("id").alias("asked"), F.explode(asks).alias("key"))
        .where(F.col("key").isNotNull())
    )
    events = made.unionByName(asked).withColumn("day", F.col("key.at").cast("date"))
    new = F.when(F.col("asked").isNull(), F.col("key"))
    # Backwards in time, so that the next creation is the last one seen.  A question at a creation comes before it here, hence after it in time.
    by_time = Window.partitionBy(*PLACE, "day").orderBy(F.desc("key"), F.col("asked").desc_nulls_last())
    seen = by_time.rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("next", F.last(new, ignorenulls=True).over(seen)).where(F.col("asked").isNotNull())
    by_day = Window.partitionBy(*PLACE).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*PLACE, "day").agg(F.min(new).alias("first"))
    days = days.select(*PLACE, "day", F.last("first", ignorenulls=True).over(by_day).alias("later"))
    following = F.coalesce("next", "later")
    found = (
        found.join(days, [*PLACE, "day"])
        .groupBy(F.col("asked").alias("service_request_number"))
        .agg(
            F.min(F.when(F.col("key.after") == 1, F.col("key.at"))).alias("closed_at"),
            F.min(F.when(following["id"] != F.col("asked"), following)).alias("next"),
        )
    )
    days_between = F.date_part(F.lit("DAY"), F.col("next.at") - F.col("closed_at"))
    return found.select(
        "service_request_number", "closed_at", F.col("next.id").alias("next_request"), days_between.cast("bigint").alias("days_to_next")
    )
