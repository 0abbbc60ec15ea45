"""Link-change events (``event_id, event_time, arrived_at, src, dst, action``).

Deliveries may repeat (a replay repeats everything but ``arrived_at``) and
arrive late; ``action`` may carry stray case and spaces.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.events import normalized_action, utc_date, utc_hour

EVENT_COLUMNS = ["event_id", "event_time", "arrived_at", "src", "dst", "action"]


def first_deliveries(events: DataFrame) -> DataFrame:
    """One row per ``event_id`` from its earliest delivery, with a null ``action`` if that is neither add nor remove.

    ``min_by`` is a partial aggregate, so many replays of one event collapse map-side.
    """
    first = events.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"]), F.col("arrived_at"))
        .alias("e"))
    return first.select("event_id", "e.event_time", "e.arrived_at", "e.src", "e.dst",
                        normalized_action("e.action").alias("action"))


def dedup_events(events: DataFrame) -> DataFrame:
    """The :func:`first_deliveries` that add or remove a link."""
    return first_deliveries(events).where(F.col("action").isNotNull())


def edge_copies(edges: DataFrame) -> DataFrame:
    """``src, dst, copies``: multiplicity of each link pair of an edge list."""
    return edges.where(F.col("dst").isNotNull()).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("copies"))


def hourly_summaries(events: DataFrame) -> DataFrame:
    """``src, dst, hour, total, low`` of each pair's changes up to the end of every hour with one.

    ``total`` is the net change and ``low`` its lowest point so far. Events are
    first summarised within their hour (running sums), then the hours are combined
    in order. The summaries compose exactly, and a pair with a huge number of
    changes is spread over many tasks instead of one.
    """
    steps = events.select("src", "dst", "event_time", "event_id", utc_hour("event_time").alias("hour"),
                          F.when(F.col("action") == "add", F.lit(1)).otherwise(F.lit(-1)).alias("x"))
    within = Window.partitionBy("src", "dst", "hour").orderBy("event_time", "event_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hours = steps.select("src", "dst", "hour", "x", F.sum("x").over(within).alias("run")).groupBy(
        "src", "dst", "hour").agg(F.sum("x").alias("total"), F.min("run").alias("low"))
    upto = Window.partitionBy("src", "dst").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = hours.select("src", "dst", "hour", F.sum("total").over(upto).alias("total"),
                        (F.sum("total").over(upto) - F.col("total") + F.col("low")).alias("low"))
    return sums.select("src", "dst", "hour", "total", F.min("low").over(upto).alias("low"))


def daily_copies(copies: DataFrame, events: DataFrame) -> tuple[DataFrame, list[date]]:
    """``src, dst, copies`` with an array of the copies at the end of each UTC day of the events, first to last, and these days.

    ``copies`` holds the links before all events. An event counts on the day that
    it happened, however late it arrived; a link lasts over the days without
    changes to it. See :func:`merge_events` for what an event does.
    """
    first, latest = events.agg(F.min(utc_date("event_time")), F.max(utc_date("event_time"))).first()
    days = [] if first is None else [first + timedelta(days=i) for i in range((latest - first).days + 1)]
    last = hourly_summaries(events).withColumn("day", utc_date("hour")).groupBy("src", "dst", "day").agg(
        F.max_by(F.struct("total", "low"), "hour").alias("upto"))
    before = copies.select("src", "dst", F.col("copies").alias("start")).join(
        last.groupBy("src", "dst").agg(F.sort_array(F.collect_list(F.struct("day", "upto"))).alias("changes")), ["src", "dst"], "full")
    start = F.coalesce("start", F.lit(0))

    def standing(day: date) -> Column:
        """Copies at the end of ``day``: what the last day with changes until then left, or the start."""
        until = F.filter("changes", lambda change: change["day"] <= F.lit(day))
        upto = F.get(until, F.size(until) - 1)["upto"]
        return F.coalesce(upto["total"] - F.least(-start, upto["low"]), start).cast("long")

    unchanged = F.array_repeat(start.cast("long"), len(days))
    each = F.when(F.col("changes").isNull(), unchanged).otherwise(F.array(*map(standing, days)).cast("array<long>"))
    return before.select("src", "dst", each.alias("copies")), days


def copies_by_day(copies: DataFrame, events: DataFrame) -> DataFrame:
    """``day, src, dst, copies``: the :func:`daily_copies` with a row for each day on which the link stood."""
    links, days = daily_copies(copies, events)
    every = links.select("src", "dst", F.posexplode("copies").alias("number", "copies")).where("copies > 0")
    day = F.get(F.array(*map(F.lit, days)).cast("array<date>"), F.col("number"))
    return every.select(day.alias("day"), "src", "dst", "copies")


def change_summaries(events: DataFrame) -> DataFrame:
    """``src, dst, total, low``: each pair's net change over all events, and its lowest point on the way."""
    return hourly_summaries(events).groupBy("src", "dst").agg(F.max_by("total", "hour").alias("total"), F.min("low").alias("low"))


def apply_summaries(copies: DataFrame, summaries: DataFrame) -> DataFrame:
    """Link multiplicities after the changes in :func:`change_summaries`: ``src, dst, copies`` (count > 0).

    With start ``s``, net change ``T`` and lowest running sum ``M``, applying the
    events one by one ends at ``T - min(-s, M)``.
    """
    start = copies.select("src", "dst", F.col("copies").alias("start"))
    merged = start.join(summaries, ["src", "dst"], "full_outer").select(
        "src", "dst",
        (F.coalesce("total", F.lit(0)) - F.least(-F.coalesce("start", F.lit(0)),
                                                 F.coalesce("low", F.lit(0)))).alias("copies"))
    return merged.where(F.col("copies") > 0).select("src", "dst", F.col("copies").cast("long"))


def merge_events(copies: DataFrame, events: DataFrame) -> DataFrame:
    """Apply deduplicated events to link multiplicities: ``src, dst, copies`` (count > 0).

    Per pair, in ``event_time`` then ``event_id`` order, add raises the count and
    remove lowers it unless it is already 0.
    """
    return apply_summaries(copies, change_summaries(events))


def copies_after_changes(copies: DataFrame, events: DataFrame) -> DataFrame:
    """``src, dst, hour, event_time, copies``: each change of a link's number of copies, with the number after it.

    Of several events at one instant only the state after the last one shows.
    States are worked out hour by hour, from the summary of the hours before, so
    that a pair with a huge number of changes is spread over many tasks.
    """
    pair, hourly = ["src", "dst"], ["src", "dst", "hour"]
    by_hour = Window.partitionBy(*pair).orderBy("hour")
    before = hourly_summaries(events).select(*hourly, F.lag("total", 1, 0).over(by_hour).alias("total"),
                                             F.lag("low", 1, 0).over(by_hour).alias("low"))
    before = before.join(copies.select(*pair, F.col("copies").alias("start")), pair, "left")
    before = before.withColumn("floor", F.least(-F.coalesce("start", F.lit(0)), "low")).drop("start", "low")

    in_order = Window.partitionBy(*hourly).orderBy("event_time", "event_id")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = events.withColumns({"hour": utc_hour("event_time"), "step": F.when(F.col("action") == "add", 1).otherwise(-1)})
    steps = steps.select(*hourly, "event_time", "event_id", F.sum("step").over(upto).alias("run"),
                         F.lead("event_time").over(in_order).alias("next"))
    steps = steps.withColumn("lowest", F.min("run").over(upto)).where(~F.col("next").eqNullSafe(F.col("event_time")))
    after = steps.join(before, hourly).withColumn(
        "copies", F.col("total") + F.col("run") - F.least("floor", F.col("total") + F.col("lowest")))
    previous = F.coalesce(F.lag("copies").over(in_order), F.col("total") - F.col("floor"))
    return after.withColumn("previous", previous).where("copies <> previous").select(
        *hourly, "event_time", F.col("copies").cast("long").alias("copies"))


def link_periods(copies: DataFrame, changes: DataFrame) -> DataFrame:
    """``src, dst, valid_from, valid_to, copies``: the periods in which a link stood with the same number of copies.

    ``copies`` holds the links before all changes, ``changes`` comes from
    :func:`copies_after_changes` and should be a stored table, as it is read
    several times. A period without a known start or end has null there.
    """
    pair, hourly = ["src", "dst"], ["src", "dst", "hour"]
    firsts = changes.groupBy(*hourly).agg(F.min("event_time").alias("first"))
    later = firsts.select(*hourly, F.lead("first").over(Window.partitionBy(*pair).orderBy("hour")).alias("later"))
    following = F.lead("event_time").over(Window.partitionBy(*hourly).orderBy("event_time"))
    changed = changes.withColumn("following", following).join(later, hourly).where("copies > 0").select(
        *pair, F.col("event_time").alias("valid_from"), F.coalesce("following", "later").alias("valid_to"), "copies")
    ends = firsts.groupBy(*pair).agg(F.min("first").alias("valid_to"))
    initial = copies.join(ends, pair, "left").select(
        *pair, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to", "copies")
    return initial.unionByName(changed)
