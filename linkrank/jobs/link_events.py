"""Jobs over the link-change log (``link_events``) and the crawled snapshot it changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.events import utc_hour
from linkrank.jobs.common import ITERATIONS, crawled_edges, rank_edges
from linkrank.jobs.edge_ranking import EDGE_TABLE_RANK_SQL
from linkrank.operators.events import (copies_after_changes, daily_copies, dedup_events, edge_copies, link_periods,
                                       merge_events)
from linkrank.plans.rank_sql import EDGE_SETUP, unrolled_rank_sql
from linkrank.plans.snapshots import rank_snapshots
from linkrank.sources.tables import read_table
from linkrank.streaming.batches import committed_batches, write_batch
from linkrank.workspace import new_run_dir


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup_events(read_table(spark, data_dir, "link_events"))


def hub_page(edges: DataFrame):
    """The page that is ``dst`` of the most rows (ties: smaller id), or None.

    A per-target count with map-side partial aggregation, then a top-1.
    """
    top = edges.where(F.col("dst").isNotNull()).groupBy("dst").count() \
        .orderBy(F.col("count").desc(), F.col("dst").asc()).limit(1).collect()
    return top[0]["dst"] if top else None


def hourly_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour, adds, removes, hub_adds``: link changes per event-time hour, each event once."""
    hub = hub_page(read_table(spark, data_dir, "link_edges"))
    ev = _events(spark, data_dir)
    is_add = F.col("action") == "add"
    return ev.groupBy(utc_hour("event_time").alias("hour")).agg(
        F.count_if(is_add).alias("adds"), F.count_if(~is_add).alias("removes"),
        F.count_if(is_add & (F.col("dst") == F.lit(hub))).alias("hub_adds"))


_DEDUP_SQL = """(SELECT event_id, event_time, arrived_at, src, dst, lower(trim(action, ' \t\r\n')) AS action
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at) AS rn FROM link_events)
  WHERE rn = 1 AND lower(trim(action, ' \t\r\n')) IN ('add', 'remove'))"""

HOURLY_LINK_CHANGES_SQL = f"""
WITH ev AS {_DEDUP_SQL},
hub AS (SELECT dst FROM link_edges WHERE dst IS NOT NULL GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 1)
SELECT date_trunc('hour', event_time) AS hour, count(*) FILTER (WHERE action = 'add') AS adds,
       count(*) FILTER (WHERE action = 'remove') AS removes,
       count(*) FILTER (WHERE action = 'add' AND dst = (SELECT dst FROM hub)) AS hub_adds
FROM ev GROUP BY 1"""


def current_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``src, dst, copies``: the crawled snapshot with the change log applied."""
    return merge_events(edge_copies(read_table(spark, data_dir, "link_edges")),
                        _events(spark, data_dir))


def merge_link_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change log to the crawled edges and write the current edge table with multiplicities.

    The result depends only on the deduplicated log, so reruns and replays give
    the same table. A run with the ``out_dir`` of an earlier one takes its place:
    readers of :func:`current_edge_table` see the old table until the new one is
    complete.
    """
    table = f"{out_dir or new_run_dir(spark, 'merge_link_events')}/edges"
    versions = committed_batches(spark, table)
    write_batch(current_edges(spark, data_dir), table, max(versions, default=-1) + 1)
    return current_edge_table(spark, table)


def current_edge_table(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of an edge table written by :func:`merge_link_events`."""
    versions = committed_batches(spark, table)
    return spark.read.parquet(versions[max(versions)])


MERGE_LINK_EVENTS_SQL = f"""
WITH ev AS {_DEDUP_SQL},
steps AS (SELECT src, dst, CASE WHEN action = 'add' THEN 1 ELSE -1 END AS x,
                 sum(CASE WHEN action = 'add' THEN 1 ELSE -1 END) OVER
                   (PARTITION BY src, dst ORDER BY event_time, event_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM ev),
chg AS (SELECT src, dst, sum(x) AS total, min(run) AS low FROM steps GROUP BY src, dst),
base AS (SELECT src, dst, count(*) AS start FROM link_edges WHERE dst IS NOT NULL GROUP BY src, dst),
m AS (SELECT coalesce(b.src, c.src) AS src, coalesce(b.dst, c.dst) AS dst,
             coalesce(c.total, 0) - least(-coalesce(b.start, 0), coalesce(c.low, 0)) AS copies
      FROM base b FULL OUTER JOIN chg c ON b.src = c.src AND b.dst = c.dst)
SELECT src, dst, copies::BIGINT AS copies FROM m WHERE copies > 0"""


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every link as periods with the same number of copies.

    The graph at a time is the rows that began by then (or hold from the start)
    and end later (or still hold).
    """
    run_dir = new_run_dir(spark, "link_history")
    start = edge_copies(read_table(spark, data_dir, "link_edges"))
    copies_after_changes(start, _events(spark, data_dir)).write.parquet(f"{run_dir}/changes")
    link_periods(start, spark.read.parquet(f"{run_dir}/changes")).write.parquet(f"{run_dir}/history")
    return spark.read.parquet(f"{run_dir}/history")


LINK_HISTORY_SQL = f"""
WITH ev AS {_DEDUP_SQL},
base AS (SELECT src, dst, count(*) AS start FROM link_edges WHERE dst IS NOT NULL GROUP BY ALL),
runs AS (SELECT src, dst, event_time, event_id, sum(CASE WHEN action = 'add' THEN 1 ELSE -1 END) OVER
           (PARTITION BY src, dst ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS run FROM ev),
lows AS (SELECT *, min(run) OVER (PARTITION BY src, dst ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS low FROM runs),
instants AS (SELECT src, dst, event_time, arg_max(run, event_id) AS run, arg_max(low, event_id) AS low FROM lows GROUP BY ALL),
states AS (SELECT src, dst, event_time AS valid_from, run - least(-coalesce(start, 0), low) AS copies
           FROM instants LEFT JOIN base USING (src, dst)
           UNION ALL SELECT src, dst, NULL, start FROM base),
changes AS (SELECT * FROM states QUALIFY copies <> coalesce(lag(copies) OVER
              (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST), 0)),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY src, dst ORDER BY valid_from NULLS FIRST) AS valid_to FROM changes)
SELECT src, dst, valid_from, valid_to, copies::BIGINT AS copies FROM periods WHERE copies > 0"""


def rank_after_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds over the current link graph (the snapshot with the change log applied)."""
    run = rank_edges(spark, current_edges(spark, data_dir), ITERATIONS, "rank_after_link_events",
                     copies="copies")
    return run.ranks()


_AFTER_SETUP = EDGE_SETUP.replace(
    "e AS MATERIALIZED (SELECT src, dst FROM link_edges WHERE dst IS NOT NULL)",
    f"""cur AS MATERIALIZED ({MERGE_LINK_EVENTS_SQL.strip().replace(chr(10), chr(10) + '  ')}),
e AS MATERIALIZED (SELECT src, dst FROM cur, range(copies) r(i))""")

RANK_AFTER_LINK_EVENTS_SQL = unrolled_rank_sql(_AFTER_SETUP, ITERATIONS, "SELECT id, rank FROM r10")


def daily_link_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank history of every page: ``day, id, rank`` for the link graph at the end of each day of the change log.

    The graphs of several days are ranked together, each over its own pages.
    """
    links, days = daily_copies(edge_copies(read_table(spark, data_dir, "link_edges")), _events(spark, data_dir))
    ranks = rank_snapshots(links, len(days), ITERATIONS)
    day = F.get(F.array(*map(F.lit, days)).cast("array<date>"), F.col("snapshot"))
    return ranks.select(day.alias("day"), "id", "rank")


def _daily_sql() -> str:
    rounds = ",\n".join(f"""r{t} AS MATERIALIZED (
  SELECT v.day, v.id, v.deg, 0.15 / v.n + 0.85 * (coalesce(i.inflow, 0) + coalesce(d.mass, 0) / v.n) AS rank
  FROM v LEFT JOIN (SELECT e.day, e.dst, sum(r.rank * e.copies / r.deg) AS inflow FROM e JOIN r{t - 1} r ON r.day = e.day AND r.id = e.src
                    GROUP BY ALL) i ON i.day = v.day AND i.dst = v.id
  LEFT JOIN (SELECT day, sum(rank) AS mass FROM r{t - 1} WHERE deg IS NULL GROUP BY day) d ON d.day = v.day)"""
                         for t in range(1, ITERATIONS + 1))
    return f"""
WITH ev AS MATERIALIZED {_DEDUP_SQL},
days AS (SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE AS day FROM ev),
steps AS (SELECT src, dst, event_time::DATE AS day, sum(CASE WHEN action = 'add' THEN 1 ELSE -1 END) OVER
            (PARTITION BY src, dst ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS run, event_time, event_id FROM ev),
chg AS (SELECT days.day, src, dst, arg_max(run, (event_time, event_id)) AS total, min(run) AS low
        FROM days JOIN steps ON steps.day <= days.day GROUP BY ALL),
base AS (SELECT day, src, dst, count(*) AS start FROM link_edges CROSS JOIN days WHERE dst IS NOT NULL GROUP BY ALL),
e AS MATERIALIZED (SELECT * FROM (
  SELECT day, src, dst, coalesce(total, 0) - least(-coalesce(start, 0), coalesce(low, 0)) AS copies
  FROM base FULL JOIN chg USING (day, src, dst)) WHERE copies > 0),
ids AS (SELECT day, src AS id FROM e UNION SELECT day, dst FROM e),
v AS MATERIALIZED (SELECT ids.*, deg, count(*) OVER (PARTITION BY ids.day)::DOUBLE AS n
  FROM ids LEFT JOIN (SELECT day, src AS id, sum(copies)::DOUBLE AS deg FROM e GROUP BY ALL) USING (day, id)),
r0 AS MATERIALIZED (SELECT day, id, deg, 1 / n AS rank FROM v),
{rounds}
SELECT day, id, rank FROM r10"""


DAILY_LINK_RANKS_SQL = _daily_sql()


def rank_movers(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` pages whose rank times N moved most between the snapshot and the current graph."""
    before_run = rank_edges(spark, crawled_edges(spark, data_dir), ITERATIONS, "rank_movers_before", stored=True)
    after_run = rank_edges(spark, current_edges(spark, data_dir), ITERATIONS, "rank_movers_after",
                           copies="copies")
    before = before_run.ranks().select("id", (F.col("rank") * F.lit(float(before_run.n)))
                                       .alias("scaled_before"))
    after = after_run.ranks().select("id", (F.col("rank") * F.lit(float(after_run.n)))
                                     .alias("scaled_after"))
    both = before.join(after, "id", "full_outer").select(
        "id", F.coalesce("scaled_before", F.lit(0.0)).alias("scaled_before"),
        F.coalesce("scaled_after", F.lit(0.0)).alias("scaled_after"))
    moved = both.withColumn("change", F.col("scaled_after") - F.col("scaled_before"))
    return moved.orderBy(F.abs("change").desc(), F.col("id").asc()).limit(top)


def _movers_sql() -> str:
    before = EDGE_TABLE_RANK_SQL.replace("SELECT id, rank FROM r10",
                                         "SELECT id, rank * n.n AS s FROM r10 CROSS JOIN n")
    after = RANK_AFTER_LINK_EVENTS_SQL.replace("SELECT id, rank FROM r10",
                                               "SELECT id, rank * n.n AS s FROM r10 CROSS JOIN n")
    return f"""
WITH b AS ({before}), a AS ({after}),
m AS (SELECT coalesce(b.id, a.id) AS id, coalesce(b.s, 0.0) AS scaled_before,
             coalesce(a.s, 0.0) AS scaled_after FROM b FULL OUTER JOIN a ON a.id = b.id)
SELECT id, scaled_before, scaled_after, scaled_after - scaled_before AS change FROM m
ORDER BY abs(scaled_after - scaled_before) DESC, id LIMIT 100"""


RANK_MOVERS_SQL = _movers_sql()
