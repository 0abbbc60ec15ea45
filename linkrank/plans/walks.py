"""Link ranks estimated by simulating damped random surfers (Monte Carlo).

``surfers`` surfers start on every vertex. At each step a surfer stops with
probability ``1 - d``; otherwise it follows one of its vertex's out-links chosen
uniformly (repeated links count separately) or, from a dangling vertex, jumps to
a vertex chosen uniformly from all ``N``. The expected number of visits a vertex
receives, over all surfers, is proportional to its rank, so the estimate is
each vertex's share of all visits.

Surfers on the same vertex are one row with their number, and they move together:
``g`` surfers are laid over the ``deg`` out-links at equal distances from a random
start. Each surfer takes every link with the same chance, as if it went alone, and
the surfers of a vertex spread more evenly than by separate draws. Jumps are laid
over the numbered vertices in the same way. So a step is shaped like a round of
:mod:`linkrank.plans.ranking`: the numbers move to the cached links, and sums of
arrivals move to the vertices.

Links are numbered per source in groups of bounded size, so a page with a huge
out-degree never lands in one task. Random starts are hashes of vertex and step, so
a task that runs again moves its surfers alike. Every step is written to the run
folder, which cuts the lineage; the visit counts are one aggregation over all steps
at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.update import DAMPING
from linkrank.operators.edges import vertex_ids
from linkrank.plans.ranking import cached_links

GROUP = 100_000  # out-links numbered together in one window partition


def numbered_links(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """``src, grp, k, dst`` with ``k`` in ``0..deg(src)-1`` for every edge row; stored under ``path``.

    The links of a source are in as many groups ``grp`` as needed to keep each near :data:`GROUP`.
    """
    hot = edges.groupBy("src").count().where(F.col("count") > GROUP).select(
        "src", F.ceil(F.col("count") / F.lit(GROUP)).alias("groups"))
    hot.write.parquet(f"{path}/hot")
    hot = spark.read.schema(hot.schema).parquet(f"{path}/hot")
    grouped = edges.join(F.broadcast(hot), "src", "left").select("src", "dst", F.coalesce(
        F.floor(F.rand(1) * F.col("groups")), F.lit(0)).cast("int").alias("grp"))
    within = Window.partitionBy("src", "grp").orderBy("dst")
    grouped.withColumn("j", F.row_number().over(within) - 1).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    sizes = links.join(F.broadcast(hot), "src", "left_semi").groupBy("src", "grp").agg(F.count("*").alias("size"))
    before = Window.partitionBy("src").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("src", "grp", F.sum("size").over(before).alias("offset"))
    return links.join(F.broadcast(offsets), ["src", "grp"], "left").select(
        "src", "grp", (F.coalesce("offset", F.lit(0)) + F.col("j")).alias("k"), "dst")


def numbered_vertices(spark: SparkSession, ids: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``vidx, id`` with ``vidx`` dense in ``0..N-1``, from per-partition counts and offsets."""
    placed = ids.select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    placed.write.parquet(f"{path}/ids")  # the split into parts must not change between counting and numbering
    placed = spark.read.parquet(f"{path}/ids")
    counts = placed.groupBy("part").agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    offsets = counts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    low = F.col("row").bitwiseAND(F.lit((1 << 33) - 1))
    dense = placed.join(offsets, "part").select((F.col("offset") + low).alias("vidx"), "id")
    dense.write.parquet(f"{path}/vertices")
    numbered = spark.read.parquet(f"{path}/vertices")
    return numbered, numbered.count()


def _chance(seed: int, t: int, *of: str) -> Column:
    """A number from 0 to below 1, drawn anew for each row's ``of`` and each step."""
    return F.xxhash64(*of, F.lit(seed), F.lit(t)).bitwiseAND(F.lit((1 << 30) - 1)) / F.lit(float(1 << 30))


def _laid(number: Column, places: Column, place: Column, start: Column) -> Column:
    """How many of ``number`` come to ``place``, if they are laid over ``places`` at equal distances from ``start``."""
    def upto(end: Column) -> Column:
        return F.floor(end * number.cast("double") / places + start)
    return upto(place + 1) - upto(place)


def random_walk_rank(spark: SparkSession, edges: DataFrame, run_dir: str, surfers: int = 16,
                     damping: float = DAMPING, seed: int = 7) -> DataFrame:
    """``id, rank, visits``: estimated rank of every endpoint of ``edges``.

    Steps continue until every surfer has stopped; the estimate is visits / total visits.
    """
    edges = edges.where(F.col("dst").isNotNull()).select("src", "dst")
    links = numbered_links(spark, edges, f"{run_dir}/links")
    numbered, n = numbered_vertices(spark, vertex_ids(edges), f"{run_dir}/vertices")
    degrees = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("deg"), (F.max("grp") + 1).alias("groups"))
    vertices = numbered.join(degrees, "id", "left").repartition("id").persist()
    links = cached_links(links.withColumnRenamed("grp", "salt"), links.count())

    def land(arrived: DataFrame, t: int) -> tuple[DataFrame, int, int]:
        """Store the surfers on each vertex at step ``t``; also returns how many these are, and how many will jump."""
        going = F.floor(F.col("surfers") * F.lit(damping) + _chance(seed, 2 * t, "id"))
        here = arrived.join(vertices.select("id", "deg", "groups"), "id").withColumn("going", going)
        seen = Observation(f"step-{uuid.uuid4().hex}")
        here.observe(seen, F.sum("surfers").alias("all"), F.sum(F.when(F.col("deg").isNull(), F.col("going"))).alias("jumps")) \
            .write.parquet(f"{run_dir}/steps/{t}")
        return spark.read.schema(here.schema).parquet(f"{run_dir}/steps/{t}"), seen.get["all"] or 0, seen.get["jumps"] or 0

    try:
        t, total = 0, 0
        here, alive, jumps = land(vertices.select("id", F.lit(surfers).cast("long").alias("surfers")), t)
        while alive:
            t, total = t + 1, total + alive
            senders = here.where("deg > 0 and going > 0").select(
                F.col("id").alias("src"), "going", "deg", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("salt"))
            follow = links.join(senders.hint("merge"), ["src", "salt"]).select(F.col("dst").alias("id"), _laid(
                F.col("going"), F.col("deg"), F.col("k"), _chance(seed, 2 * t + 1, "src")).alias("surfers"))
            jump = vertices.where(F.lit(jumps > 0)).select("id", _laid(
                F.lit(jumps), F.lit(n), F.col("vidx"), _chance(seed, 2 * t + 1)).alias("surfers"))
            arrived = follow.unionByName(jump).where("surfers > 0").groupBy("id").agg(F.sum("surfers").alias("surfers"))
            here, alive, jumps = land(arrived, t)
    finally:
        links.unpersist()
        vertices.unpersist()
    steps = spark.read.schema(here.schema).parquet(*[f"{run_dir}/steps/{i}" for i in range(t + 1)])
    visits = steps.groupBy("id").agg(F.sum("surfers").alias("visits"))
    return numbered.join(visits, "id", "left").select(
        "id", (F.coalesce("visits", F.lit(0)) / F.lit(float(total or 1))).alias("rank"),
        F.coalesce("visits", F.lit(0)).alias("visits"))
