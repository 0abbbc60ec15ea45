"""Ranking rounds of large graphs, which move ranks without ids.

An id takes as much room as a rank, and over many links the two together are most of what a round moves. So the
vertices are divided into blocks by the hash of their id, each with its ids in a fixed order, and the ranks of a block
are one row with an array in that order. A round has three steps:

1. the ranks of a block meet the links out of it. What its vertices send to the same target is summed up;
2. the sums for each other block travel as one array, ordered by target. The ids of these targets do not change, so
   they are kept where the array arrives;
3. there the sums are added up by vertex, and the ranks of the block are updated.

The links out of a vertex with very many of them are spread over several blocks. The few such vertices are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.update import damped_rank, restarted_rank

#: Vertices of one block, about.
BLOCK_VERTICES = 200_000


def block_of(vertex: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(blocks)).cast("int")


def vertex_blocks(vertices: DataFrame, blocks: int) -> DataFrame:
    """One row per block: an array for every column of ``vertices``, all in the order of the ids."""
    rows = vertices.withColumn("block", block_of("id", blocks)).repartition(blocks, "block")
    names = vertices.columns
    each = rows.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("id", *(n for n in names if n != "id")))).alias("v"))
    return each.select("block", *(F.col("v")[name].alias(name) for name in names))


def unpacked(table: DataFrame, *names: str) -> DataFrame:
    """A row per vertex with its ``block`` and the columns ``names``."""
    return table.select("block", F.inline(F.arrays_zip(*names)))


@dataclass
class BlockTables:
    """What stays the same in all rounds, held in memory (and on disk beyond it) where it is used."""
    blocks: int
    vertices: DataFrame  # one row per block
    links: DataFrame  # block, src, to, dst, copies; in the block that sends
    targets: DataFrame  # to, block, id: the ids, in order, of what arrives in block ``to`` from another one
    hot: bool  # whether the links of a vertex are spread over blocks

    def release(self) -> None:
        for table in (self.vertices, self.links, self.targets):
            table.unpersist()


def block_tables(vertices: DataFrame, links: DataFrame, blocks: int, hot: bool) -> BlockTables:
    """Tables for ``vertices``, partitioned by block, and ``links(src, salt, dst, copies)``, whose repeated rows are summed up."""
    vertices = vertices.sortWithinPartitions("block").persist()
    links = links.withColumn("block", F.pmod(block_of("src", blocks) + F.col("salt"), F.lit(blocks))).repartition(
        blocks, "block").groupBy("block", "src", "salt", "dst").agg(F.sum("copies").alias("copies")).withColumn(
        "to", block_of("dst", blocks)).sortWithinPartitions("block", "src").persist()
    # Spark trusts the partitioning of a cached table only once it is there
    vertices.count(), links.count()
    ids = links.select("block", "to", "dst").distinct().groupBy("block", "to").agg(
        F.sort_array(F.collect_list("dst")).alias("id"))
    # every vertex is a target of its own block, so those without links to them are updated too
    own = vertices.select(F.lit(-1).alias("block"), F.col("block").alias("to"), "id")
    targets = ids.unionByName(own).repartition(blocks, "to").sortWithinPartitions("to", "block").persist()
    targets.count()
    return BlockTables(blocks, vertices, links, targets, hot)


@contextmanager
def joins_within_blocks(spark: SparkSession) -> Iterator[None]:
    """Let joins on a block and an id use tables partitioned by block alone.

    By default Spark shuffles both sides again for fear of skew. Blocks are of like size.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def next_ranks(state: DataFrame, tables: BlockTables, n: int, dangling_mass: float, damping: float) -> DataFrame:
    """One round: ``block, rank`` in; ``block, rank, prev`` and the static columns of the vertices out."""
    before = tables.vertices.join(state.select("block", "rank").repartition(tables.blocks, "block").hint("merge"), "block")
    senders = unpacked(before, "id", "rank", "deg", "nsalt").where("nsalt > 0").select(
        "block", F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("per_link"), "nsalt")
    links = tables.links.join(senders.drop("nsalt").hint("merge"), ["block", "src"], "left")
    per_link = F.col("per_link")
    if tables.hot:
        spread = senders.where("nsalt > 1").select("src", F.col("per_link").alias("spread"))
        links = links.join(F.broadcast(spread), "src", "left")
        per_link = F.coalesce("per_link", "spread")
    sums = links.groupBy("block", "to", "dst").agg(F.sum(per_link * F.col("copies")).alias("share"))
    sent = sums.groupBy("block", "to").agg(
        F.sort_array(F.collect_list(F.struct("dst", "share")))["share"].alias("share")).repartition(tables.blocks, "to")
    arrived = tables.targets.join(sent.hint("merge"), ["to", "block"], "left").select("to", F.inline(F.arrays_zip(
        "id", F.coalesce("share", F.array_repeat(F.lit(0.0), F.size("id"))).alias("share"))))
    inflow = arrived.groupBy("to", "id").agg(F.sum("share").alias("inflow")).groupBy(F.col("to").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("id", "inflow")))["inflow"].alias("inflow"))
    if "restart" in tables.vertices.columns:
        rank = F.zip_with("inflow", "restart", lambda x, part: restarted_rank(x, part, dangling_mass, damping))
    else:
        rank = F.transform("inflow", lambda x: damped_rank(x, n, dangling_mass, damping))
    return before.withColumnRenamed("rank", "prev").join(inflow.hint("merge"), "block").withColumn("rank", rank)


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def block_stat_columns(with_change: bool) -> list[Column]:
    """The scalars of a round over blocks, by the names that rounds over rows have for them."""
    change = F.zip_with("rank", "prev", lambda a, b: F.abs(a - b)) if with_change else F.lit(None).cast("array<double>")
    return [F.sum(F.size("rank")).alias("n"), F.sum(_sum(F.col("rank"))).alias("total"), F.min(F.array_min("rank")).alias("lo"),
            F.max(F.array_max("rank")).alias("hi"),
            F.sum(_sum(F.zip_with("rank", "sink_frac", lambda a, b: a * b))).alias("d"),
            F.sum(_sum(change)).alias("l1"), F.max(F.array_max(change)).alias("mx")]
