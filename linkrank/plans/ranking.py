"""Fixed-iteration damped link ranking as a sequence of Spark jobs.

Each round ``t`` maps ranks ``r`` to

    r'(v) = (1 - d)/N + d * (in(v) + D/N)

where ``in(v)`` sums ``r(u) * weight(u->v)`` over the links into ``v`` and ``D``
sums ``r(u) * sink_frac(u)``, the rank that dangling vertices and links to the
sink put into the common pool. No convergence test is made: every requested
round runs.

Plan of one round (two shuffles, both sized by vertices rather than edges where
possible):

1. each sending vertex's share per link, replicated once per salt, is merged with
   the cached link table, which is divided by its own size and sorted on
   ``(src, salt)``. Neither side of this join has to fit in memory (only for
   small partitions, the senders are held in a hash table instead);
2. the shares are summed by destination together with one zero-share row per
   vertex (partial aggregation on the map side absorbs hubs with huge
   in-degree), so every vertex comes out exactly once, carrying its previous
   rank and its static columns;
3. the damped update is a projection with ``N`` and ``D`` as literals.

Every round is written as Parquet to ``<run_dir>/rounds/<t>``, which cuts the
lineage, survives the loss of executors and lets a stopped run resume from its
last committed round. ``D`` for the next round, the total and the other round
scalars are observed metrics of that same write (``DataFrame.observe``), so only
scalars reach the driver and a round is one Spark job. They are logged in
``<run_dir>/stats``, from where :meth:`RankRun.trace` takes them.

Large graphs of which only the ranks are kept run their rounds over blocks of
vertices instead, which move less (see :mod:`linkrank.plans.blocks`).

The round is built with the DataFrame API on purpose: the cached link table
keeps its hash partitioning there, while a SQL view over it would hide that
partitioning behind the view's column aliases and shuffle the links again.
"""

from __future__ import annotations

import math
import os
import re
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.update import DAMPING, damped_rank, restarted_rank
from linkrank.plans.blocks import (BLOCK_VERTICES, BlockTables, block_stat_columns, block_tables, joins_within_blocks, next_ranks,
                                   unpacked, vertex_blocks)
from linkrank.plans.graph import MOST_BROADCAST, RankGraph, salted_links
from linkrank.workspace import (is_committed, list_dir, path_exists, read_small_json,
                                write_small_json)

#: Links of one partition of the cached table, at most.
MOST_LINKS = 2_000_000
#: With at most so many links in each partition, the senders of a partition are joined as a hash table (about 25 MB).
HASHED_LINKS = 250_000
#: From so many links on, rounds of which only the ranks are kept run over blocks.
BLOCK_LINKS = 1_000_000


@dataclass
class RoundStats:
    """Scalars of one committed round ``iteration`` (0 is the start)."""
    iteration: int
    vertices: int
    total_rank: float
    min_rank: float | None
    max_rank: float | None
    next_dangling_mass: float  # D that the following round will use
    l1_change: float | None
    max_change: float | None


@dataclass
class RankRun:
    """A ranking run stored under ``run_dir``."""
    spark: SparkSession
    run_dir: str
    n: int
    damping: float
    links: str  # folder of the link table
    link_count: int
    stats: dict[int, RoundStats] = field(default_factory=dict)
    blocks: int = 0  # blocks of vertices, or 0 if the rounds are stored by vertex
    blocks_path: str = ""  # folder of the static columns of the vertices, by block
    hot: bool = False  # whether the links of a vertex are spread over blocks
    tables: BlockTables | None = field(default=None, repr=False)  # made by the set-up for the first rounds

    @property
    def last_round(self) -> int:
        return max(self.stats) if self.stats else last_committed_round(self.spark, self.run_dir)[0]

    def round(self, t: int) -> DataFrame:
        """State of round ``t``: id, rank and the static columns; also inflow and prev, unless only ranks are kept."""
        path = committed_round_path(self.spark, self.run_dir, t)
        if path is None:
            raise ValueError(f"round {t} of {self.run_dir} is not committed")
        state = self.spark.read.parquet(path)
        if self.blocks:
            state = state.join(self.vertex_blocks(), "block")
            return unpacked(state, *(name for name in state.columns if name != "block")).drop("block")
        return state

    def vertex_blocks(self) -> DataFrame:
        """The static columns of the vertices, a row per block."""
        return self.spark.read.parquet(self.blocks_path)

    def ranks(self, t: int | None = None) -> DataFrame:
        t = self.last_round if t is None else t
        return self.round(t).select("id", "rank")

    def rounds(self, iterations) -> DataFrame:
        """States of several rounds, stacked with an ``iteration`` column."""
        frames = [self.round(t).withColumn("iteration", F.lit(t)) for t in iterations]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def round_stats(self, t: int) -> RoundStats:
        """The scalars of round ``t``: known, from the log, or worked out anew if a stop kept them from being logged."""
        if t not in self.stats:
            path = f"{self.run_dir}/stats/{t}.json"
            if path_exists(self.spark, path):
                self.stats[t] = RoundStats(**read_small_json(self.spark, path))
            else:
                self.log_stats(self._block_stats(t) if self.blocks else _stats(self.round(t), t))
        return self.stats[t]

    def _block_stats(self, t: int) -> RoundStats:
        now, before = (self.spark.read.parquet(committed_round_path(self.spark, self.run_dir, i)) for i in (t, max(t - 1, 0)))
        state = now.join(before.withColumnRenamed("rank", "prev"), "block").join(self.vertex_blocks(), "block")
        return _to_stats(state.agg(*block_stat_columns(t > 0)).first(), t)

    def log_stats(self, stats: RoundStats) -> None:
        path = f"{self.run_dir}/stats/{stats.iteration}.json"
        if not path_exists(self.spark, path):
            write_small_json(self.spark, path, asdict(stats))
        self.stats[stats.iteration] = stats

    def trace(self, first: int = 1, last: int | None = None) -> DataFrame:
        """Per-round dangling mass used, total/min/max rank and change, from the log of the rounds (one row each)."""
        last = self.last_round if last is None else last
        rows = [(t, self.round_stats(t - 1).next_dangling_mass, now.total_rank, now.min_rank, now.max_rank,
                 now.l1_change, now.max_change) for t in range(first, last + 1) for now in [self.round_stats(t)]
                if now.vertices]
        return self.spark.createDataFrame(rows, (
            "iteration int, dangling_mass double, total_rank double, min_rank double, "
            "max_rank double, l1_change double, max_change double"))


_ROUND_NAME = re.compile(r"^(\d+)(?:\.(\d+))?$")


def _round_folders(spark: SparkSession, run_dir: str) -> dict[int, list[str]]:
    out: dict[int, list[str]] = {}
    for name in list_dir(spark, f"{run_dir}/rounds"):
        m = _ROUND_NAME.match(name)
        if m:
            out.setdefault(int(m.group(1)), []).append(name)
    return out


def committed_round_path(spark: SparkSession, run_dir: str, t: int) -> str | None:
    """Folder of the latest committed attempt at round ``t``, or None."""
    for name in sorted(_round_folders(spark, run_dir).get(t, []), key=lambda name: [int(x) for x in name.split(".")], reverse=True):
        path = f"{run_dir}/rounds/{name}"
        if is_committed(spark, path):
            return path
    return None


def last_committed_round(spark: SparkSession, run_dir: str) -> tuple[int, str]:
    """Highest round ``t`` such that rounds 0..t are all committed; incomplete rounds are skipped."""
    t, path = -1, None
    while True:
        nxt = committed_round_path(spark, run_dir, t + 1)
        if nxt is None:
            break
        t, path = t + 1, nxt
    if path is None:
        raise ValueError(f"{run_dir} holds no committed start state")
    return t, path


def _new_round_path(spark: SparkSession, run_dir: str, t: int) -> str:
    """A folder for round ``t`` that no earlier attempt used; partial attempts are left alone."""
    taken = set(_round_folders(spark, run_dir).get(t, []))
    if str(t) not in taken:
        return f"{run_dir}/rounds/{t}"
    k = 1
    while f"{t}.{k}" in taken:
        k += 1
    return f"{run_dir}/rounds/{t}.{k}"


def _stat_columns():
    change = F.abs(F.col("rank") - F.col("prev"))
    return [F.count(F.lit(1)).alias("n"), F.sum("rank").alias("total"), F.min("rank").alias("lo"),
            F.max("rank").alias("hi"), F.sum(F.col("rank") * F.col("sink_frac")).alias("d"),
            F.sum(change).alias("l1"), F.max(change).alias("mx")]


def _to_stats(row, t: int) -> RoundStats:
    return RoundStats(t, int(row["n"]), float(row["total"] or 0.0), row["lo"], row["hi"],
                      float(row["d"] or 0.0), row["l1"], row["mx"])


def _stats(state: DataFrame, t: int) -> RoundStats:
    """Scalars of a stored round, by one aggregate over it."""
    return _to_stats(state.agg(*_stat_columns()).first(), t)


def _write_block_round(state: DataFrame, path: str, t: int) -> RoundStats:
    """Write the ranks of a round over blocks and collect its scalars in the same job."""
    obs = Observation(f"round-{t}-{uuid.uuid4().hex}")
    state.observe(obs, *block_stat_columns(t > 0)).select("block", "rank").write.parquet(path)
    return _to_stats(obs.get, t)


def _write_round(state: DataFrame, path: str, t: int) -> RoundStats:
    """Write a round and collect its scalars in the same job (``DataFrame.observe``)."""
    obs = Observation(f"round-{t}-{uuid.uuid4().hex}")
    state.observe(obs, *_stat_columns()).write.parquet(path)
    return _to_stats(obs.get, t)


def received(state: DataFrame, links: DataFrame, link_count: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """What every vertex receives over the links: ``inflow`` and ``prev`` beside its static columns.

    Every vertex keeps one zero-share row, so vertices without in-links come out
    of the aggregation too. ``keys`` are further columns that tell vertices (and
    links) of different graphs apart.
    """
    static = [name for name in state.columns if name not in (*keys, "id", "rank", "inflow", "prev")]
    senders = state.where(F.col("nsalt") > 0).select(
        *keys, F.col("id").alias("src"), (F.col("rank") / F.col("deg")).alias("per_link"),
        F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"))
    # The link table is cached, partitioned and sorted on these columns: only the sender rows move, and both
    # sides of a merge may spill. Broadcasting the senders would route all ranks through Spark's driver.
    session = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = link_count <= HASHED_LINKS * partition_count(link_count, session)
    shares = links.join(senders.hint("shuffle_hash" if small else "merge"), [*keys, "src", "salt"]).select(
        *keys, F.col("dst").alias("id"), (F.col("per_link") * F.col("copies")).alias("share"))
    keep = state.select(*keys, "id", F.lit(0.0).alias("share"), F.col("rank").alias("prev"), *static)
    return keep.unionByName(shares, allowMissingColumns=True).groupBy(*keys, "id").agg(
        F.sum("share").alias("inflow"), F.max("prev").alias("prev"), *(F.max(name).alias(name) for name in static))


def advance(state: DataFrame, links: DataFrame, link_count: int, n: int, dangling_mass: float,
            damping: float = DAMPING) -> DataFrame:
    """One synchronous round: state in, next state out (same columns)."""
    if n <= 0:
        return state
    if "restart" in state.columns:
        rank = restarted_rank("inflow", F.col("restart"), dangling_mass, damping)
    else:
        rank = damped_rank("inflow", n, dangling_mass, damping)
    return received(state, links, link_count).withColumn("rank", rank).select(*state.columns)


def partition_count(links: int, session: int) -> int:
    """Partitions for a table of so many links: more than the session's number for many (with fewer, Spark would shuffle again)."""
    return max(math.ceil(links / MOST_LINKS), session)


def cached_links(links: DataFrame, count: int, keys: tuple[str, ...] = ()) -> DataFrame:
    """``links`` in memory (and on disk beyond it), divided by their number and sorted for the joins of all rounds."""
    on = [*keys, "src", "salt"]
    parts = partition_count(count, int(links.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    links = links.repartition(parts, *on).sortWithinPartitions(*on).persist()
    # Build the cache before the first round: with adaptive execution the planner
    # trusts a cached plan's partitioning and order only once it is materialized.
    links.count()
    return links


def _free_folder(spark: SparkSession, run_dir: str, name: str) -> str:
    """``name``, or with a number after it if an earlier set-up that was stopped left such a folder."""
    taken = set(list_dir(spark, run_dir))
    return next(free for free in [name, *(f"{name}.{k}" for k in range(1, len(taken) + 2))] if free not in taken)


def start_run(spark: SparkSession, graph: RankGraph, run_dir: str, *,
              vertex_count: int | None = None, damping: float = DAMPING, ranks_only: bool = False) -> RankRun:
    """Write the loop-invariant links and the start state (round 0) under ``run_dir``.

    The start rank is the vertex's ``start`` column, or ``1/N`` where it is null.
    ``vertex_count`` overrides the counted ``N``. If a set-up was stopped, another
    one can be made in the same folder. With ``ranks_only``, rounds of a large graph
    run over blocks and do not keep what each vertex received.
    """
    if path_exists(spark, f"{run_dir}/params.json"):
        raise ValueError(f"{run_dir} already holds a run; resume it instead")
    vertices_path = f"{run_dir}/{_free_folder(spark, run_dir, 'vertices')}"
    links_path = f"{run_dir}/{_free_folder(spark, run_dir, 'links')}"
    restart = [name for name in graph.vertices.columns if name == "restart"]
    pairs = graph.pairs.persist() if graph.pairs is not None and graph.rows is None else None
    try:
        count, link_count = (Observation(f"{what}-{uuid.uuid4().hex}") for what in ("vertices", "links"))
        graph.vertices.select("id", "sink_frac", "nsalt", "start", "deg", *restart).observe(
            count, F.count(F.lit(1)).alias("n"), F.sum("deg").alias("rows"), F.count_if(F.col("nsalt") > 1).alias("hot")
        ).write.parquet(vertices_path)
        vertices = spark.read.parquet(vertices_path)
        n = vertex_count if vertex_count is not None else int(count.get["n"])
        if ranks_only and (count.get["rows"] or 0) >= BLOCK_LINKS and count.get["hot"] <= MOST_BROADCAST:
            return _start_blocks(graph, vertices, count.get, run_dir, links_path, n, damping)
        graph.links_for(vertices).select("src", "salt", "dst", "copies").observe(
            link_count, F.count(F.lit(1)).alias("n")).write.parquet(links_path)
    finally:
        if pairs is not None:
            pairs.unpersist()
    uniform = 1.0 / n if n > 0 else 0.0
    start = vertices.select(
        "id", F.coalesce(F.col("start"), F.lit(uniform)).alias("rank"),
        F.lit(None).cast("double").alias("inflow"), F.lit(None).cast("double").alias("prev"),
        "sink_frac", "nsalt", "deg", *restart)
    stats = _write_round(start, _new_round_path(spark, run_dir, 0), 0)
    run = RankRun(spark, run_dir, int(n), float(damping), links_path, int(link_count.get["n"]))
    run.log_stats(stats)
    _write_params(run)
    return run


def _start_blocks(graph: RankGraph, vertices: DataFrame, seen: dict, run_dir: str, links_path: str, n: int,
                  damping: float) -> RankRun:
    """The set-up of a run over blocks. Its first rounds use the tables made here, later ones the stored links."""
    spark = vertices.sparkSession
    blocks_path = f"{run_dir}/{_free_folder(spark, run_dir, 'blocks')}"
    session = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(partition_count(seen["rows"], session), math.ceil(seen["n"] / BLOCK_VERTICES))
    links = salted_links(graph.pairs if graph.rows is None else graph.rows, vertices)
    tables = block_tables(vertex_blocks(vertices, blocks), links, blocks, seen["hot"] > 0)
    try:
        tables.vertices.drop("start").write.parquet(blocks_path)
        link_count = Observation(f"links-{uuid.uuid4().hex}")
        tables.links.select("src", "salt", "dst", "copies").observe(link_count, F.count(F.lit(1)).alias("n")).write.parquet(links_path)
        start = tables.vertices.withColumn("rank", F.transform("start", lambda x: F.coalesce(x, F.lit(1.0 / n))))
        stats = _write_block_round(start, _new_round_path(spark, run_dir, 0), 0)
        run = RankRun(spark, run_dir, int(n), float(damping), links_path, int(link_count.get["n"]), blocks=blocks,
                      blocks_path=blocks_path, hot=tables.hot, tables=tables)
        run.log_stats(stats)
        _write_params(run)
    except BaseException:
        tables.release()
        raise
    return run


def _write_params(run: RankRun) -> None:
    write_small_json(run.spark, f"{run.run_dir}/params.json", {
        "n": run.n, "damping": run.damping, "links": os.path.basename(run.links), "link_count": run.link_count,
        "blocks": run.blocks, "blocks_path": os.path.basename(run.blocks_path), "hot": run.hot})


def open_run(spark: SparkSession, run_dir: str) -> RankRun:
    """Reopen a run stored under ``run_dir`` (for instance after a stop)."""
    params = read_small_json(spark, f"{run_dir}/params.json")
    return RankRun(spark, run_dir, int(params["n"]), float(params["damping"]), f"{run_dir}/{params['links']}",
                   int(params["link_count"]), blocks=params.get("blocks", 0),
                   blocks_path=f"{run_dir}/{params.get('blocks_path', '')}", hot=params.get("hot", False))


def run_rounds(run: RankRun, iterations: int, stop_after: int | None = None) -> RankRun:
    """Run rounds up to ``iterations``, continuing after the last committed round.

    ``stop_after`` ends this call once that round is committed (a time-boxed run);
    calling again later picks up from there without repeating committed rounds.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    spark = run.spark
    t, path = last_committed_round(spark, run.run_dir)
    goal = iterations if stop_after is None else min(iterations, stop_after)
    stats = run.round_stats(t)
    if t >= goal:
        return run
    if run.blocks:
        return _run_block_rounds(run, t, path, goal)
    state = spark.read.parquet(path)
    schema = state.schema
    links = cached_links(spark.read.parquet(run.links), run.link_count)
    try:
        while t < goal:
            t += 1
            nxt = advance(state, links, run.link_count, run.n, stats.next_dangling_mass, run.damping)
            out = _new_round_path(spark, run.run_dir, t)
            stats = _write_round(nxt, out, t)
            state = spark.read.schema(schema).parquet(out)
            run.log_stats(stats)
    finally:
        links.unpersist()
    return run


def _run_block_rounds(run: RankRun, t: int, path: str, goal: int) -> RankRun:
    """Rounds ``t + 1`` to ``goal`` over blocks, from the state at ``path``."""
    spark, stats = run.spark, run.round_stats(t)
    tables, run.tables = run.tables, None
    if tables is None:
        tables = block_tables(run.vertex_blocks().repartition(run.blocks, "block"), spark.read.parquet(run.links), run.blocks, run.hot)
    try:
        while t < goal:
            t += 1
            state = spark.read.schema("block int, rank array<double>").parquet(path)
            path = _new_round_path(spark, run.run_dir, t)
            with joins_within_blocks(spark):
                stats = _write_block_round(next_ranks(state, tables, run.n, stats.next_dangling_mass, run.damping), path, t)
            run.log_stats(stats)
    finally:
        tables.release()
    return run


def rank_links(spark: SparkSession, graph: RankGraph, iterations: int, run_dir: str, *,
             vertex_count: int | None = None, damping: float = DAMPING, ranks_only: bool = False) -> RankRun:
    """Start a run for ``graph`` and run ``iterations`` rounds."""
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    run = start_run(spark, graph, run_dir, vertex_count=vertex_count, damping=damping, ranks_only=ranks_only)
    return run_rounds(run, iterations)
