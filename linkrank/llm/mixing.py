"""Mixing sources to target weights.

Every source gets a target number of words from its weight. A source whose
target exceeds its size is taken whole once or more (complete epochs); the rest
of the target is a weighted sample without replacement. For the sample each
document draws an exponential key divided by its quality weight, and those with
the smallest keys are taken until their words fill the budget
(Efraimidis-Spirakis sampling).

No source is sorted as a whole: sizes are summed over fine bins of the key, the
running sums show in which bin the budget runs out, and only that bin is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.frames import as_rows, small_side, stored, with_results
from linkrank.llm.words import symbol_count, word_count

#: Bins of the sampling key per source; one bin of a source with 10^10 documents holds about 150,000.
BINS = 65_536
SYMBOLS = "#*$%&|<>"


def quality_weight(text: Column, size: Column) -> Column:
    """Weight of at most 1 that falls with the number of markup symbols per word."""
    return (size + 1) / (size + 1 + symbol_count(text, SYMBOLS))


def source_targets(sources: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """``source, source_size`` with the ``target`` of each source.

    Sources in code-point order, null last, take ``weights`` in turn, repeating
    them. The targets add up to ``total_share`` of all sizes. None is above
    ``max_epochs`` times its source's size: what a full source cannot take goes
    to the others by weight. The table has one row per source.
    """
    cycle = F.lit([float(w) for w in weights])
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    limited = sources.withColumns({
        "weight": F.element_at(cycle, ((turn - 1) % len(weights) + 1).cast("int")),
        "most": F.col("source_size") * max_epochs})
    # If the sources that fill up first are full, the others share what remains at this level per weight.
    # A wrong guess of the full ones always gives a lower level than the right one.
    fill_order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    others = fill_order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * total_share
              - F.coalesce(F.sum("most").over(full_before), F.lit(0.0))) / F.sum("weight").over(others))
    return (limited.withColumn("level", level)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = (3, 1, 2), total_share: float = 1.5, max_epochs: float = 2.0,
                seed: int = 17) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    ``size`` counts the document's words, ``copies`` says how often the mix
    takes the document (0 for not at all) and ``taken`` how many words that
    makes. Each source's taken words differ from its target by at most half the
    document on which its budget runs out. Keys depend only on ``seed``, id and
    text, so reruns agree, and repeated rows are taken or left together. A
    source may be null. Documents without words get no copies beyond the
    complete epochs. Input columns with the names of the results are replaced.
    """
    row = F.col("row")
    rows = as_rows(docs).withColumns({"source": row.getField(source), "size": word_count(row.getField(text))})
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), row.getField(doc_id), row.getField(text)), 11) + 0.5) \
        * 2.0 ** -53
    rows = rows.withColumn("key", -F.log(uniform) / quality_weight(row.getField(text), F.col("size")))
    rows = rows.withColumn("bin", F.least(F.floor((1 - F.exp(-F.col("key"))) * BINS), F.lit(BINS - 1)))

    keys = stored(rows.select("source", "size", "key", "bin"), "mixing-keys")
    bins = stored(keys.groupBy("source", "bin").agg(F.sum("size").alias("size")), "mixing-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), weights=weights,
                             total_share=total_share, max_epochs=max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs.cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    targets = stored(targets, "mixing-targets")

    def of_source(left: DataFrame, right: DataFrame, how: str, *more: str) -> DataFrame:
        """Join on ``source``, null included, and ``more``; keep the left copies of these columns."""
        right = right.withColumnsRenamed({name: f"_{name}" for name in ("source", *more)})
        on = left["source"].eqNullSafe(right["_source"])
        for name in more:
            on = on & (left[name] == right[f"_{name}"])
        return left.join(right, on, how).drop("_source", *(f"_{name}" for name in more))

    small_targets = small_side(targets)
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("bin"))
    edges = (of_source(bins.withColumn("up_to", up_to), small_targets, "inner")
             .withColumn("room", F.col("rest") - F.col("up_to") + F.col("size"))
             .where("room > 0 and room <= size").select("source", "bin", "room"))
    in_order = Window.partitionBy("source").orderBy("key")
    cuts = (of_source(keys, edges, "inner", "bin").groupBy("source", "bin", "room", "key")
            .agg(F.sum("size").alias("size"))
            .withColumn("middle", F.sum("size").over(in_order) - F.col("size") / 2)
            .groupBy("source", F.col("bin").alias("edge"))
            .agg(F.max(F.when(F.col("middle") <= F.col("room"), F.col("key"))).alias("last_key")))
    limits = stored(of_source(targets, cuts, "left"), "mixing-limits")

    sampled = (F.col("bin") < F.col("edge")) | (F.col("bin") == F.col("edge")) & (F.col("key") <= F.col("last_key"))
    copies = F.col("epochs") + F.coalesce(sampled, F.lit(False)).cast("int")
    mixed = of_source(rows, small_side(limits), "left").withColumn("copies", copies)
    mixed = mixed.withColumn("taken", F.col("copies") * F.col("size"))
    return with_results(mixed, "size", "source_size", "target", "copies", "taken")


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` as often as its ``copies`` say."""
    return mixed.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies"))))
