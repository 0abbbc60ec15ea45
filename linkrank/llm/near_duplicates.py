"""Near-duplicate documents by circulant MinHash.

A first permutation places each word shingle of a document on a ring; a second
one, shifted along the ring by one more step for each coordinate, gives the
signature. Documents that agree on a whole band of coordinates are candidates,
and the Jaccard similarity of their full shingle sets decides whether they are
linked. Groups are the connected components of the links.

Equal shingle sets are collapsed first. Each set is then compared with one hub:
the smallest set among the first ones of its bands. In bands with many members in
different groups, everything is also compared with members chosen at random, which
joins large groups in a few rounds. Bands whose members are still in different
groups are then compared in full, those with the same members only once.

A set is known by the number of its first row. Bands are handled in a few passes,
so that the files which a pass shuffles are gone before the next one starts.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from linkrank.llm.components import components
from linkrank.llm.frames import as_rows, columns_again, columns_apart, small_side
from linkrank.llm.shingles import mixed, shingle_hashes
from linkrank.workspace import StepTables

#: Two documents of similarity 0.8 share no band with a probability of 6 in 100,000.
BANDS, ROWS = 32, 6
#: Rounds at most in which the members of bands with more than so many are compared with one of them; what they
#: leave is compared in full, like smaller bands.
STAR_ROUNDS, FEW = 2, 16
#: Members of a band in one block of the full comparison, and their shingles, on average at most.
BLOCK, BLOCK_SHINGLES = 256, 250_000
#: Passes over the bands: in the search for bands with several members, and in the full comparison.
SEARCHES, COMPARISONS = 4, 2
SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32) * np.uint32(0x9E3779B1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """Signature coordinates of a non-empty set of 64-bit shingle hashes."""
    ring = (mixed(hashes) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(SHIFTS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(ring), 512):
        values = ring[at:at + 512, None] + SHIFTS
        for factor, shift in ((0x7FEB352D, 15), (0x846CA68B, 16)):
            values *= np.uint32(factor)
            values ^= values >> np.uint32(shift)
        np.minimum(least, values.min(axis=0), out=least)
    return least


def bands(coordinates: np.ndarray) -> np.ndarray:
    """One hash for each band of :data:`ROWS` coordinates; takes many signatures at once, one in each row."""
    parts = coordinates.reshape(-1, BANDS, ROWS)
    totals = np.tile(np.arange(BANDS, dtype=np.uint64), (len(parts), 1))
    for place in range(ROWS):
        totals = mixed(totals) + parts[:, :, place]
    return mixed(totals).astype(np.int64)


def _signed(text: Column, width: int) -> Column:
    """Per text: size of its shingle set, a digest of the set, and its bands."""
    @F.pandas_udf("n bigint, shape binary, bands array<bigint>")
    def sign(texts: pd.Series) -> pd.DataFrame:
        sizes, shapes, signatures = [], [], np.zeros((len(texts), BANDS * ROWS), dtype=np.uint32)
        for i, text in enumerate(texts):
            hashes = shingle_hashes(text, width)
            sizes.append(len(hashes))
            shapes.append(xxh3_128_digest(hashes.tobytes()))
            if len(hashes):
                signatures[i] = signature(hashes)
        found = [hashed if n else None for n, hashed in zip(sizes, bands(signatures))]
        return pd.DataFrame({"n": sizes, "shape": shapes, "bands": found})

    return sign(F.coalesce(text, F.lit("")))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out, last, a = [], None, None
        for x, y in zip(left, right):
            if x != last:
                last, a = x, shingle_hashes(x, width)
            b = shingle_hashes(y, width)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(out, dtype=bool)

    sides = [texts.select(F.col("node").alias(name), F.col("text").alias(f"text_{name}")) for name in ("a", "b")]
    both = pairs.join(sides[1], "b").join(sides[0], "a")
    return both.where(similar("text_a", "text_b")).select("a", "b")


def _links_between(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """One link for each two roots that any text of block ``x`` and any of block ``y`` link."""
    left, right = (np.flatnonzero(group["own"] == group[block].iloc[0]) for block in ("x", "y"))
    if not len(left) or not len(right):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [shingle_hashes(text, width) for text in group["text"]]
    sizes = np.array([len(x) for x in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(codes, kind="stable")
    order = order[uses[codes[order]] > 1]
    columns = np.cumsum(np.diff(codes[order], prepend=-1) > 0) - 1
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, 4096):
        part = slice(*np.searchsorted(columns, [at, at + 4096]))
        holds = np.zeros((len(sets), 4096), dtype=np.float32)
        holds[owners[order[part]], columns[part] - at] = 1
        shared += holds[left] @ holds[right].T
    _, roots = np.unique(group["root"].to_numpy(), return_inverse=True)
    alike = 100 * shared >= percent * (sizes[left][:, None] + sizes[right] - shared)
    a, b = np.nonzero(alike & (roots[left][:, None] != roots[right]))
    a, b = left[a], right[b]
    _, first = np.unique(np.minimum(roots[a], roots[b]) * len(sets) + np.maximum(roots[a], roots[b]), return_index=True)
    nodes = group["node"].to_numpy()
    return pd.DataFrame({"a": nodes[a[first]], "b": nodes[b[first]]})


def _compared(apart: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links ``a, b`` between groups, from comparing the members of each band.

    The members of a band are dealt to blocks, and each task compares two blocks;
    no pairs are made but those that are linked. The largest group of a band has
    blocks of its own, which are compared only with those of the other members.
    """
    needed = F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES)  # blocks for a group's members
    sizes = apart.groupBy("band", "root").agg(needed.alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"))
    main = F.ceil("main.n").cast("int")
    rest = F.greatest(F.ceil(F.col("n") - F.col("main.n")), F.lit(1)).cast("int")
    blocks = sizes.select("band", F.col("main.root").alias("main_root"), main.alias("main"), rest.alias("rest"))
    in_main, draw = F.col("root") == F.col("main_root"), F.xxhash64("node")
    own = F.when(in_main, F.col("rest") + F.pmod(draw, "main")).otherwise(F.pmod(draw, "rest")).cast("int")
    last = F.when(in_main, F.col("rest")).otherwise(F.col("rest") + F.col("main")) - 1
    dealt = apart.join(blocks, "band").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    dealt = dealt.withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
    groups = dealt.select("band", "x", "y", "own", "node", "root").join(texts, "node").groupBy("band", "x", "y")
    return groups.applyInPandas(lambda group: _links_between(group, width, percent), "a bigint, b bigint")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``band, node, n, root, size`` of the bands whose members are not all in one group yet.

    Of bands with the same members only one stays.
    """
    grouped = members.join(roots, "node", "left").select("band", "node", "n", F.coalesce("root", "node").alias("root"))
    together = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    mixed_bands = grouped.groupBy("band").agg(
        F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("size"), *together).where("x <> y")
    chosen = mixed_bands.groupBy("size", "members_0", "members_1").agg(F.min("band").alias("band"))
    return grouped.join(chosen.select("band", "size"), "band")


def _members(filled: DataFrame, steps: StepTables) -> DataFrame:
    """``band, node, n, hub`` of each set in each band that it shares with others; ``hub`` is the band's first set."""
    found, width = [], BANDS // SEARCHES
    for turn in range(SEARCHES):
        part = F.struct("number", "n", F.slice("bands", turn * width + 1, width).alias("bands"))
        sets = filled.groupBy("shape").agg(F.min(part).alias("set"))
        members = sets.select(F.col("set.number").alias("node"), "set.n", F.explode("set.bands").alias("band"))
        hubs = members.groupBy("band").agg(F.min(F.struct("node", "n")).alias("hub"), F.count("*").alias("size"))
        found.append(steps.store(members.join(hubs.where("size > 1").drop("size"), "band"), f"members-{turn}"))
    return reduce(DataFrame.union, found)


def link_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                   percent: int = 80) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id``, ``kept`` and ``chosen``.

    Documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` percent of their union. ``component_id`` is the smallest id that
    can be reached over links, and the document with that id is ``kept``. Texts
    without words (or null) are linked with nothing. Rows that repeat the
    smallest id of a group are all kept, as are rows without an id in a group
    that has none; just one of them is ``chosen``, so that each group has exactly
    one such row. Input columns with the names of the results are replaced.
    """
    row, steps = F.col("row"), StepTables(docs.sparkSession, "near-duplicates")
    rows = as_rows(docs).withColumn("signed", _signed(row.getField(text), width))
    rows = steps.store(rows.select("row", "signed.*", F.monotonically_increasing_id().alias("number")), "signed")
    filled = rows.where("n > 0")
    members = _members(filled, steps)
    wanted = small_side(steps.store(members.select("node").distinct(), "nodes-in-bands"))
    texts = steps.store(filled.select(F.col("number").alias("node"), F.coalesce(row.getField(text), F.lit("")).alias("text"))
                        .join(wanted, "node", "left_semi"), "texts")
    steps.remove("nodes-in-bands")

    def alike_in_size(a: str, b: str) -> Column:
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    first = members.where((F.col("node") != F.col("hub.node")) & alike_in_size("n", "hub.n"))
    first = first.groupBy(F.col("node").alias("b")).agg(F.min("hub.node").alias("a"))
    links = steps.store(_verified(first, texts, width, percent), "links")
    members = members.drop("hub")
    for turn in range(STAR_ROUNDS + 1):
        apart = steps.store(_apart(members, components(links)), f"apart-{turn}")
        if turn:
            steps.remove(f"apart-{turn - 1}")
        large = apart.where(F.col("size") > FEW)
        if turn == STAR_ROUNDS or large.isEmpty():
            break
        hub = F.min_by(F.struct("node", "root", "n"), F.xxhash64("node", "band", F.lit(turn))).alias("hub")
        pairs = large.join(large.groupBy("band").agg(hub), "band").where(
            (F.col("root") != F.col("hub.root")) & alike_in_size("n", "hub.n"))
        pairs = pairs.select(F.greatest("hub.node", "node").alias("a"), F.least("hub.node", "node").alias("b")).distinct()
        more = steps.store(_verified(pairs, texts, width, percent), f"links-{turn}")
        if more.isEmpty():
            break
        links = links.union(more)
    for turn in range(COMPARISONS):
        left = apart.where(F.pmod("band", F.lit(COMPARISONS)) == turn).select("band", "node", "n")
        left = steps.store(_apart(left, components(links)), f"left-{turn}")
        links = links.union(steps.store(_compared(left, texts, width, percent), f"last-links-{turn}"))
    roots = components(links)
    for name in ("texts", *(f"members-{turn}" for turn in range(SEARCHES))):
        steps.remove(name)

    own = row.getField(doc_id)
    place = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "number")  # rows without an id come last
    shapes = filled.select("shape", place.alias("place")).groupBy("shape").agg(
        F.min("place").alias("first"), F.min("place.number").alias("node"), F.count("*").alias("copies"))
    shapes = shapes.join(roots, "node", "left").where("copies > 1 or root is not null").withColumn(
        "root", F.coalesce("root", "node"))
    shapes = steps.store(shapes, "shapes")
    groups = shapes.groupBy("root").agg(F.min("first").alias("first"))
    # each column apart, so that those which are not used later, such as the texts, stay out of this join
    slim = rows.select(*columns_apart(docs.columns), "shape", "number", F.col("n").alias("n_shingles"), own.alias("own"))
    found = slim.join(shapes.select("shape", "root").join(groups, "root").select("shape", "first"), "shape", "left")
    found = found.withColumn("component_id", F.when(F.col("first").isNotNull(), F.col("first.id")).otherwise(F.col("own")))
    found = found.withColumns({"kept": F.col("own").eqNullSafe(F.col("component_id")),
                               "chosen": F.coalesce(F.col("number") == F.col("first.number"), F.lit(True))})
    return columns_again(found, docs.columns, "n_shingles", "component_id", "kept", "chosen")
