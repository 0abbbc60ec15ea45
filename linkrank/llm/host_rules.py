"""Quality rules for documents, with a verdict on the hosts that they come from.

Rules on each text find the plain cases. How often a host's documents fail them
says something about the host: the share of failures is shrunk towards the
common rate by a beta prior fitted to all hosts, so that a host with few
documents is judged mildly. Documents of a rejected host are rejected as well,
whatever their own text is like.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import as_rows, small_side, stored, with_results
from linkrank.llm.words import WHITE, held, symbol_count, without, words

SYMBOLS = "#*$%&|<>"
#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 8
#: Documents that the common failure rate counts for at least when a host is judged.
LEAST_PRIOR = 5.0
METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Names of :func:`failed_rules`: the two of ``base_failed``, and all.
BASE_RULES = ("too_short", "repetitive")
ALL_RULES = (*BASE_RULES, "symbols", "odd_words", "repeated_lines")


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur more than once, given the hash of the window from each word on."""
    placed = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    again = held(placed, lambda all_: F.filter(all_, lambda x, i: (
        (F.get(all_, i - 1)["value"] == x["value"]) | (F.get(all_, i + 1)["value"] == x["value"]))))
    starts = F.array_sort(F.transform(again, lambda x: x["at"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda so_far, at: F.struct((so_far["n"] + at + WINDOW - F.greatest(so_far["end"], at)).alias("n"),
                                    (at + WINDOW).alias("end")))
    return covered["n"].cast("bigint")


def text_metrics(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with the counts :data:`METRICS` (bigint) that the rules look at; all 0 for a null or empty text.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters of
    :data:`SYMBOLS`, ``n_dup_lines`` the lines with a word that equal an earlier
    line, ``n_repeat_words`` the words in :data:`WINDOW`-word windows that the
    text holds more than once, first occurrences included.
    """
    value = F.coalesce(F.col("row").getField(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    rows = as_rows(docs).withColumns({
        "word_hashes": F.transform(words(value), lambda word: F.xxhash64(word)),
        "word_chars": F.length(without(value, WHITE)).cast("bigint"),
        "n_symbols": symbol_count(value, SYMBOLS),
        "lines": lines})
    n_windows = F.size("word_hashes") - WINDOW + 1
    windows = F.when(n_windows > 1, held(F.col("word_hashes"), lambda hashes: F.transform(
        F.sequence(F.lit(1), F.size(hashes) - WINDOW + 1), lambda at: F.xxhash64(F.slice(hashes, at, WINDOW)))))
    rows = rows.withColumns({
        "n_words": F.size("word_hashes").cast("bigint"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
        "windows": windows})
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("n_repeat_words", F.when(has_repeats, _repeated_words(F.col("windows")))
                           .otherwise(F.lit(0).cast("bigint")))
    return with_results(rows, *METRICS)


def failed_rules() -> dict[str, Column]:
    """The rules over :data:`METRICS`, by name; true means failed."""
    n = F.col("n_words")
    return {
        "too_short": n < 20,
        "repetitive": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "odd_words": (F.col("word_chars") < 3 * n) | (F.col("word_chars") > 12 * n),
        "repeated_lines": 10 * F.col("n_dup_lines") > n}


def host_verdicts(measured: DataFrame, *, host: str = "source", max_rate: float = 0.6) -> DataFrame:
    """Per host: documents, failures by rule, the shrunk share of failing documents, and ``rejected``.

    The prior's mean is the share of failing documents over all hosts. Its
    weight, in documents, follows from how much the hosts' shares differ beyond
    chance (method of moments). A host is rejected above ``max_rate``. Documents
    without a host form one group, which is never rejected.
    """
    rules = failed_rules()
    any_failed = F.greatest(*(rule.cast("int") for rule in rules.values()))
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("docs"), F.sum(any_failed).alias("failed"),
        *(F.sum(rule.cast("int")).alias(name) for name, rule in rules.items()))
    hosts = stored(hosts, "hosts")
    rate = F.col("failed") / F.col("docs")
    total = hosts.agg(F.sum("failed").alias("all_failed"), F.sum("docs").alias("all_docs"),
                      F.count("*").alias("n_hosts"), F.sum(1 / F.col("docs")).alias("inverse_docs"),
                      F.var_samp(rate).alias("spread"))
    mean = (F.col("all_failed") + 1) / (F.col("all_docs") + 2)
    by_chance = mean * (1 - mean) * F.col("inverse_docs") / F.col("n_hosts")
    beyond = F.greatest(F.coalesce("spread", F.lit(0.0)) - by_chance, mean * (1 - mean) / 1000)
    prior = total.select(mean.alias("mean"), F.greatest(mean * (1 - mean) / beyond - 1, F.lit(LEAST_PRIOR)).alias("weight"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("weight")) / (F.col("docs") + F.col("weight"))
    return (hosts.join(F.broadcast(prior)).withColumn("failure_rate", shrunk)
            .withColumn("rejected", F.col("host").isNotNull() & (F.col("failure_rate") > max_rate))
            .drop("mean", "weight"))


def judge(measured: DataFrame, *, host: str = "source", max_rate: float = 0.6,
          alone: tuple[str, ...] = BASE_RULES) -> DataFrame:
    """Rows of :func:`text_metrics` with ``base_failed`` (too short or repetitive) and ``kept``.

    Kept documents pass the rules ``alone``, each of which rejects a document by
    itself, and come from a host that is not rejected; all rules count towards
    the host's verdict. Repeated rows are judged one by one, a null host never counts
    against a document, and an empty table gives an empty one.
    """
    measured = stored(measured, "measured")
    bad = stored(host_verdicts(measured, host=host, max_rate=max_rate).where("rejected").select("host"), "bad-hosts")
    rules = failed_rules()
    base_failed, failed = (reduce(or_, (rules[name] for name in names), F.lit(False)) for names in (BASE_RULES, alone))
    rows = measured.withColumn("base_failed", base_failed).select(F.struct("*").alias("row"), failed.alias("failed"))
    judged = rows.join(small_side(bad), F.col("row").getField(host) == F.col("host"), "left")
    judged = judged.withColumn("kept", ~F.col("failed") & F.col("host").isNull())
    return with_results(judged, "kept")
