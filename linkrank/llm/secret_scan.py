"""Secrets in versioned texts, found once per distinct content.

Every version of every file is addressed by the hash of its content. A ledger
keeps which rules have scanned which content, and what they found. A run scans
only pairs of content and rule that are not in the ledger yet, adds them, and
joins the findings back to all files that hold the content.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.frames import as_rows, with_results
from linkrank.workspace import list_dir, new_run_dir


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more; a changed rule needs a new ``version``."""

    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: A private key from its first line to its last. If the last line is missing, what looks like the key's body belongs
#: to it: header fields, long runs of base64, and shorter ones that fill a line. Line ends may be written as ``\n``.
#: Every loop is possessive, so that a long text neither takes long nor fills the stack.
PRIVATE_KEY = (
    r"(-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:(?:\s|\\[nrt])*+(?:Proc-Type|DEK-Info|Comment|Version):[^\n\\]*+)*+"
    r"(?:(?:[\s\"'>|#*,+]|\\[nrt])*+[A-Za-z0-9+/=]{32,}+"
    r"|(?:\r?\n|(?:\\r)?\\n)[ \t\"'>|#*]*+[A-Za-z0-9+/=]++(?=[ \t\"',+]*+(?:[\r\n]|\\[rn]|\z)))*+))")
#: In the order in which spans at the same place are listed.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"(AKIA[A-Z0-9]{16,})", 1, 20),
    Rule("hex", r"([0-9a-f]{24,})", 1, 24),
    Rule("private_key", PRIVATE_KEY, 1, 1, version=2),
    Rule("forge_token", r"\b(gh[pousr]_[A-Za-z0-9]{36})\b", 1, 40),
)
#: Matches in one text that are handled together.
RUN = 256
FINDINGS = "array<struct<start:int,place:int,end:int,rule:string>>"
LEDGER = f"blob binary, scanned array<string>, findings {FINDINGS}"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` and its inner functions use it."""
    return F.transform(F.array(value), body)[0]


def _in_runs(items: Column, reach: Callable[[Column, Column], Column], work: Callable[[Column, Column], Column]) -> Column:
    """``work(run, at)`` for each run of :data:`RUN` items; ``at`` is where the items before the run end.

    ``reach(at, item)`` is where an item ends. Arrays and strings that grow item
    by item are copied each time, so they may only grow within a run.
    """
    def of_runs(runs: Column) -> Column:
        def next_start(starts: Column, run: Column) -> Column:
            return F.concat(starts, F.array(F.aggregate(run, F.element_at(starts, -1), reach)))

        starts = F.aggregate(runs, F.array(F.lit(0)), next_start)
        return F.filter(F.zip_with(runs, starts, lambda run, at: F.when(run.isNotNull(), work(run, at))), F.isnotnull)

    def cut(all_items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / RUN).cast("int"))
        return _let(F.transform(numbers, lambda i: F.slice(all_items, i * RUN + 1, F.lit(RUN))), of_runs)

    return _let(items, cut)


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Findings of one rule: start and end in code points, leftmost matches first."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast(FINDINGS)
    parts = F.transform(F.arrays_zip(
        F.split(text, rule.pattern).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value")), lambda part: F.struct(
            F.length(part["before"]).alias("gap"), F.coalesce(F.length(part["match"]), F.lit(0)).alias("size"),
            F.coalesce(F.length(part["value"]) >= rule.least, F.lit(False)).alias("counts")))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        end = start + part["size"]
        found = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.key).alias("rule"))
        spans = F.when(part["counts"], F.concat(so_far["spans"], F.array(found))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    found = F.flatten(_in_runs(parts, lambda at, part: at + part["gap"] + part["size"], lambda run, at: F.aggregate(
        run, F.struct(at.alias("at"), none.alias("spans")), add)["spans"]))
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def scan(files: DataFrame, *, text: str = "text", rules: tuple[Rule, ...] = RULES,
         ledger: str | None = None) -> DataFrame:
    """``files`` with ``findings``: an array of ``start, place, end, rule``, ordered by start and rule.

    One output row per input row; a null text counts as empty, and repeated
    contents are scanned once. ``ledger`` is a folder that later runs are given
    again, by default a new one; it must lie on storage that all executors
    share. An input column ``findings`` is replaced.
    """
    spark = files.sparkSession
    ledger = (ledger or new_run_dir(spark, "secret-ledger")).rstrip("/")
    value = F.coalesce(F.col("row").getField(text), F.lit(""))
    rows = as_rows(files).withColumn("blob", F.unhex(F.sha2(value, 256)))
    blobs = rows.select("blob", value.alias("text")).dropDuplicates(["blob"])

    def entries() -> DataFrame:
        runs = [f"{ledger}/{name}" for name in list_dir(spark, ledger) if name.startswith("run-")]
        return spark.read.schema(LEDGER).parquet(*runs) if runs else spark.createDataFrame([], LEDGER)

    if list_dir(spark, ledger):
        known = entries().groupBy("blob").agg(F.flatten(F.collect_list("scanned")).alias("known"))
        blobs = blobs.join(known, "blob", "left")
    else:
        blobs = blobs.withColumn("known", F.lit(None).cast("array<string>"))
    keys = F.lit([rule.key for rule in rules])
    due = blobs.withColumn("due", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>"))))
    found = [F.when(F.array_contains("due", rule.key), _spans(F.col("text"), rule, place))
             .otherwise(F.array().cast(FINDINGS)) for place, rule in enumerate(rules)]
    (due.where(F.size("due") > 0).select("blob", F.col("due").alias("scanned"), F.concat(*found).alias("findings"))
     .write.parquet(f"{ledger}/run-{uuid4().hex}"))

    current = entries().where(F.size("findings") > 0).groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("all"))
    joined = rows.join(current, "blob", "left").withColumn("findings", F.array_sort(F.filter(
        F.coalesce("all", F.array().cast(FINDINGS)), lambda finding: F.array_contains(keys, finding["rule"]))))
    return with_results(joined, "findings")


def redacted(text: Column, findings: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every finding replaced by ``mark``; findings that overlap share one."""
    def reach(at: Column, finding: Column) -> Column:
        return F.greatest(at, finding["end"])

    def cut(run: Column, first: Column) -> Column:
        def with_piece(piece: Column) -> Column:
            def add(so_far: Column, finding: Column) -> Column:
                gap = finding["start"] - so_far["at"]
                more = F.concat(so_far["text"], F.substr(piece, so_far["at"] - first + 1, gap), F.lit(mark))
                return F.struct(F.when(gap >= 0, more).otherwise(so_far["text"]).alias("text"),
                                reach(so_far["at"], finding).alias("at"))

            return F.aggregate(run, F.struct(F.lit("").alias("text"), first.alias("at")), add)["text"]

        return _let(F.substr(text, first + 1, F.aggregate(run, first, reach) - first), with_piece)

    rest = F.substr(text, F.aggregate(findings, F.lit(0), reach) + 1)
    return F.when(F.size(findings) > 0, F.concat(F.array_join(_in_runs(findings, reach, cut), ""), rest)).otherwise(text)
