"""Adjacency text: one vertex record per line, ``id,rank,link[,link...]``.

Reading cleans each line (a leading byte-order mark, trailing commas and
trailing white space are dropped; each comma-separated field is trimmed) and
checks it, in this order:

* ``too few fields``: fewer than three fields (empty and blank lines too);
* ``bad id``: field 1 is not a decimal integer, or is the sink ``0``;
* ``bad rank``: field 2 is not a finite decimal number (sign, point and an
  ``E`` exponent of either case allowed);
* ``bad link``: a later field, empty ones included, is not a decimal integer;
* ``duplicate id``: the id is on two or more otherwise valid lines whose parsed
  content differs (every such line). Identical copies are one record.

Everything is built from Spark string and higher-order array functions, so the
parse runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.numbers import java_double_string

ERRORS = ("too few fields", "bad id", "bad rank", "bad link", "duplicate id")  # rejection reasons

_PARSED = ("error", "id", "rank", "links")
_WHITE = " \t\n\r\f\u000b"  # the white-space characters trimmed from each field
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_fields(line: Column) -> Column:
    """The trimmed comma-separated fields of a raw line."""
    text = F.regexp_replace(line, "^\ufeff", "")
    text = F.regexp_replace(text, r"[,\s]+$", "")
    return F.transform(F.split(text, ",", -1), lambda f: F.btrim(f, F.lit(_WHITE)))


def _parse(lines: DataFrame, line_col: str) -> DataFrame:
    fields = clean_fields(F.col(line_col))
    with_fields = lines.withColumn("_f", fields)
    f = F.col("_f")
    id_text, rank_text = F.get(f, 0), F.get(f, 1)
    link_texts = F.slice(f, 3, F.greatest(F.size(f) - 2, F.lit(1)))
    id_val = id_text.try_cast("bigint")
    rank_val = rank_text.try_cast("double")
    id_ok = id_text.rlike(_INT) & id_val.isNotNull() & (id_val != 0)
    rank_ok = rank_text.rlike(_DECIMAL) & rank_val.isNotNull() & ~F.isnan(rank_val) & \
        (F.abs(rank_val) != F.lit(float("inf")))
    links_ok = F.forall(link_texts, lambda x: x.rlike(_INT) & x.try_cast("bigint").isNotNull())
    error = (F.when(F.size(f) < 3, F.lit(ERRORS[0]))
             .when(~id_ok, F.lit(ERRORS[1]))
             .when(~rank_ok, F.lit(ERRORS[2]))
             .when(~links_ok, F.lit(ERRORS[3])))
    return with_fields.select(
        *[c for c in lines.columns if c not in _PARSED], error.alias("error"),
        F.when(error.isNull(), id_val).alias("id"),
        F.when(error.isNull(), rank_val).alias("rank"),
        F.when(error.isNull(), F.transform(link_texts, lambda x: x.try_cast("bigint")))
        .alias("links"))


def check_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Input columns plus ``error`` from the per-line checks (no duplicate check) and the
    parsed ``id, rank, links`` of lines that pass them."""
    return _parse(lines, line_col)


def id_variants(parsed: DataFrame) -> DataFrame:
    """``id, lines, variants`` for ids on well-formed lines (duplicate check not applied).

    Identical copies collapse in a first aggregation on ``(id, rank, links)``, so
    a line repeated many times costs one partial row per map task.
    """
    ok = parsed.where(F.col("error").isNull())
    return ok.groupBy("id", "rank", "links").agg(F.count(F.lit(1)).alias("lines")).groupBy("id") \
        .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("variants"))


def validate_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Input columns plus ``error`` (null when accepted) and parsed ``id, rank, links``."""
    parsed = _parse(lines, line_col)
    conflicts = id_variants(parsed).where(F.col("variants") > 1).select(
        F.col("id").alias("_key"), F.lit(True).alias("_conflict"))
    # Rejected lines have no id; a hash of the line spreads them over the join's tasks.
    spread = parsed.withColumn("_key", F.coalesce("id", F.xxhash64(line_col)))
    out = spread.join(conflicts, "_key", "left")
    return out.select(
        *[c for c in lines.columns if c not in _PARSED],
        F.coalesce(F.col("error"), F.when(F.col("_conflict"), F.lit(ERRORS[4]))).alias("error"),
        "id", "rank", "links")


def accepted_records(validated: DataFrame) -> DataFrame:
    """``id, rank, links`` of accepted lines, one row per id."""
    return validated.where(F.col("error").isNull()).select("id", "rank", "links") \
        .dropDuplicates(["id"])


def read_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Vertex records from a DataFrame of raw adjacency lines.

    Lines are parsed once: well-formed lines are grouped by ``(id, rank, links)``
    (copies collapse map-side), then by ``id``; ids with one variant are records.
    """
    ok = _parse(lines, line_col).where(F.col("error").isNull())
    variants = ok.groupBy("id", "rank", "links").agg(F.count(F.lit(1)).alias("lines")).groupBy("id") \
        .agg(F.count(F.lit(1)).alias("variants"), F.first("rank").alias("rank"),
             F.first("links").alias("links"))
    return variants.where(F.col("variants") == 1).select("id", "rank", "links")


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of every text file under ``path``: ``file, line``."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file"),
                                        F.col("value").alias("line"))


def adjacency_line(id_col: Column | str = "id", rank_col: Column | str = "rank",
                   links_col: Column | str = "links") -> Column:
    """``id,rank,link,...`` with the rank printed as Java prints a double."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    links_col = F.col(links_col) if isinstance(links_col, str) else links_col
    return F.concat_ws(",", id_col.cast("string"), java_double_string(rank_col),
                       F.array_join(F.transform(links_col, lambda x: x.cast("string")), ","))


def write_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row as a text folder."""
    lines.select(line_col).write.text(path)


def write_adjacency(records: DataFrame, path: str | None) -> DataFrame:
    """``id, line`` for each record; also written as a text folder when ``path`` is given."""
    out = records.select("id", adjacency_line().alias("line"))
    if path is not None:
        write_lines(out, path)
    return out
