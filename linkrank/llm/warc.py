"""Web pages in WARC archives that hold each payload once.

Only the headers (id, payload digest, size) are shuffled to find pages with the
same payload; payloads go straight from the input to the archives (if more than a
few MB of headers have copies, they are shuffled once). One of them becomes the response record; the others become revisit
records that refer to it. The archives are written with new headers throughout
and can be read back with revisits resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.frames import as_rows, small_side, stored
from linkrank.workspace import new_run_dir

#: Payloads below this size are stored again: a revisit record would save nothing.
LEAST_BYTES = 1000
#: Aimed-at size of one archive file, which a single task reads as a whole.
ARCHIVE_BYTES = 32 << 20
LINE = "\r\n"
RECORDS = "page_id bigint, uri string, record_id string, record_type string, refers_to string, digest string, payload binary"


def _record_id(page_id: Column, digest: Column) -> Column:
    value = F.md5(F.concat_ws(":", page_id.cast("string"), digest))
    parts = [F.substring(value, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = LEAST_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one WARC record per row of ``pages`` to uncompressed archives in the new folder ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id is the response; if its row is repeated, so is the response. A
    null payload is empty, a null address is written as ``about:blank`` and a
    null id leaves out the header ``Page-ID``.
    """
    row = F.col("row")
    records = as_rows(pages).select(
        row.getField(page_id).cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce(row.getField(url), F.lit("about:blank")), r"[\x00-\x20]", "%20").alias("uri"),
        F.coalesce(row.getField(html), F.lit("")).alias("payload"))
    records = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    headers = stored(records.select("page_id", "digest", "size"), "headers")
    originals = (headers.where(F.col("size") >= least_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    records = records.join(small_side(stored(originals, "originals")), "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    mean_bytes = 600 + (headers.agg(F.avg("size")).first()[0] or 0)  # of a record with its headers

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=UTF-8{LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(LINE + LINE))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    same = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    headers = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id"), F.col("digest")),
        "WARC-Date": now,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, same),
        "WARC-Refers-To": F.when(revisit, _record_id(F.col("original"), F.col("digest"))),
        "Page-ID": F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]  # null leaves a header out
    record = F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *lines), F.lit(LINE + LINE), F.col("block"))
    (records.withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", LINE + LINE).option("maxRecordsPerFile", int(archive_bytes / mean_bytes) + 1).text(path))


def parse_archive(content: bytes) -> Iterator[tuple]:
    """The records of one archive, as rows of :data:`RECORDS`."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split(LINE)[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        stop = end + 4 + int(fields["content-length"])
        payload = content[content.index(b"\r\n\r\n", end + 4, stop) + 4:stop]
        page = fields.get("page-id")
        yield (int(page) if page else None, fields.get("warc-target-uri"), fields["warc-record-id"], fields["warc-type"],
               fields.get("warc-refers-to"), fields["warc-payload-digest"].removeprefix("sha1:"), payload)
        at = stop + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in the archives of folder ``path``, as :data:`RECORDS`; revisits have an empty payload."""
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = pd.DataFrame(parse_archive(content), columns=names)
                yield rows.astype({"page_id": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(parse, RECORDS)


def resolved(records: DataFrame) -> DataFrame:
    """Per record: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    Size and digest are those of the full payload, which a revisit takes from
    the response it refers to; ``refers_to`` is that response's page.
    """
    measured = stored(records.withColumns({"bytes": F.octet_length("payload").cast("bigint"), "sha1": F.sha1("payload")})
                      .drop("payload", "uri", "digest"), "records")
    wanted = measured.where("refers_to is not null").select(F.col("refers_to").alias("record_id")).distinct()
    responses = (measured.where("record_type = 'response'").join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"])
                 .select(F.col("record_id").alias("full"), F.col("page_id").alias("original"),
                         F.col("bytes").alias("full_bytes"), F.col("sha1").alias("full_sha1")))
    # Other records look for themselves, so that they do not share one null key if this join is a shuffle.
    measured = measured.withColumn("full", F.coalesce("refers_to", "record_id"))
    return measured.join(small_side(stored(responses, "responses")), "full", "left").select(
        "page_id", F.coalesce("full_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("full_sha1", "sha1").alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), F.col("original")).alias("refers_to"))


def archived(pages: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``pages`` to archives in ``path`` (by default a new folder) and read them back, revisits resolved."""
    spark = pages.sparkSession
    path = path or new_run_dir(spark, "archives")
    write_archives(pages, path)
    return resolved(read_archives(spark, path))
