r"""Writing pages to WARC archives and reading archives back, both split over tasks.

A reader that starts in the middle of an archive can't trust the mark
``WARC/1.1``, as a payload may hold it. So tasks cut the files at every mark and
note, for each candidate record, where it and its successor begin. Pointer
jumping from each file's start then finds the records that the chain reaches,
in as many rounds as the logarithm of the records in a file. All other
candidates are pieces of payloads and go back to their records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.columns import named, utf8, with_results
from refinery.operators.join import bounded_broadcast
from refinery.workspace import shared_root

MARK = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
LENGTH = re.compile(rb"^content-length:\s*(\d+)\s*$", re.I | re.M)


def write_warc(df: DataFrame, folder: str, record_id: str, url: str, payload: str, min_revisit: int = 1000) -> None:
    """Write one record for each row, as HTTP responses with UTF-8 payloads.

    Of the rows with equal payloads of at least ``min_revisit`` bytes, those with the
    largest id hold the payload; the others are revisits that refer to it. A null
    payload is empty. A row without an id gets a record without one and, beside
    an equal payload with an id, is a revisit.
    """
    body = F.coalesce(named(payload), F.lit(""))
    held = df.select(named(record_id).alias("id"), named(url).alias("url"), body.alias("body"),
                     F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("size"))
    equal = (held.where(F.col("size") >= min_revisit).groupBy(F.col("digest").alias("equal"))
             .agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL"))
    joined = held.join(bounded_broadcast(equal.drop("n")), (F.col("digest") == F.col("equal")) & (F.col("size") >= min_revisit), "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def line(name: str, value: Column | str) -> Column:
        """A header line, left out where the value is null."""
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    urn = lambda c: F.concat(F.lit("<urn:record:"), c.cast("string"), F.lit(">"))  # a null stays null
    head = F.concat(
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
        line("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("Content-Type", "application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block)))
    record = F.concat(F.lit(MARK), head, F.lit("\r\n"), block)
    joined.select(record.alias("value")).write.option("lineSep", BREAK).text(folder)


def _pieces(spark: SparkSession, folder: str, content: bool) -> DataFrame:
    """What lies between marks: file, block of the file, place in the block and length.

    ``step`` is the way to the successor's place, if the piece begins with a header.
    """
    read = spark.read.option("lineSep", MARK).text(folder).select(
        F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, at = None, 0
        for batch in batches:
            rows = []
            for value, *block in zip(utf8(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if block != now:
                    now, at = block, 0
                head = value.find(BREAK.encode())
                length = LENGTH.search(value, 0, head + 2) if head >= 0 else None
                n = int(length[1]) if length else None
                step = head + n + 2 * len(BREAK) + len(MARK) if length else None if value else len(MARK)
                rows.append((*block, at, len(value), step, head + len(BREAK), n))
                at += len(value) + len(MARK)
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 7
            yield pa.RecordBatch.from_arrays(columns + [batch.column(0)] * content, fields[:7 + content])

    fields = ["file", "block", "at", "size", "step", "head", "length", "value"]
    kinds = ", ".join(f"{f} bigint" for f in fields[:7]) + ", value binary" * content
    return read.mapInArrow(place, kinds)


def reachable(links: DataFrame) -> DataFrame:
    """The places (``file``, ``start``) that the chain of ``next`` reaches from 0 in each file."""
    jump = links.where("next IS NOT NULL").select("file", "start", "next")
    reached, n = links.where("start = 0").select("file", "start"), -1
    while (now := reached.count()) > n:
        n = now
        ahead = reached.join(jump, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = reached.unionAll(ahead).distinct().checkpoint()
        then = jump.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jump = jump.join(then, ["file", "next"]).select("file", "start", F.col("after").alias("next")).checkpoint()
    return reached


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: ``header`` (text) and ``block`` (bytes).

    A file is read up to its first damaged record. Archives must be
    uncompressed and of version 1.1; files of any size are split over tasks.
    """
    shared_root(spark)
    pieces = _pieces(spark, folder, content=False).checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(MARK)).alias("bytes")).select(
        "file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base")).checkpoint()
    blocks = bounded_broadcast(blocks)
    start = F.col("base") + F.col("at")
    links = pieces.join(blocks, ["file", "block"]).select(
        "file", start.alias("start"), (start + F.col("step")).alias("next"), "size").checkpoint()
    reached = reachable(links).withColumn("record", F.col("start"))

    # Pieces that aren't a whole record: those off the chain and the records that they belong to.
    marked = links.join(reached, ["file", "start"], "left")
    parts = marked.where(F.col("record").isNull() | (F.col("start") + F.col("size") + len(MARK) < F.col("next")))
    owner = F.last("record", ignorenulls=True).over(Window.partitionBy("file").orderBy("start"))
    parts = bounded_broadcast(parts.select("file", "start", owner.alias("owner")).checkpoint())

    placed = _pieces(spark, folder, content=True).join(blocks, ["file", "block"]).withColumn("start", start)
    whole = placed.join(parts, ["file", "start"], "left_anti").where("length IS NOT NULL")
    joined = (placed.join(parts, ["file", "start"]).groupBy("file", "owner")
              .agg(F.sort_array(F.collect_list(F.struct("start", "head", "length", "value"))).alias("p"))
              .select(F.col("p")[0]["head"].alias("head"), F.col("p")[0]["length"].alias("length"),
                      F.expr("aggregate(slice(p, 2, size(p)), p[0].value, (a, x) -> concat(a, mark, x.value))".replace(
                          "mark", f"X'{MARK.encode().hex()}'")).alias("value")).where("length IS NOT NULL"))
    records = whole.select("head", "length", "value").unionAll(joined)
    return records.where(F.octet_length("value") >= F.col("head") + F.col("length")).select(
        F.substring("value", F.lit(1), F.col("head").cast("int")).cast("string").alias("header"),
        F.substring("value", F.col("head").cast("int") + 1, F.col("length").cast("int")).alias("block"))


def header_field(header: str, name: str) -> Column:
    """The value of a field in a header column, or null."""
    found = F.regexp_extract(header, rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def with_payload(records: DataFrame) -> DataFrame:
    """Split the ``block`` of HTTP records into ``http`` (its header, as text) and ``payload``."""
    @F.arrow_udf("struct<http:string,payload:binary>")
    def split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [b.partition(BREAK.encode()) for b in utf8(batch)]
            yield pa.StructArray.from_arrays([pa.array([p[0].decode("latin-1") for p in parts], pa.string()),
                                              pa.array([p[2] for p in parts], pa.binary())], ["http", "payload"])

    return with_results(records, split(F.col("block")), ["http", "payload"])
