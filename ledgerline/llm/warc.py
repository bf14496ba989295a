"""Web pages as WARC archives: writing them with revisit records, and reading them back.

An archive is divided at every occurrence of the record magic, inside payloads as well. Each piece that
looks like a record names the offset where its successor must begin. Starting at the beginning of the
file, pointer jumping finds the pieces that are reached; all others belong to a payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import new_folder, read_corpus_table, staged

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"  # ends a header, and a record
REVISIT_FROM = 1000  # bytes: repeats of smaller payloads are stored again


def write_warc(pages: DataFrame, path: str, written_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) into gzipped archives below ``path``.

    Of pages with equal payloads of at least 1,000 bytes the one with the greatest page_id is stored,
    and the others refer to it. A null html is an empty payload, a null url leaves its field out, and
    line breaks in a url are percent-encoded.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    pages = pages.withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    stored = staged(pages.where(F.col("size") >= REVISIT_FROM).groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "stored-payloads")
    pages = pages.join(stored, "digest", "left")
    revisit = F.coalesce((F.col("size") >= REVISIT_FROM) & ~F.col("stored").eqNullSafe(F.col("page_id"))
                         & F.col("stored").isNotNull(), F.lit(False))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page_uri(page_id: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("size").cast("string"), F.lit(GAP))
    body = F.when(revisit, "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page_uri(F.col("page_id"))), field("WARC-Date", F.lit(written_at)),
        field("WARC-Target-URI", F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        field("WARC-Refers-To", F.when(revisit, page_uri(F.col("stored")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        field("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")), F.lit("\r\n"), http, body)
    pages.select(record.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _header(value: str) -> Column:
    return F.substring_index(value, GAP, 1)


def _header_field(header: Column, name: str) -> Column:
    found = F.regexp_extract(header, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def reachable_records(pieces: DataFrame) -> DataFrame:
    """Which pieces are records: ``pieces`` has file, piece (in file order), length and body_end.

    ``body_end`` is how many bytes after its magic a piece's record ends by its own header, null if it
    has no valid header. Returned are the given file and piece with ``record``, the piece that begins
    the record which they are part of (null before the first).
    """
    ordered = Window.partitionBy("file").orderBy("piece")
    magic = len(MAGIC)
    placed = pieces.withColumn("start", F.sum(F.col("length") + magic).over(ordered) - F.col("length") - 2 * magic)
    placed = placed.withColumn("successor", F.col("start") + magic + F.col("body_end"))
    # Neighbours that follow each other form a run, which is passed in one step.
    follows = F.coalesce(F.lag("successor").over(ordered) == F.col("start"), F.lit(False))
    placed = staged(placed.withColumn("run", F.sum(F.when(follows, 0).otherwise(1)).over(ordered)), "warc-pieces")
    exits = placed.groupBy("file", "run").agg(F.max_by("successor", "piece").alias("start"))
    entries = placed.where("body_end is not null").select("file", "start", F.col("run").alias("next"))
    jumps = staged(exits.join(entries, ["file", "start"]).select("file", "run", "next", F.col("start").alias("entry")), "warc-jumps")
    reached = placed.where("start = 0 and body_end is not null").select("file", "run", F.lit(0).cast("long").alias("entry"))
    longest = jumps.groupBy("file").count().agg(F.max("count")).first()[0] or 0
    runs, jump = reached.select("file", "run"), jumps.select("file", "run", "next")
    for _ in range(longest.bit_length()):
        runs = staged(runs.union(runs.join(jump, ["file", "run"]).select("file", "next")).distinct(), "warc-reached")
        onward = jump.select("file", F.col("run").alias("next"), F.col("next").alias("after"))
        jump = staged(jump.join(onward, ["file", "next"]).select("file", "run", F.col("after").alias("next")), "warc-jumps")
    entered = reached.union(jumps.join(runs, ["file", "run"]).select("file", F.col("next").alias("run"), "entry"))
    known = placed.join(entered, ["file", "run"], "left")
    is_record = F.col("start") >= F.col("entry")
    return known.select("file", "piece", F.last(F.when(is_record, F.col("piece")), True).over(ordered).alias("record"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``.

    Columns are record_type, record_id, refers_to, target_uri, payload_digest, payload_bytes (of the
    original payload, also for revisits) and payload (empty for revisits). An archive that does not
    begin with a record has none.
    """
    # The position in the scan orders a file's pieces. It is written down, so it stays as it is.
    pieces = staged(spark.read.option("lineSep", MAGIC).text(path).select(
        F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("piece"), "value"), "warc-content")
    length = F.expr("try_cast(" + "declared" + " as long)")
    headers = pieces.select("file", "piece", F.octet_length("value").cast("long").alias("length"),
                            _header("value").alias("header")).withColumn("declared", _header_field(F.col("header"), "Content-Length"))
    sized = headers.select("file", "piece", "length", F.when(
        F.col("length") > F.octet_length("header"), F.octet_length("header") + length + 2 * len(GAP)).alias("body_end"))
    belongs = staged(reachable_records(sized), "warc-records")
    # Nearly every piece is a whole record. Only the others have to be put together.
    parts = belongs.where("not piece <=> record")
    split = staged(parts.select("piece", "record").union(
        parts.where("record is not null").select("record", "record").distinct()), "warc-split")
    marked = pieces.select("piece", "value").join(split, "piece", "left_anti").select("value")
    joined = (pieces.join(split.where("record is not null"), "piece").groupBy("record")
              .agg(F.array_sort(F.collect_list(F.struct("piece", "value"))).alias("parts"))
              .select(F.array_join("parts.value", MAGIC).alias("value")))
    header = F.col("header")
    records = marked.union(joined).withColumn("header", _header("value"))
    block = F.substring(F.col("value").cast("binary"), F.octet_length(header) + len(GAP) + 1,
                        _header_field(header, "Content-Length").cast("int"))
    records = records.select("header", block.alias("block")).withColumn("http", F.substring_index(F.col("block").cast("string"), GAP, 1))
    return records.select(
        _header_field(header, "WARC-Type").alias("record_type"), _header_field(header, "WARC-Record-ID").alias("record_id"),
        _header_field(header, "WARC-Refers-To").alias("refers_to"), _header_field(header, "WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_header_field(header, "WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _header_field(F.col("http"), "Content-Length").cast("long").alias("payload_bytes"),
        F.substring("block", F.octet_length("http") + len(GAP) + 1, F.lit(2**31 - 1)).alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives and list what each record holds or refers to."""
    path = new_folder(spark, "warc")
    write_warc(read_corpus_table(spark, tables_dir, "pages"), path)

    def page_id(uri: str) -> Column:
        return F.expr(f"try_cast(nullif(regexp_extract({uri}, 'urn:page:(-?[0-9]*)', 1), '') as long)")

    # Payloads that are stored are measured, not taken from their headers.
    stored = F.col("record_type") == "response"
    return read_warc(spark, path).select(
        page_id("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_id("refers_to").alias("refers_to"))
