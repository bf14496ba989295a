"""Current-version tables maintained from a stream of deliveries.

Each micro-batch is reduced to one partial row per key (latest version seen in the batch and a
delivery count) and written to its own ``batch_id`` partition of an upsert log, by dynamic
overwrite. A batch that is replayed after a failure overwrites its own partition, so the log is
exactly-once together with the stream checkpoint. The current table is the log reduced per key:
the version with the greatest ordering value wins, whatever order the deliveries arrived in,
and the counts add up. No streaming state grows with the number of keys.

The log gains a partition with every micro-batch, so reading it whole gets slower as the stream
ages. ``compact_log`` folds the log up to its newest batch (together with the previous snapshot)
into a snapshot folder of partial rows, committed with Spark's ``_SUCCESS`` file. Readers given the
snapshot folder take the newest committed snapshot and only the log partitions written after it,
pruned on ``batch_id``. Snapshots go to fresh folders; nothing is overwritten or removed, and a
snapshot whose write did not finish is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.sources.sinks import child_names, path_exists
from ledgerline.sources import schemas


def _intake(max_files: int | None) -> dict[str, int]:
    """A limit on the files of one batch, if one is wanted; by default a batch takes the whole backlog."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def _partials(batch: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], count_col: str) -> DataFrame:
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order))
    return batch.groupBy(*keys).agg(latest.alias("_v"), F.max(order).alias(order),
                                    F.count(F.lit(1)).alias(count_col))


def _reduce(log: DataFrame, keys: Sequence[str], order: str, count_col: str) -> DataFrame:
    """Partial rows (keys, ``_v``, order, count) reduced to one per key; the result is again partial rows."""
    return log.groupBy(*keys).agg(F.max_by("_v", F.col(order)).alias("_v"), F.max(order).alias(order),
                                  F.sum(count_col).cast("bigint").alias(count_col))


def current_view(log: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], count_col: str) -> DataFrame:
    """Reduce the upsert log to one current row per key."""
    g = _reduce(log, keys, order, count_col)
    return g.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values], order, count_col)


def _batch_ids(spark: SparkSession, log_dir: str) -> list[int]:
    return [int(n.split("=", 1)[1]) for n in child_names(spark, log_dir) if n.startswith("batch_id=")]


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> tuple[int, str] | None:
    """The newest committed snapshot under ``snapshot_dir``: (last batch it holds, its folder)."""
    found = []
    for name in child_names(spark, snapshot_dir):
        parts = name.split("-")
        if len(parts) == 3 and parts[0] == "upto" and parts[1].isdigit():
            folder = f"{snapshot_dir}/{name}"
            if path_exists(spark, f"{folder}/_SUCCESS"):
                found.append((int(parts[1]), folder))
    return max(found) if found else None


def _partial_rows(spark: SparkSession, log_dir: str, snapshot_dir: str | None, keys: Sequence[str], order: str,
                  count_col: str, upto: int | None = None) -> DataFrame | None:
    """Newest snapshot plus the log partitions after it (and up to ``upto`` when given)."""
    cols = [*keys, "_v", order, count_col]
    snap = latest_snapshot(spark, snapshot_dir) if snapshot_dir else None
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap[1]).select(*cols))
    if path_exists(spark, log_dir) and _batch_ids(spark, log_dir):
        log = spark.read.parquet(log_dir)
        if snap is not None:
            log = log.where(F.col("batch_id") > snap[0])
        if upto is not None:
            log = log.where(F.col("batch_id") <= upto)
        parts.append(log.select(*cols))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_log(spark: SparkSession, log_dir: str, snapshot_dir: str, keys: Sequence[str], order: str,
                count_col: str) -> int | None:
    """Fold the log up to its newest batch into a new snapshot; returns that batch id.

    Nothing happens (and the newest snapshot's batch id is returned) when no batch is newer than
    the newest snapshot. Batches committed while the snapshot is written stay in the log and are
    read after it.
    """
    snap = latest_snapshot(spark, snapshot_dir)
    done = snap[0] if snap is not None else None
    ids = _batch_ids(spark, log_dir)
    upto = max(ids) if ids else None
    if upto is None or (done is not None and upto <= done):
        return done
    rows = _partial_rows(spark, log_dir, snapshot_dir, keys, order, count_col, upto=upto)
    target = f"{snapshot_dir}/upto-{upto}-{uuid.uuid4().hex[:12]}"
    _reduce(rows, keys, order, count_col).write.mode("errorifexists").parquet(target)
    return upto


def start_latest_stream(spark: SparkSession, source_dir: str, schema: StructType, keys: Sequence[str], order: str,
                        values: Sequence[str], count_col: str, log_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream from Parquet files landing in ``source_dir`` into the upsert log."""
    stream = (spark.readStream.schema(schema).options(**_intake(max_files_per_trigger))
              .parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        part = _partials(batch, keys, order, values, count_col).withColumn("batch_id", F.lit(batch_id))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_dir))

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_current(spark: SparkSession, log_dir: str, keys: Sequence[str], order: str, values: Sequence[str],
                 count_col: str, snapshot_dir: str | None = None) -> DataFrame | None:
    rows = _partial_rows(spark, log_dir, snapshot_dir, keys, order, count_col)
    if rows is None:
        return None
    return current_view(rows, keys, order, values, count_col)


QUOTE_KEYS = ["ticker", "trade_date"]
ISSUE_KEYS = ["id"]
ISSUE_STREAM_SCHEMA = schemas.TRACKER_ISSUES


def price_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Current close per ticker and day: the delivery with the greatest ``received_at`` wins."""
    return start_latest_stream(spark, source_dir, schemas.QUOTES, QUOTE_KEYS, "received_at", ["close"],
                               "deliveries", table_dir, checkpoint_dir, max_files_per_trigger)


def current_closes(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    view = read_current(spark, table_dir, QUOTE_KEYS, "received_at", ["close"], "deliveries", snapshot_dir)
    if view is None:
        return spark.createDataFrame([], "ticker string, trade_date date, close double, received_at timestamp, "
                                         "deliveries bigint")
    return view.select("ticker", "trade_date", "close", "received_at", "deliveries")


def compact_closes(spark: SparkSession, table_dir: str, snapshot_dir: str) -> int | None:
    """Snapshot the current closes so later reads skip the batches already folded in."""
    return compact_log(spark, table_dir, snapshot_dir, QUOTE_KEYS, "received_at", "deliveries")


def issue_stream(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Current version per issue id: the fetch with the highest ``fetch_seq`` wins, not the latest arrival."""
    stream = (spark.readStream.schema(ISSUE_STREAM_SCHEMA).options(**_intake(max_files_per_trigger))
              .parquet(source_dir)
              .select("id", "fetch_seq", F.col("project.id").alias("project_id"),
                      F.col("status.id").alias("status_id"), "updated_on"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        part = _partials(batch, ISSUE_KEYS, "fetch_seq", ["project_id", "status_id", "updated_on"], "fetches")
        (part.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir))

    return (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def current_issues(spark: SparkSession, table_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    view = read_current(spark, table_dir, ISSUE_KEYS, "fetch_seq", ["project_id", "status_id", "updated_on"],
                        "fetches", snapshot_dir)
    if view is None:
        return spark.createDataFrame([], "id bigint, fetch_seq bigint, project_id bigint, status_id bigint, "
                                         "updated_on string, fetches bigint")
    return view.select("id", "fetch_seq", "project_id", "status_id", "updated_on", "fetches")


def compact_issues(spark: SparkSession, table_dir: str, snapshot_dir: str) -> int | None:
    """Snapshot the current issue versions so later reads skip the batches already folded in."""
    return compact_log(spark, table_dir, snapshot_dir, ISSUE_KEYS, "fetch_seq", "fetches")
