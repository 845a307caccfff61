"""Streaming jobs over the scoring-service request log.

* :func:`start_scoring_stream` scores JSON requests as they arrive (model
  loaded once per run) into an append-only Parquet table; the file sink and
  the checkpoint make every request appear exactly once across restarts.
* :func:`start_dedup_stream` drops client retries: per request id a row is kept
  only when it comes ten minutes or more after the id's last kept row.  Rows may
  arrive in any order: they stay open until no earlier row can follow, which
  ``max_delay`` says.  :func:`kept_requests` reads the result at any time.
* :func:`start_rate_stream` counts requests per route in five-minute windows
  of the client send time.  A row is too late when it was received over an
  hour after it was sent, whatever the stream read before it.  Each micro-batch
  logs its own counts, and their sum is the result, so rows may arrive in any
  order and no state is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge import schemas
from barforge.operators import requests as request_ops
from barforge.storage import path_exists
from barforge.streaming.sources import read_parquet_stream

DEDUP_GAP = dt.timedelta(minutes=10)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def start_scoring_stream(
    spark: SparkSession,
    requests_path: str,
    model_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    model = PipelineModel.load(model_path)
    stream = read_parquet_stream(spark, requests_path, schemas.SCORING_REQUESTS, max_files_per_trigger)
    scored = request_ops.score_json_requests(model, stream)
    writer = (
        scored.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start()


def _micros(span: dt.timedelta) -> int:
    return span // dt.timedelta(microseconds=1)


def mark_spaced(requests: DataFrame) -> DataFrame:
    """One row per request id and receive time, with ``spaced``: whether it comes ten
    minutes or more after the id's last row so marked (the first row always does).

    Only the distinct receive times of one id are brought together."""
    unique = requests.dropDuplicates(["request_id", "received_at"]).withColumn("_time", F.unix_micros("received_at"))

    def step(kept, time):
        near = time < F.try_element_at(kept, F.lit(-1)) + F.lit(_micros(DEDUP_GAP))
        return F.when(near, kept).otherwise(F.concat(kept, F.array(time)))

    times = unique.groupBy("request_id").agg(F.array_sort(F.collect_list("_time")).alias("_times"))
    spaced = F.aggregate("_times", F.array().cast("array<bigint>"), step)
    spaced = times.select("request_id", F.explode(spaced).alias("_time"), F.lit(True).alias("spaced"))
    return unique.join(spaced, ["request_id", "_time"], "left").fillna(False, "spaced").drop("_time")


_OPEN_ROWS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schemas.SCORING_REQUESTS)}, logged boolean, batch bigint"


def start_dedup_stream(
    spark: SparkSession,
    requests_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_delay: dt.timedelta | None = None,
) -> StreamingQuery:
    """Drop retries from the request log; read the result with :func:`kept_requests`.

    ``max_delay`` is how far a row's receive time may lie behind the newest one read
    before; rows further behind are dropped.  Without it none is, and all rows stay
    open.  Each micro-batch stores the open rows and the rows kept in the ten minutes
    before them, in turns in two folders, so a batch can be replayed after a failure.
    """
    stream = read_parquet_stream(spark, requests_path, schemas.SCORING_REQUESTS, max_files_per_trigger)

    def closed_before(rows: DataFrame) -> int | None:
        newest = rows.agg(F.max(F.unix_micros("received_at"))).first()[0]
        return None if newest is None or max_delay is None else newest - _micros(max_delay)

    def judge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("logged", F.lit(False))
        if batch_id:
            earlier = spark.read.schema(_OPEN_ROWS).parquet(f"{output}/open/{(batch_id - 1) % 2}").drop("batch")
            limit = closed_before(earlier)
            if limit is not None:
                rows = rows.where(F.unix_micros("received_at") >= limit)
            rows = earlier.unionByName(rows)
        judged = mark_spaced(rows).checkpoint(eager=True)
        limit = closed_before(judged)
        time = F.unix_micros("received_at")
        is_open = F.lit(True) if limit is None else time >= limit
        kept = judged.where(F.col("spaced") & ~F.col("logged") & ~is_open)
        kept.select(*schemas.SCORING_REQUESTS.names).write.mode("overwrite").parquet(f"{output}/kept/batch_id={batch_id}")
        recent = F.lit(False) if limit is None else F.col("spaced") & (time + _micros(DEDUP_GAP) > limit)
        held = judged.where(is_open | recent).withColumn("logged", ~is_open).withColumn("batch", F.lit(batch_id).cast("long"))
        held.drop("spaced").write.mode("overwrite").parquet(f"{output}/open/{batch_id % 2}")

    writer = stream.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def kept_requests(spark: SparkSession, output: str) -> DataFrame:
    """All requests read so far without retries: those already closed, and the open ones as they stand."""
    columns = schemas.SCORING_REQUESTS.names
    if not path_exists(spark, f"{output}/open"):
        return spark.createDataFrame([], schemas.SCORING_REQUESTS)
    held = spark.read.schema(_OPEN_ROWS).option("recursiveFileLookup", True).parquet(f"{output}/open")
    held = held.join(held.agg(F.max("batch").alias("batch")), "batch", "left_semi")
    still_open = mark_spaced(held).where("spaced and not logged").select(*columns)
    return spark.read.schema(schemas.SCORING_REQUESTS).parquet(f"{output}/kept").select(*columns).unionByName(still_open)


def count_windows(requests: DataFrame) -> DataFrame:
    """Requests and POSTs per route and five-minute window, without late rows."""
    on_time = requests.where(
        F.col("sent_at").isNotNull() & (request_ops.latency_seconds() <= F.lit(3600.0))
    )
    return (
        on_time.groupBy(F.window("sent_at", "5 minutes"), "route")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("method") == "POST").alias("posts"))
        .select(F.col("window.start").alias("window_start"), "route", "requests", "posts")
    )


def start_rate_stream(
    spark: SparkSession,
    requests_path: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    stream = read_parquet_stream(spark, requests_path, schemas.SCORING_REQUESTS, max_files_per_trigger)

    def log_counts(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a failure replaces its own counts.
        count_windows(batch).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(log_counts).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def window_counts(spark: SparkSession, output: str) -> DataFrame:
    """Requests of every (window_start, route), summed over the logged micro-batches."""
    log = spark.read.schema("window_start timestamp, route string, requests bigint, posts bigint").parquet(output)
    return log.groupBy("window_start", "route").agg(
        F.sum("requests").alias("requests"), F.sum("posts").alias("posts")
    )
