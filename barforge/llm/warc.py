"""WARC archives as a chunked record table.

Pages are written to WARC files and read back as rows of (record, chunk number,
bytes).  A payload of any size is spread over several segments, each a WARC
record of bounded size, so no task holds a whole large payload; its digest is
carried from chunk to chunk.  Pages that repeat an earlier payload are written as
revisits without it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.stored import join_side, stored
from barforge.session import new_run_folder

#: Payload bytes in one segment, at most.
CHUNK = 1 << 16
#: Equal payloads are stored once from this size on.
LEAST_REVISIT = 100

_VERSION = "WARC/1.1\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_ID = "urn:record:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _cuts(payload: bytes, chunk: int) -> list[int]:
    """Where the segments of a payload begin.

    Besides every ``chunk`` bytes, a segment ends within each "WARC/", so that only
    the start of a record reads like one, wherever a reader enters the file.
    """
    return sorted({0, *range(chunk, len(payload), chunk), *(m.start() + 2 for m in re.finditer(b"WARC/", payload))})


def chunk_payloads(pages: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """``pages`` (record, payload and any others) with one row per segment: ``chunk_no`` from 1, ``last`` and ``data``."""
    others = [c for c in pages.columns if c != "payload"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(others).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                rows, numbers, last, data = [], [], [], []
                for row, payload in enumerate(part.column("payload")):
                    payload = memoryview(payload.as_buffer()) if payload.is_valid else b""
                    cuts = _cuts(payload, chunk)
                    rows += [row] * len(cuts)
                    numbers += range(1, len(cuts) + 1)
                    last += [False] * (len(cuts) - 1) + [True]
                    data += [bytes(payload[a:b]) for a, b in zip(cuts, [*cuts[1:], len(payload)])]
                columns = [part.column(c).take(pa.array(rows, pa.int64())) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(numbers, pa.int32()), pa.array(last), pa.array(data, pa.binary())], names=[*others, "chunk_no", "last", "data"])

    return pages.mapInArrow(run, f"{schema}, chunk_no int, last boolean, data binary")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where ``value`` is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _urn(record: str | Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.col(record) if isinstance(record, str) else record, F.lit(">"))


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk: int = CHUNK
) -> None:
    """Write one WARC record per page to files in the new folder ``path``.

    Of the pages with equal payloads of at least ``LEAST_REVISIT`` bytes, that with the
    lowest id is a response and the others revisit it.  Null payloads count as empty,
    a null url is left out, and ids must be unique and not null.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    pages = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = pages.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("_id").alias("original"), F.count("*").alias("n"))
    repeated = join_side(stored(repeated.where("n > 1").select("digest", "original"), "repeated-payloads"))
    pages = pages.join(repeated, "digest", "left").withColumn("original", F.when(F.col("original") != F.col("_id"), F.col("original")))
    bare = F.when(F.col("original").isNull(), F.col("payload"))
    records = chunk_payloads(pages.select(F.col("_id").cast("string").alias("record"), "url", "digest", F.col("original").cast("string").alias("original"), bare.alias("payload")), chunk)

    first, revisit = F.col("chunk_no") == 1, F.col("original").isNotNull()
    several = ~first | ~F.col("last")
    kind = F.when(revisit, F.lit("revisit")).when(first, F.lit("response")).otherwise(F.lit("continuation"))
    address = F.regexp_replace("url", r"[\s\x00-\x20<>]|WARC/", "_")
    block = F.concat(F.when(first, F.lit(_HTTP)).otherwise(F.lit("")).cast("binary"), F.col("data"))
    head = F.concat(
        F.lit(_VERSION),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, _urn("record")).otherwise(_urn(F.concat_ws(":", "record", "chunk_no")))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", address),
        _header("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), "digest"))),
        _header("WARC-Refers-To", _urn("original")),
        _header("WARC-Profile", F.when(revisit, F.lit(_REVISIT_PROFILE))),
        _header("WARC-Segment-Number", F.when(several, F.col("chunk_no"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, _urn("record"))),
        _header("Content-Type", F.when(first, F.lit("application/http; msgtype=response"))),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    # A text file of records, each followed by two line ends, is a WARC file.
    records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n").text(path)


def _field(name: str) -> Column:
    """The value of a record's header line, null if it has none."""
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*?)[ \t]*\r?$", 1)
    return F.when(found != "", found)


def _record(name: str) -> Column:
    return F.regexp_replace(_field(name), f"^<({_ID})?|>$", "")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The chunked record table of the archives below ``path``.

    One row per segment: ``record``, ``chunk_no`` from 1, ``segmented`` (whether the record
    has further segments), ``record_type``, ``url``, ``digest`` (as declared), ``refers_to``
    and ``data``, the payload bytes without HTTP headers.  Files are split between tasks at
    any record.  A record whose length is not the declared one raises an error.
    """
    lines = spark.read.option("lineSep", _VERSION).text(path).where("value != ''")
    head = lines.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    number = _field("WARC-Segment-Number").cast("int")
    after = (F.octet_length("head") + 5).alias("at")
    found = head.select(
        F.coalesce(_record("WARC-Segment-Origin-ID"), _record("WARC-Record-ID")).alias("record"),
        F.coalesce(number, F.lit(1)).alias("chunk_no"),
        number.isNotNull().alias("segmented"),
        F.lower(_field("WARC-Type")).alias("record_type"),
        _field("WARC-Target-URI").alias("url"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha256:", "").alias("digest"),
        _record("WARC-Refers-To").alias("refers_to"),
        F.coalesce(_field("Content-Type").startswith("application/http"), F.lit(False)).alias("http"),
        _field("Content-Length").cast("int").alias("length"),
        F.col("value").cast("binary").alias("value"),
        after,
    )
    block = F.substr("value", F.col("at"), F.col("length"))
    whole = F.octet_length("value") == F.col("at") - 1 + F.col("length") + 4
    block = F.when(whole, block).otherwise(F.raise_error(F.concat(F.lit("damaged WARC record "), F.coalesce("record", F.lit("without an id")))).cast("binary"))
    found = found.withColumn("block", block)
    http = F.when(F.col("http"), F.octet_length(F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)) + 4).otherwise(0)
    data = F.substr("block", http + 1, F.octet_length("block"))
    return found.select("record", "chunk_no", "segmented", "record_type", "url", "digest", "refers_to", data.alias("data"))


def digest_chunks(chunks: DataFrame) -> DataFrame:
    """(record, payload_bytes, payload_digest) of payloads given as rows (record, chunk_no, data).

    A record's chunks pass through one task in order, and only the state of its digest is kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record, size, state = None, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for name, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name != record:
                    if record is not None:
                        done.append((record, size, state.hexdigest()))
                    record, size, state = name, 0, hashlib.sha256()
                piece = data.as_buffer()
                size += piece.size
                state.update(piece)
            yield _digests(done)
        yield _digests([(record, size, state.hexdigest())] if record is not None else [])

    in_order = chunks.repartition("record").sortWithinPartitions("record", "chunk_no").select("record", "data")
    return in_order.mapInArrow(run, "record string, payload_bytes long, payload_digest string")


def _digests(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    types = (pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["record", "payload_bytes", "payload_digest"])


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per response and revisit of the archives below ``path``.

    ``record``, ``url``, ``record_type``, ``refers_to``, and ``payload_bytes`` and
    ``payload_digest`` of the whole payload, measured on the bytes read; a revisit has
    those of the response that it refers to.
    """
    chunks = read_archives(spark, path)
    # Only payloads in several segments have to be brought together.
    large = digest_chunks(chunks.where("segmented"))
    heads = chunks.where("record_type in ('response', 'revisit')").select(
        "record", "url", "record_type", "refers_to", "segmented",
        F.octet_length("data").cast("long").alias("payload_bytes"), F.sha2("data", 256).alias("payload_digest"),
    )
    heads = stored(heads, "archived-records")
    names = ["record", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    segmented = heads.where("segmented").drop("payload_bytes", "payload_digest").join(large, "record")
    responses = heads.where("not segmented and record_type = 'response'").select(names).unionByName(segmented.select(names))
    responses = stored(responses, "responses")
    revisits = heads.where("record_type = 'revisit'").select("record", "url", "record_type", "refers_to")
    wanted = stored(revisits.select("refers_to").distinct(), "revisited-records")
    sizes = responses.join(join_side(wanted), responses["record"] == wanted["refers_to"], "left_semi")
    sizes = join_side(stored(sizes.select(F.col("record").alias("refers_to"), "payload_bytes", "payload_digest"), "revisited-sizes"))
    return responses.unionByName(revisits.join(sizes, "refers_to", "left").select(names))


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk: int = CHUNK) -> DataFrame:
    """Write ``pages`` to WARC archives in a new folder below the shared work folder and read them back.

    See ``write_archives`` and ``read_payloads``; an empty table gives no rows."""
    path = new_run_folder(pages.sparkSession, "archives")
    write_archives(pages, path, id_col, url_col, payload_col, chunk)
    return read_payloads(pages.sparkSession, path)
