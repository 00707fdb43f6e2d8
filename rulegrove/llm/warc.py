"""WARC archives of pages, written and read in pieces of bounded size.

A payload longer than a piece is stored as a first record and numbered
continuation records, so neither writing nor reading an archive holds more than
one piece of it.  Read back, an archive is a table of pieces: record, number,
bytes.  Digests and lengths are carried from piece to piece in order.

Archives are written by Spark's text sink and read by its text source, whose
separators are the line ends between records.  Both work on every file system
of the cluster, and files of a failed task never become visible.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.tables import small_batches, table
from rulegrove.session import materialize, new_output_dir

PIECE_BYTES = 1 << 20
# Bytes of finished records that a task holds before it hands them on.
HELD_BYTES = 8 << 20

_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
# What separates two records; no piece may hold it.
_BORDER = b"\r\n\r\nWARC/"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PIECES = ("record_id string, record_type string, refers_to string, uri string, payload_digest string, "
           "origin string, piece int, n_bytes long, piece_digest string, data binary")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def cut_pieces(payload: memoryview, size: int) -> Iterator[bytes]:
    """The payload in pieces of at most ``size`` bytes, none with a record border in it."""
    start = 0
    while start < len(payload) or start == 0:
        piece = bytes(payload[start:start + size])
        border = (_END + piece).find(_BORDER)
        if border >= 0:  # end the piece inside the word, so that neither side holds it
            piece = piece[:border + 1]
        yield piece
        start += max(len(piece), 1)


def _record(fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"".join([_VERSION, head.encode(), b"Content-Length: %d" % len(block), _END, block, b"\r\n"])


def _page_records(page: str | None, uri: str | None, payload: memoryview, digest: str, refers_to: str | None,
                  origin: str, date: str, size: int) -> Iterator[bytes]:
    """The records of one page: a revisit without its payload, or a response and its continuations."""
    name = f"<urn:record:{'' if page is None else page}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + _END
    fields = [("WARC-Record-ID", name + ">"), ("WARC-Date", date), ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", "sha1:" + digest), ("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), *fields, ("WARC-Refers-To", f"<urn:record:{refers_to}>"),
                       ("WARC-Profile", _PROFILE)], http)
        return
    pieces = cut_pieces(payload, size)
    piece, number = next(pieces), 1
    following = next(pieces, None)
    # The origin also tells apart records whose rows repeat an id.
    parts = [("WARC-Segment-Number", "1"), ("X-Segment-Origin", origin)] if following is not None else []
    yield _record([("WARC-Type", "response"), *fields, *parts], http + piece)
    while following is not None:
        piece, following, number = following, next(pieces, None), number + 1
        total = str(len(payload) + len(http)) if following is None else None
        yield _record([("WARC-Type", "continuation"), ("WARC-Record-ID", f"{name}:part-{number}>"), ("WARC-Date", date),
                       ("WARC-Segment-Origin-ID", name + ">"), ("WARC-Segment-Number", str(number)),
                       ("WARC-Segment-Total-Length", total), ("X-Segment-Origin", origin)], piece)


def revisited(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """record_id, digest, refers_to of the records whose payload a larger id holds too."""
    prints = materialize(pages.where(F.octet_length("payload") >= least_bytes).select("record_id", "digest"), "payload-digests")
    last = prints.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return prints.join(last.drop("n"), "digest").where("record_id < refers_to").distinct()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html",
                   least_bytes: int = 0, piece_bytes: int = PIECE_BYTES) -> None:
    """Write a record for every row to archives in the new folder ``path``.

    Of records with equal payloads of at least ``least_bytes``, the one with
    the largest id is a response and the others revisit it.  A NULL payload is
    empty.  Rows that repeat an id become records of their own; a row without
    an id is always a response.  Line ends in an address become spaces.  An
    empty table gives a folder without records.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("record_id"), F.regexp_replace(F.col(uri_col).cast("string"), r"[\r\n]", " ").alias("uri"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    found = materialize(revisited(rows, least_bytes), "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, row, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in small_batches(batches):
            names = zip(*(batch[c].to_pylist() for c in ("record_id", "uri", "digest", "refers_to")))
            for i, (page, uri, digest, refers_to) in enumerate(names):
                row += 1
                payload = memoryview(batch["payload"][i].as_buffer())
                for record in _page_records(page, uri, payload, base32_sha1(bytes.fromhex(digest)), refers_to,
                                            f"{part}-{row}", date, piece_bytes):
                    held.append(record)
                    size += len(record)
                    if size > HELD_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])
                        held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["record"])

    (rows.join(found, ["record_id", "digest"], "left").mapInArrow(run, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n").text(path))


def _parse(record: bytes, with_data: bool) -> tuple:
    """One row of the table of pieces from a record without its border."""
    head, _, block = record.partition(_END)
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    length = int(fields["content-length"])
    if len(block) < length:
        raise ValueError(f"record {fields.get('warc-record-id')} ends before its Content-Length")
    kind, number = fields["warc-type"], int(fields.get("warc-segment-number", 1))
    block, n_bytes = block[:length], length
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(_END)
        n_bytes = len(block)
        if kind == "revisit":  # the payload stands elsewhere, its length in the HTTP header
            sizes = [line for line in http.lower().split(b"\r\n") if line.startswith(b"content-length:")]
            n_bytes = int(sizes[0][15:]) if sizes else None
    origin = fields.get("x-segment-origin") or (fields.get("warc-segment-origin-id") or fields.get("warc-record-id")
                                                if "warc-segment-number" in fields else None)
    digest = fields.get("warc-payload-digest", "")
    whole = base32_sha1(hashlib.sha1(block).digest()) if origin is None and kind != "revisit" else None
    strip = {k: fields[k].removeprefix("<urn:record:").removeprefix("<").removesuffix(">")
             for k in ("warc-record-id", "warc-refers-to") if k in fields}
    return (strip.get("warc-record-id"), kind, strip.get("warc-refers-to"), fields.get("warc-target-uri"),
            digest.removeprefix("sha1:") or None, origin, number, n_bytes, whole,
            block if with_data or origin is not None else None)


def read_pieces(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The archives below ``path`` as one row per record or piece of a record.

    Without ``with_data`` only records in several pieces keep their bytes; the
    digests of the others are taken while they are read.
    """
    raw = spark.read.option("lineSep", _BORDER.decode()).text(path).select(F.col("value").cast("binary"))
    schema = spark.createDataFrame([], _PIECES)
    names = schema.columns
    types = [pa.int32() if t == "int" else pa.int64() if t == "bigint" else pa.binary() if t == "binary" else pa.string()
             for _, t in schema.dtypes]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            rows = [_parse(r.as_py(), with_data) for r in batch["value"] if len(r.as_buffer()) > 0]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return raw.mapInArrow(run, _PIECES)


def whole_records(pieces: DataFrame) -> DataFrame:
    """record_id, record_type, refers_to, uri, payload_bytes, payload_digest, intact: one row per record.

    The pieces of a record meet in order, and its digest and length grow piece
    by piece.  ``intact`` tells whether the digest is the one that the archive
    states; a revisit has nothing to compare and takes the stated one.
    """
    names = ["record_id", "record_type", "refers_to", "uri", "payload_bytes", "payload_digest", "intact"]
    types = [*[pa.string()] * 4, pa.int64(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, running, n_bytes = None, None, 0

        def finish() -> list[tuple]:
            if first is None:
                return []
            digest = base32_sha1(running.digest())
            stated = first["payload_digest"]
            return [(*(first[c] for c in names[:4]), n_bytes, digest, stated in (None, digest))]

        for batch in small_batches(batches, 64):
            done = []
            for r in batch.to_pylist():
                if r["origin"] is None:
                    digest = r["piece_digest"] or r["payload_digest"]
                    done.append((*(r[c] for c in names[:4]), r["n_bytes"], digest, r["payload_digest"] in (None, digest)))
                    continue
                if first is None or r["origin"] != first["origin"]:
                    done += finish()
                    first, running, n_bytes = {**r, "data": None}, hashlib.sha1(), 0
                running.update(r["data"])
                n_bytes += r["n_bytes"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * len(names), types)], names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*finish()) if first else [[]] * len(names), types)], names)

    # Records in one piece may go anywhere; they spread by their id.
    return (pieces.repartition(F.coalesce("origin", "record_id")).sortWithinPartitions("origin", "piece")
            .mapInArrow(run, "record_id string, record_type string, refers_to string, uri string, "
                             "payload_bytes long, payload_digest string, intact boolean"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = new_output_dir(spark, "page-archives")
    write_archives(table(spark, folder, "pages"), path)
    found = whole_records(read_pieces(spark, path, with_data=False))
    return found.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").try_cast("long").alias("refers_to"), "uri", "intact")
