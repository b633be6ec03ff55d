"""Web archives as WARC records in Zstandard frames, written and read by Spark.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record. Equal payloads are stored once: the page with
the least id is a ``response`` record, the others are ``revisit`` records that
refer to it and keep only their HTTP header.

Files are written by Spark's text writer, so they can lie in any store and appear
only when their task has succeeded. That writer ends each row with a line feed; a
small skippable frame takes it in, and the files remain valid archives.

Reading loads the dictionary, decodes frame by frame and checks each record's
version, header, block length, payload length and digest. A damaged archive fails
the job with the place of the fault.

Nulls and odd input: a null page counts as an empty one. A page without an id can
be a revisit but never what others refer to. Rows repeated with one id and payload
are all responses. A null URL is written as an empty one and read back as null. An
empty table gives archives without records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from penscore.llm.blocks import bound_batches
from penscore.llm.sampling import bounded_sample

DICTIONARY_FRAME = 0x184D2A5D
LINE_END_FRAME = struct.pack("<II", 0x184D2A50, 1)  # its one byte is the writer's line feed
ID_PREFIX = "urn:page:"

RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines if line)


def build_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{ID_PREFIX}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The values of one record in the order of RECORDS; raises ValueError if it is damaged."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1."):
        raise ValueError("a record does not start with its version")
    fields = _headers(head)
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: block length is not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_headers(http)["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = fields.get("WARC-Refers-To")
    if refers_to is None and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its length and digest")

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    url = unquote(fields["WARC-Target-URI"]) or None
    return page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], page(refers_to), size, digest, payload if refers_to is None else None


def read_frames(archive: bytes) -> Iterator[bytes]:
    """Decode the record frames of one archive with the dictionary at its start."""
    view, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic == DICTIONARY_FRAME and at == 0:
            decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])) if size else None)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame, parts, step = decoder.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            part = view[at : at + step]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
            step *= 2
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, sample: int = 500, size: int = 32768, id_col: str = "page_id", html_col: str = "html") -> bytes:
    """A compression dictionary from about ``sample`` pages; empty if they are too few or too short."""
    rows = bounded_sample(pages.where(F.length(html_col) > 0), id_col, sample).select(html_col).collect()
    try:
        return zstandard.train_dictionary(size, sorted(r[0].encode() for r in rows)).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_revisit_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> None:
    """Write every page as a record to archives below ``path``.

    Payloads shorter than ``least_revisit_bytes`` are stored each time.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages, id_col=id_col, html_col=html_col))
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), html.alias("html"))
    keyed = rows.withColumn("digest", F.unhex(F.sha1("html")))
    repeated = (
        keyed.where(F.octet_length("html") >= least_revisit_bytes).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    )
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to")
    planned = keyed.join(repeated, "digest", "left").select("id", "url", "html", refers_to)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary.value
        # The frame's header keeps the content size, so readers can allocate at once.
        coder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        first = struct.pack("<II", DICTIONARY_FRAME, len(words)) + words + LINE_END_FRAME
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.binary())], names=["frame"])
        for batch in batches:
            frames = [
                coder.compress(build_record(i, u, h, r, date)) + LINE_END_FRAME
                for i, u, h, r in zip(*(batch.column(k).to_pylist() for k in range(4)))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    planned.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", "\n").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``; a revisit has no payload of its own."""
    bound_batches(spark)
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [part.split()[0] for part in RECORDS.split(", ")]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                records, held = [], 0
                for frame in read_frames(archive.as_buffer()):
                    records.append(parse_record(frame))
                    held += len(frame)
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names=names)
                        records, held = [], 0
                if records:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names=names)

    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(decode, RECORDS)
