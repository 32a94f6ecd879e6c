"""Web archives (WARC) in Zstandard: one frame for each record, the dictionary in a leading skippable frame.

Archives are rows of ``path`` and ``content``, as Spark's ``binaryFile`` source reads them from any store.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
FRAME = b"\x28\xb5\x2f\xfd"
#: Bytes after which a new archive is begun.
ARCHIVE_BYTES = 8 << 20
#: Pages from which the dictionary is trained, and its size.
SAMPLE, DICTIONARY_BYTES = 400, 32 << 10

RECORD = ("path string, page string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, "
          "payload binary, problem string")


def _record(page: str, url: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        lines.append("WARC-Target-URI: " + " ".join(url.split()))
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:page:{original}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(dictionary: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary if dictionary else b""
        frames, size, number = [], 0, 0

        def archive() -> pa.RecordBatch:
            name = f"pages-{TaskContext.get().partitionId():05d}-{number:05d}.warc.zst"
            return pa.RecordBatch.from_arrays([pa.array([name]), pa.array([head + b"".join(frames)], pa.binary())], names=["path", "content"])

        for batch in batches:
            for page, url, html, original in zip(*(batch[c] for c in ("page", "url", "html", "original"))):
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                frames.append(packer.compress(_record(str(page), url.as_py(), payload, digest, original.as_py())))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield archive()
                    frames, size, number = [], 0, number + 1
        if frames:
            yield archive()

    return run


def _sample(rows: DataFrame) -> list[str]:
    """Beginnings of ``SAMPLE`` different pages with the least digests, to train the dictionary on.

    Digests are evenly spread, so a bound on them picks a few times as many pages out of any number; only these are
    sorted, and only the chosen ones' html is read.
    """
    share = min(1.0, 8 * SAMPLE / max(1, rows.count()))
    bound = format(int(share * 0xFFFFFFFF), "08x")
    chosen = rows.where(F.substring("digest", 1, 8) <= bound).select("digest").distinct().orderBy("digest").limit(SAMPLE)
    texts = rows.join(F.broadcast(chosen), "digest", "left_semi").groupBy("digest").agg(F.first(F.substring("html", 1, 20_000)).alias("html"))
    return [row.html for row in texts.orderBy("digest").collect()]


def write_archives(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record for each page to archives in a new Parquet table at ``path``.

    Of pages with equal html the one with the largest id is a response, as are repeated rows of it; the others are
    revisits that refer to it. Null html counts as empty, null ids as less than any other.
    """
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), body.alias("html"), F.sha1(body.cast("binary")).alias("digest"))
    repeated = (rows.groupBy("digest").agg(F.max("id").alias("last"), F.count(F.lit(1)).alias("n"))
                .where("n > 1 and last is not null").select("digest", "last"))
    sample = [text.encode() for text in _sample(rows)]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:  # too little text to learn from
        dictionary = b""
    (rows.join(repeated, "digest", "left")
     .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", "html",
             F.when(~F.col("id").eqNullSafe(F.col("last")), F.col("last").cast("string")).alias("original"))
     .mapInArrow(_write(dictionary), "path string, content binary").write.parquet(path))


def frame_end(data: memoryview, begin: int) -> int:
    """Where the frame that begins at ``begin`` ends, from its block headers."""
    settings = zstandard.get_frame_parameters(data[begin:begin + 18])
    at = begin + zstandard.frame_header_size(data[begin:begin + 18])
    while True:
        if at + 3 > len(data):
            raise ValueError("the archive ends inside a frame")
        block = int.from_bytes(data[at:at + 3], "little")
        at += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        if block & 1:
            return at + 4 * settings.has_checksum


def _frames(data: memoryview) -> Iterator[bytes]:
    """The records of an archive; skippable frames other than a leading dictionary are passed over."""
    unpacker, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        if len(data) - at < 8:
            raise ValueError("the archive ends inside a frame")
        kind, size = struct.unpack_from("<II", data, at)
        if kind & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and kind == DICTIONARY_FRAME:
                held = bytes(data[8:8 + size])
                if held[:4] == FRAME:  # the dictionary may be compressed itself
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(held))
            at += 8 + size
        else:
            end = frame_end(data, at)
            yield unpacker.decompressobj().decompress(data[at:end])
            at = end


def _parsed(record: bytes) -> tuple:
    """A record's page, type, reference, digest, payload length and payload; ValueError if it is not well-formed."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or not lines[0].startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("the record's length is not that of its header")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    sizes = [int(line.partition(b":")[2]) for line in http.split(b"\r\n")[1:] if line.lower().startswith(b"content-length:")]
    kind, digest = fields["warc-type"], fields["warc-payload-digest"].removeprefix("sha1:")
    size = sizes[0] if sizes else len(payload)
    if kind == "response" and (size != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError("the payload is not that of its header")

    def named(field: str) -> str | None:
        return fields[field].strip("<>").removeprefix("urn:page:") if field in fields else None

    return named("warc-record-id"), kind, named("warc-refers-to"), digest, size, payload


def _read(with_payload: bool):
    names = ["path", "page", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, size = [], 0
                try:
                    for record in _frames(memoryview(content.as_buffer())):
                        try:
                            *fields, payload = _parsed(record)
                            rows.append((path, *fields, payload if with_payload else None, None))
                        except (ValueError, KeyError) as error:
                            rows.append((path, *[None] * 6, str(error)))
                        size += len(record)
                        if size > ARCHIVE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                            rows, size = [], 0
                except (ValueError, zstandard.ZstdError) as error:  # what follows a broken frame can't be found
                    rows.append((path, *[None] * 6, str(error)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return run


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of archives given as ``path, content``, such as ``spark.read.format("binaryFile").load(...)``.

    A record whose header, lengths or payload digest are wrong comes out with ``problem`` alone; after a frame that
    can't be read, one such row stands for the archive's rest. Empty archives have no records.
    """
    return files.select("path", "content").where("content is not null").mapInArrow(_read(payloads), RECORD)
