"""Web archives in the Zstandard flavour of WARC: a dictionary first, then one frame per record."""

from __future__ import annotations

import base64
import dataclasses
import hashlib
import re
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm.files import open_folder, write_file

# The frame that carries an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 16_384
# Payloads of an archive from which its dictionary is trained.
DICTIONARY_SAMPLES = 200
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_READ = 1 << 16


@dataclasses.dataclass
class Record:
    """A page in an archive. A revisit has no payload of its own but its full length and digest."""

    page_id: int | None
    target_uri: str | None
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload_bytes: int
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(r: Record, date: str) -> bytes:
    """A record's bytes. White space and control characters in an address are percent-encoded."""
    block = _HTTP.format(r.payload_bytes).encode() + (r.payload if r.record_type == "response" else b"")
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    fields = {"WARC-Type": r.record_type, "WARC-Record-ID": name(r.page_id), "WARC-Date": date}
    if r.target_uri is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), r.target_uri)
    if r.record_type == "revisit":
        fields["WARC-Refers-To"] = name(r.refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"WARC-Payload-Digest": f"sha1:{r.payload_digest}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    """Read a record back; a missing header or a length or digest that does not fit raises ValueError."""
    head, found, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", lines[0]):
        raise ValueError("not a WARC record")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ValueError(f"record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where its header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    sha, kind = fields.get("warc-payload-digest", "").removeprefix("sha1:"), fields["warc-type"]
    if not size or kind == "response" and (int(size[1]) != len(payload) or digest(payload) != sha):
        raise ValueError(f"{fields['warc-record-id']}: its payload does not fit its length or digest")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    return Record(page("warc-record-id"), fields.get("warc-target-uri"), kind, page("warc-refers-to"), sha,
                  int(size[1]), payload)


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for an archive, or None where it has too little text to learn one from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary in an archive's first frame, which may be compressed itself."""
    if content.startswith(zstandard.FRAME_HEADER):
        frame = zstandard.ZstdDecompressor().decompressobj()
        content = frame.decompress(content)
        if not frame.eof:
            raise ValueError("the archive's dictionary is cut short")
    return zstandard.ZstdCompressionDict(content)


def write_archive(out: BinaryIO, records: Iterator[bytes], dictionary: zstandard.ZstdCompressionDict | None) -> None:
    if dictionary:
        data = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    compress = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress
    for record in records:
        out.write(compress(record))


def read_archive(source: BinaryIO) -> Iterator[bytes]:
    """Records of an archive, one frame each; memory holds one record at a time."""
    data, dictionary = source.read(_READ), None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:8])[0]
        data = data[8:]
        while len(data) < size:
            more = source.read(_READ)
            if not more:
                raise ValueError("the archive ends within its dictionary")
            data += more
        dictionary, data = load_dictionary(data[:size]), data[size:]
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := source.read(_READ)):
        frame, pieces = decompressor.decompressobj(), []
        while True:
            pieces.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = source.read(_READ)
            if not data:
                raise ValueError("the archive ends within a record")
        yield b"".join(pieces)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> list[str]:
    """Write `pages` (page_id, url, html) as archives, one per task, and return their file names.

    Of the pages whose payloads are equal and at least `least_bytes` long, the one with the largest
    page_id is a response and the others revisit it. Null html is an empty payload. Rows that repeat a
    page_id with the same payload are responses alike; a page without id revisits one that has an id.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", body.alias("payload")).withColumn("sha", F.sha1("payload"))
    # Only payloads that occur more than once need a partner; counting them first keeps the other side small.
    shared = (pages.filter(F.octet_length("payload") >= least_bytes).groupBy("sha")
              .agg(F.count("*").alias("n"), F.max("page_id").alias("first_id")).filter("n > 1").drop("n"))
    marked = pages.join(shared, "sha", "left").select("page_id", "url", "payload", "first_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.zst"

        def records() -> Iterator[bytes]:
            for batch in (b for group in ([first], batches) for b in group):
                for i in range(batch.num_rows):
                    page, url, payload, other = (c[i].as_py() for c in batch.columns)
                    again = other is not None and other != page
                    yield format_record(Record(page, url, "revisit" if again else "response", other if again else None,
                                               digest(payload), len(payload), payload), date)

        samples = [x for x in first.column("payload").slice(0, DICTIONARY_SAMPLES).to_pylist() if x]
        write_file(folder, name, lambda out: write_archive(out, records(), train_dictionary(samples)))
        yield pa.RecordBatch.from_pylist([{"name": name}])

    return sorted(r.name for r in marked.mapInArrow(write, "name string").collect())


def read_archives(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Every record of the named archives, with its payload; a damaged record fails the job."""
    schema = ("page_id long, target_uri string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")
    arrow = pa.schema([("page_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for name in (x for batch in batches for x in batch.column("name").to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(f"{root}/{name}", compression=None) as source:
                for data in read_archive(source):
                    rows.append(vars(parse_record(data)))
                    held += len(data)
                    if held > 4_000_000:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, arrow)

    table = spark.createDataFrame([(n,) for n in names], "name string")
    return table.repartition(max(1, len(names))).mapInArrow(read, schema)
