"""WARC archives: writing pages as records, and a reader that salvages damaged archives.

Every record is a gzip member of its own. Pages with equal payloads are stored once; the others refer to that record.
The reader checks each record's framing and payload digest. After a failed check it looks for the next valid gzip member
(or version line, in archives that are not compressed), goes on from there, and reports the bytes in between as a gap.

Defined results for odd input: null pages are stored as empty payloads; null URLs get a URN; repeated page ids are
stored each time; an empty table gives no files and no records.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.staging import new_folder, read_file, write_file

#: Archives are closed once they hold this many bytes, so that each fits a task's memory.
ARCHIVE_BYTES = 32_000_000
VERSION = b"WARC/1.1\r\n"
MEMBER = b"\x1f\x8b\x08"
_MEMBER_START = re.compile(re.escape(MEMBER))
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")

RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, at long"
GAPS = "archive string, at long, n_bytes long, reason string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a record of `date` (`yyyy-MM-ddTHH:mm:ssZ`): its payload, or a reference to the record that has the same one."""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%") if url else f"urn:page:{page_id}",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "X-Payload-Length": str(len(payload)),
        "Content-Length": str(len(payload) if refers_to is None else 0),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return VERSION + head.encode() + b"\r\n" + (payload if refers_to is None else b"") + b"\r\n\r\n"


def member(raw: bytes, level: int = 1) -> bytes:
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(raw) + packer.flush()


@dataclass
class Record:
    at: int
    fields: dict[str, str]
    payload: bytes


@dataclass
class Gap:
    at: int
    n_bytes: int
    reason: str


class Damaged(ValueError):
    pass


def _payload(fields: dict[str, str], block: bytes) -> bytes:
    """What a block holds after its HTTP headers, if it has any."""
    return block.partition(b"\r\n\r\n")[2] if fields.get("content-type", "").lower().startswith("application/http") else block


def _parse(raw: bytes, at: int = 0) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the record at `at`; raises `Damaged` when a check fails."""
    if not _VERSION_LINE.match(raw, at):
        raise Damaged("no version line")
    blank = raw.find(b"\r\n\r\n", at)
    if blank < 0:
        raise Damaged("header breaks off")
    lines = raw[at:blank].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no length")
    end = blank + 4 + int(length)
    block = raw[blank + 4 : end]
    if raw[end : end + 4] != b"\r\n\r\n":
        raise Damaged("block breaks off")
    stated = fields.get("warc-payload-digest", "")
    if fields.get("warc-type") == "response" and stated.startswith("sha1:") and stated[5:] != digest(_payload(fields, block)):
        raise Damaged("digest differs")
    return fields, block, end + 4


def _inflate(raw: bytes, at: int) -> tuple[bytes, int]:
    """Content and end of the gzip member at `at`."""
    unpacker = zlib.decompressobj(wbits=31)
    out, pos = [], at
    try:
        while not unpacker.eof:
            piece = raw[pos : pos + 65536]
            if not piece:
                raise Damaged("member breaks off")
            out.append(unpacker.decompress(piece))
            pos += len(piece)
    except zlib.error as error:
        raise Damaged("member is corrupt") from error
    return b"".join(out), pos - len(unpacker.unused_data)


def salvage(raw: bytes) -> Iterator[Record | Gap]:
    """Records of an archive in order, and a gap for every run of bytes that holds none."""
    packed = MEMBER in raw[:3] or not raw.startswith(b"WARC/") and raw.find(MEMBER) >= 0
    at, lost, reason = 0, None, ""
    while at < len(raw):
        try:
            if packed:
                content, end = _inflate(raw, at)
                fields, block, used = _parse(content)
                if used != len(content):
                    raise Damaged("member holds more than a record")
            else:
                fields, block, end = _parse(raw, at)
        except Damaged as why:
            if lost is None:
                lost, reason = at, str(why)
            following = (_MEMBER_START if packed else _VERSION_LINE).search(raw, at + 1)
            at = following.start() if following else len(raw)
            continue
        if lost is not None:
            yield Gap(lost, at - lost, reason)
            lost = None
        yield Record(at, fields, block)
        at = end
    if lost is not None:
        yield Gap(lost, len(raw) - lost, reason)


def _page(reference: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", reference or "")
    return int(found[1]) if found else None


def write_archives(pages: DataFrame, folder: str, least_shared: int = 0) -> DataFrame:
    """Write `page_id`, `url` and `html` as archives under `folder`; returns one row per archive.

    Of pages with equal payloads of at least `least_shared` bytes, the one with the largest id holds the payload. The
    rows returned are computed once the result is used.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    shared = rows.where(F.length("payload") >= least_shared).groupBy("sha").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    rows = rows.join(shared.where("n > 1").select("sha", "holder"), "sha", "left")
    rows = rows.select("page_id", "url", "payload", F.coalesce("holder", "page_id").alias("holder"))

    # Taken once, so that a repeated task writes the same file.
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        name = f"{folder}/pages-{TaskContext.get().partitionId():06d}"
        held: list[bytes] = []
        size = files = 0

        def close() -> pd.DataFrame:
            path = f"{name}-{files:04d}.warc.gz"
            write_file(path, held)
            return pd.DataFrame({"archive": [path], "records": [len(held)], "n_bytes": [size]})

        for batch in batches:
            for page_id, url, payload, holder in batch.itertuples(index=False):
                held.append(member(record(page_id, url, bytes(payload), None if holder == page_id else int(holder), date)))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield close()
                    held, size, files = [], 0, files + 1
        if held:
            yield close()

    return rows.mapInPandas(write, "archive string, records long, n_bytes long")


def _read(archives: DataFrame, schema: str, rows_of) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                yield pd.DataFrame(rows_of(path, salvage(read_file(path))), columns=names, dtype=object)

    return archives.select("archive").mapInPandas(read, schema)


def _record_rows(path: str, found: Iterator[Record | Gap]) -> list[tuple]:
    return [
        (
            _page(r.fields.get("warc-record-id")),
            int(r.fields.get("x-payload-length", len(_payload(r.fields, r.payload)))),
            r.fields.get("warc-payload-digest", "").removeprefix("sha1:"),
            r.fields.get("warc-type"),
            _page(r.fields.get("warc-refers-to")),
            path,
            r.at,
        )
        for r in found
        if isinstance(r, Record)
    ]


def _gap_rows(path: str, found: Iterator[Record | Gap]) -> list[tuple]:
    return [(path, g.at, g.n_bytes, g.reason) for g in found if isinstance(g, Gap)]


def read_records(archives: DataFrame) -> DataFrame:
    """Every record that can be read from the files named in `archive`, in the columns of `RECORDS`."""
    return _read(archives, RECORDS, _record_rows)


def quarantine(archives: DataFrame) -> DataFrame:
    """Byte gaps of the files named in `archive`, in the columns of `GAPS`."""
    return _read(archives, GAPS, _gap_rows)


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in a new shared folder and read their records back."""
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    write_archives(pages, folder).write.parquet(f"{folder}/manifest")
    archives = spark.read.parquet(f"{folder}/manifest")
    return read_records(archives.repartition(spark.sparkContext.defaultParallelism * 4, "archive"))
