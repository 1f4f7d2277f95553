from obslake.llm import warc
from obslake.llm.staging import new_folder, read_file, write_file


def test_pages_come_back(spark):
    rows = [(1, "http://a/ü x", "same"), (5, None, "same"), (3, "http://b/\r\nX: y", "own ä"), (7, "u", None), (8, "u", ""), (9, "u", "WARC/1.1\r\n\r\n" * 3)]
    got = {r.page_id: r for r in warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 5: ("response", None), 3: ("response", None), 7: ("revisit", 8), 8: ("response", None), 9: ("response", None),
    }
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (got[page_id].payload_bytes, got[page_id].payload_digest) == (len(payload), warc.digest(payload))
    assert warc.archived(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def _archive(packed):
    raw = [warc.record(i, f"http://x/{i}", f"payload {i} ".encode() * 40, None, "2026-01-02T03:04:05Z") for i in range(6)]
    return [warc.member(r) for r in raw] if packed else raw


def test_damaged_archives_are_salvaged(spark):
    """The damage is made on purpose: a flipped byte, lost bytes, foreign bytes in front and a cut end."""
    for packed in (True, False):
        parts = _archive(packed)
        spoiled = bytearray(parts[1])
        spoiled[-20] ^= 0xFF
        whole = b"".join([parts[0], bytes(spoiled), parts[2], parts[3][: len(parts[3]) // 2], parts[4], parts[5][:-9]])
        found = list(warc.salvage(whole))
        records = [x.fields["warc-record-id"] for x in found if isinstance(x, warc.Record)]
        gaps = [x for x in found if isinstance(x, warc.Gap)]
        assert records == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
        assert [(g.at, g.n_bytes) for g in gaps] == [
            (len(parts[0]), len(parts[1])),
            (len(parts[0] + parts[1] + parts[2]), len(parts[3]) // 2),
            (len(whole) - len(parts[5]) + 9, len(parts[5]) - 9),
        ]
        path = f"{new_folder(spark, 'damaged')}/a.warc"
        write_file(path, [b"junk", whole])
        assert read_file(path).startswith(b"junk")
        archives = spark.createDataFrame([(path,)], "archive string")
        assert warc.read_records(archives).count() == 3 and warc.quarantine(archives).count() == 4


def test_http_records_of_every_version_are_read():
    """The records are made up; the second one is damaged on purpose."""
    for version in (b"WARC/0.17", b"WARC/0.9", b"WARC/1.0", b"WARC/1.1"):
        parts = []
        for i in range(4):
            body = f"<p>page {i}</p>\r\n\r\nmore".encode()
            block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + body
            head = f"WARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:{warc.digest(body)}\r\n"
            parts.append(version + b"\r\n" + head.encode() + f"Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n")
        assert [type(x) for x in warc.salvage(b"".join(map(warc.member, parts)))] == [warc.Record] * 4
        parts[1] = parts[1].replace(b"page 1", b"page X")
        found = list(warc.salvage(b"".join(parts)))
        assert [type(x) for x in found] == [warc.Record, warc.Gap, warc.Record, warc.Record]
        assert warc._record_rows("a", found)[0][1] == len(b"<p>page 0</p>\r\n\r\nmore")


def test_records_have_the_fields_that_every_record_needs():
    head = warc.record(1, None, b"x", 2, "2026-01-02T03:04:05Z").partition(b"\r\n\r\n")[0].decode()
    names = {line.partition(": ")[0] for line in head.split("\r\n")[1:]}
    assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names and "WARC-Date: 2026-01-02T03:04:05Z" in head
