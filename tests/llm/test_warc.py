"""Pages written to archives come back as they were, byte for byte."""

from __future__ import annotations

import hashlib
import io
import random

from ridepulse.llm import warc


def test_archives_round_trip(spark, tmp_path):
    rng = random.Random(2)
    page = lambda n: "<html>" + " ".join(rng.choice(["<p>", "</p>", "wörd", "text", "link"]) for _ in range(n))
    shared = page(600)
    html = [None, "", "short", "short", shared, shared, shared, *(page(rng.randrange(1, 900)) for _ in range(80))]
    rows = [(i, f"http://example.com/{i}" if i % 7 else None, h) for i, h in enumerate(html)] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    pages.repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    last: dict[str, int] = {}
    for i, _, h in rows[:-1]:
        if len((h or "").encode()) >= 1000:
            last[h] = max(i, last.get(h, 0))
    for i, _, h in rows:
        raw = (h or "").encode()
        to = last.get(h) if last.get(h) != i else None
        assert got[i] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if to else "response", to)
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_records_are_frames_behind_a_dictionary():
    records = [warc.record(i, "http://example.com\n", b"payload %d " % i * 50, "d", None) for i in range(300)]
    for some in (records, records[:1]):
        raw = b"".join(warc.compress(iter(some)))
        assert raw[:4] == (0x184D2A5D).to_bytes(4, "little")
        back = list(warc.read_archive(io.BytesIO(raw)))
        assert [b for _, b in back] == [warc.parse(r)[1] for r in some]


def test_records_have_the_fields_that_readers_need(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://example.com/{i}", "<p>same page</p>" * 100) for i in range(3)] + [(None, None, "x"), (None, None, "x")],
                                  "page_id long, url string, html string")
    records = []
    for archive in warc.write_archives(pages.repartition(2), f"file://{tmp_path}/pages"):
        with open(archive.removeprefix("file://"), "rb") as stream:
            records += warc.read_archive(stream)
    ids = {fields["WARC-Record-ID"] for fields, _ in records}
    assert len(ids) == 5 and all({"WARC-Type", "WARC-Date", "Content-Length", "Content-Type"} <= set(fields) for fields, _ in records)
    revisits = [fields for fields, _ in records if fields["WARC-Type"] == "revisit"]
    assert len(revisits) == 2 and all(f["WARC-Refers-To"] in ids and f["WARC-Profile"] == warc.SAME_PAYLOAD for f in revisits)
    assert all(block.startswith(b"HTTP/1.1 200 OK") for fields, block in records if fields["WARC-Type"] == "response")
