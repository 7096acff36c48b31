"""Web archives: exact round trips, revisits of equal payloads, and refusal of damaged records."""

from __future__ import annotations

import io
import struct

import pytest
import zstandard

from slotwise.llm import warc
from slotwise.session import new_run_dir

PAGES = [(1, "http://a.org/x", "<p>é</p>"), (2, "http://a.org/ y\n", "<p>é</p>"), (3, None, None), (4, "u", ""), (5, "u", "z" * 200_000),
         (5, "u", "z" * 200_000), (None, "v", "<p>é</p>"), (6, "w", "single\r\n\r\npage")]


def test_round_trip(spark):
    folder = new_run_dir(spark, "archives")
    names = warc.write_archives(spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2), folder)
    rows = {(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in warc.read_archives(spark, folder, names).collect()}
    size = lambda page: next(len((h or "").encode()) for p, _, h in PAGES if p == page)
    sha = lambda page: next(warc.digest((h or "").encode()) for p, _, h in PAGES if p == page)
    want = {(1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None),
            (None, "revisit", 2), (6, "response", None)}
    assert rows == {(*w, size(w[0]), sha(w[0])) for w in want}


def test_archive_of_no_pages(spark):
    folder = new_run_dir(spark, "archives")
    names = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder, names).count() == 0


def test_damage_is_found():
    payload = b"<p>some text</p>"
    data = warc.format_record(warc.Record(1, "u", "response", None, warc.digest(payload), len(payload), payload), "2025-01-01T00:00:00Z")
    assert warc.parse_record(data).payload == payload
    for bad in (data.replace(b"some", b"same"), data[:-1], data.replace(b"WARC/1.1", b"WARC/9"), data.replace(b"WARC-Date", b"WARC-Day"),
                data.replace(b"text<", b"text <")):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    samples = [b"<p>text %d and some more words</p>" % i * 20 for i in range(300)]
    dictionary = warc.train_dictionary(samples)
    assert dictionary
    out = io.BytesIO()
    warc.write_archive(out, iter(samples), dictionary)
    assert list(warc.read_archive(io.BytesIO(out.getvalue()))) == samples
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(out.getvalue()[:-3])))
    # Archives made elsewhere may hold their dictionary compressed.
    size = 8 + len(dictionary.as_bytes())
    small = zstandard.compress(dictionary.as_bytes())
    head = lambda content: struct.pack("<II", warc.DICTIONARY_MAGIC, len(content)) + content
    assert list(warc.read_archive(io.BytesIO(head(small) + out.getvalue()[size:]))) == samples
    with pytest.raises(ValueError):
        list(warc.read_archive(io.BytesIO(head(small[:-9]) + out.getvalue()[size:])))
