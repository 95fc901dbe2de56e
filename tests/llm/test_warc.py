"""Archives written and read back, and the merged index against a plain sort."""

import gzip
import hashlib
import random
from base64 import b32encode
from datetime import UTC, datetime
from pathlib import Path

import pytest

from folioscope.llm import warc


def made_up_pages():
    """Invented pages with copies, repeated rows, nulls, a long page and payloads that look like records."""
    rng = random.Random(1)
    record = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html = ["<p>é 漢</p>", "", None, record, "x\r\n", "\r\n\r\n", "y\r", "z\r\n\r", "long " * 100_000]
    urls = ["http://b.example.org/x?q#f", "https://Example.org/", "http://b.example.org/x?q", None, "no scheme", "http://a.org/\r\nX: y"]
    rows = [(i, rng.choice(urls), rng.choice(html), datetime(2024, 1, rng.randint(1, 28), tzinfo=UTC)) for i in range(80)]
    return rows + [rows[79], rows[3], (None, urls[0], "only here", None), (None, urls[0], "x\r\n", None), (500, urls[1], "single", None)]


@pytest.mark.parametrize("least", [0, 5])
def test_archives_return_what_was_written(spark, tmp_path, monkeypatch, least):
    monkeypatch.setattr(warc, "RUN_ROWS", 7)
    monkeypatch.setattr(warc, "RANGE_ROWS", 20)
    rows = made_up_pages()
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, captured_at timestamp, digest int")
    path = str(tmp_path / "archives")
    warc.write_archives(pages.repartition(4), path, least)
    found = warc.capture_histories(warc.capture_runs(spark, path)).collect()

    latest = {}
    for page, _, html, _ in rows:
        if page is not None:
            latest[html or ""] = max(page, latest.get(html or "", 0))
    want = []
    for page, url, html, _ in rows:
        data = (html or "").encode()
        refers = latest.get(html or "") if page is not None and len(data) >= least else None
        refers = refers if refers != page else None
        want.append((page, url and url.replace("\r\n", "%0D%0A"), len(data), b32encode(hashlib.sha1(data).digest()).decode(),
                     "response" if refers is None else "revisit", refers))
    columns = ("page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted(want, key=str)
    order = [warc.capture_order((r["url_key"], r["captured_at"], r["page_id"])) for r in found]
    assert order == sorted(order)
    dates = {r[0]: r[3] for r in rows if r[3]}
    assert all(r["captured_at"].timestamp() == dates[r["page_id"]].timestamp() for r in found if r["page_id"] in dates)
    for row in found:  # the index leads to each record
        data = gzip.decompress((Path(path) / row["archive"]).read_bytes())
        assert data[row["record_offset"]:].startswith(f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode())


def test_no_pages_give_no_captures(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert warc.capture_histories(warc.capture_runs(spark, str(tmp_path / "none"))).count() == 0


@pytest.mark.parametrize("runs", [1, 2, 3, 7, 16])
def test_loser_tree_sorts(runs):
    rng = random.Random(runs)
    parts = [sorted((rng.randint(0, 9),) for _ in range(rng.randint(1, 12))) for _ in range(runs)]
    keys = [k for part in parts for k in part]
    starts = [sum(map(len, parts[:i])) for i in range(runs)]
    assert [keys[i] for i in warc.merge_runs(keys, starts)] == sorted(keys)


def test_url_keys_sort_by_domain():
    assert warc.url_key("http://a.Example.org/X?q=1#part") == "org,example,a)/X?q=1"
    assert warc.url_key("https://example.org") == "org,example)"
    assert warc.url_key(None) == ")"
