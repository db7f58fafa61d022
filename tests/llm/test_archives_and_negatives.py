"""Web archives as an exact round trip, hard negatives against brute force, on small rows made up here."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from datataller.llm import hard_negatives, warc
from datataller.session import fresh_path

PAGES = "page_id long, url string, html string, payload string, first long"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "own", 0) for i, url, html in rows], PAGES)


def test_archive_round_trip(spark):
    long = "".join(random.Random(3).choices("abcdefgh ñ😀\r\n", k=200_000))
    rows = [(5, "http://a.example/x?a=1&b=ü", "<p>one</p>"), (3, "http://a.example/with space\r\nX: y", "<p>one</p>"),
            (9, None, "<p>one</p>"), (7, "", None), (8, "http://b.example", ""), (2, "u", long), (None, "v", "<p>one</p>"),
            (None, "w", "only here"), (3, "http://a.example/with space\r\nX: y", "<p>one</p>"), (1 << 60, "z", "\r\n\r\n")]
    rows += [(100 + i, f"http://c.example/{i}", f"page {i} " * 50) for i in range(300)]
    folders = []
    for parts in (1, 5):
        folders.append(fresh_path(spark, "archive-test"))
        files = warc.write_warc(pages(spark, rows).repartition(parts), folders[-1], shard_bytes=50_000, file_bytes=2_000)
        assert files.count() > 5
    found = warc.read_warc(spark, folders[0]).collect()

    smallest = {}
    for page_id, _, html in rows:
        if page_id is not None:
            smallest[html or ""] = min(page_id, smallest.get(html or "", page_id))
    expected = []
    for page_id, url, html in rows:
        data = (html or "").encode()
        revisit = (html or "") in smallest and page_id != smallest[html or ""]
        url = url and url.replace(" ", "%20").replace("\r\n", "%0D%0A")
        expected.append((page_id, url, "revisit" if revisit else "response", smallest[html or ""] if revisit else None,
                         len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), None if revisit else data))
    assert sorted(map(repr, expected)) == sorted(
        repr((r.page_id, r.url, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest,
              None if r.payload is None else bytes(r.payload))) for r in found)

    # Other partitions of the input, same files; no temporary one is left.
    contents = [{p.name: p.read_bytes() for p in Path(folder.removeprefix("file://")).iterdir() if p.is_file()}
                for folder in folders]
    assert contents[0] == contents[1]
    assert all(name.startswith("pages-") for name in contents[0] if not name.endswith(".crc"))
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in contents[0].values())


def test_small_payloads_are_no_revisits_and_damage_is_noticed(spark):
    folder = fresh_path(spark, "archive-test")
    warc.write_warc(pages(spark, [(1, "a", "x"), (2, "b", "x"), (3, "c", "long enough"), (4, "d", "long enough")]),
                    folder, least_revisit=5)
    found = {r.page_id: r.record_type for r in warc.read_warc(spark, folder, with_payload=False).collect()}
    assert found == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    record = warc.warc_record(1, "a", b"payload", None, False, "2000-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc.read_record(record.replace(b"payload\r", b"changed\r"))


def test_archive_of_no_pages(spark):
    folder = fresh_path(spark, "archive-test")
    assert warc.write_warc(pages(spark, []), folder).collect() == []
    assert warc.read_warc(spark, folder).collect() == []


def negatives_by_hand(rows, step, positives=5, negatives=3):
    rows = {i: (label, vector) for i, label, vector in rows}
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % step:
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, other)), i) for i, (_, other) in rows.items())
        same = [(s, i) for s, i in scores if rows[i][0] == label and i != anchor][:positives]
        for score, positive in same:
            fitting = [(s, i) for s, i in scores if rows[i][0] != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fitting[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("tree", [1024, 7])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, tree):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TREE", tree)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PASS", 20 if tree == 7 else 8192)
    rng = random.Random(tree)
    centres = [[rng.gauss(0, 40) for _ in range(8)] for _ in range(4)]
    rows = [(i, i % 3, [float(round(c + rng.gauss(0, 25))) for c in centres[i % 4]]) for i in range(600)]
    rows += [(1000 + i, i % 2, rows[4][2]) for i in range(150)]  # one very common vector
    rows += [(2000, 5, [1.0] * 8), (2005, 0, [0.0] * 8), (2010, 1, [3.0, 4.0]), (2011, 1, [])]
    bad = [(3000, None, [1.0]), (3001, 1, None), (3002, 1, [1.0, None]), (3003, 1, [float("nan")]),
           (3004, 1, [float("inf")]), (None, 1, [1.0]), (rows[0][0], 9, [99.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows + bad], "vec_id long, label int, vector array<double>, place int")
    found = hard_negatives.mine_hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0)
    expected = negatives_by_hand(rows, 5)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, label int, vector array<double>")
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect() == []
