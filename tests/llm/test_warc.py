"""Archives: exact round trip, equal bytes on a second run, files rolled by size."""

import random

from foldframe.llm import warc


def made_up_pages():
    rng = random.Random(6)
    rows = [(i, f"http://made.up/{i % 7}", rng.choice([None, "", "é\r\n\r\n𝒳", "same page " * 50, f"page {i} " * rng.randint(1, 400)]), 0) for i in range(300)]
    return rows + [(5, "http://made.up/5", "second payload of page 5", 1), (299, rows[299][1], rows[299][2], 1), (None, None, "same page " * 50, 0), (400, "a b\nc", "x" * 500_000, 0)]


def test_round_trip(spark, tmp_path):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, refers_to int").repartition(4)
    sums = []
    for run in ("one", "two"):
        manifest = warc.write_archives(pages, f"{tmp_path}/{run}", file_bytes=5000).collect()
        sums.append(sorted((m.file, m.sha1) for m in manifest))
        assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 8
    assert sums[0] == sums[1]
    got = warc.read_archives(spark, f"{tmp_path}/one").collect()
    assert len(got) == len(rows)
    payload = {(r.page_id, r.payload_digest): r.payload for r in got if r.record_type == "response"}
    whole = [(r.page_id, payload[r.page_id if r.refers_to is None else r.refers_to, r.payload_digest]) for r in got]
    assert sorted((str(i), bytes(p)) for i, p in whole) == sorted((str(i), (h or "").encode()) for i, _, h, _ in rows)
    first = {}
    for i, _, html, _ in rows:
        if i is not None:
            first[html or ""] = min(i, first.get(html or "", i))
    text = {warc.digest((h or "").encode()): h or "" for _, _, h, _ in rows}
    for r in got:
        same = None if r.page_id is None or first[text[r.payload_digest]] == r.page_id else first[text[r.payload_digest]]
        assert (r.refers_to, r.record_type) == (same, "response" if same is None else "revisit")
        assert r.payload_bytes == len(text[r.payload_digest].encode())


def test_large_ids_stay_exact(spark, tmp_path):
    ids = [1 << 60, (1 << 60) + 1, (1 << 60) + 2, None]
    pages = spark.createDataFrame([(i, "http://made.up", "same page") for i in ids], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "big"))
    got = {(r.page_id, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "big")).collect()}
    assert got == {(1 << 60, None), (None, None), ((1 << 60) + 1, 1 << 60), ((1 << 60) + 2, 1 << 60)}


def test_many_pages_give_the_same_files_however_they_are_stored(spark, tmp_path):
    pages = spark.range(100_000).selectExpr("id * 7 AS page_id", "'http://made.up' AS url", "concat('page ', id % 90000) AS html")
    sums = []
    for parts in (3, 11):
        manifest = warc.write_archives(pages.repartition(parts), f"{tmp_path}/{parts}").collect()
        sums.append(sorted((m.file, m.records, m.sha1) for m in manifest))
    assert sums[0] == sums[1] and len(sums[0]) == 8
    assert max(records for _, records, _ in sums[0]) < 20_000


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(pages, f"{tmp_path}/none").collect() == []
    assert warc.read_archives(spark, f"{tmp_path}/none").collect() == []
