"""Periodic runs, WARC archives and hard negatives on small rows, against plain versions."""

import base64
import glob
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import archives
from tillroll.llm.archives import archive_records, capture_histories, merge_runs, write_archives
from tillroll.llm.negatives import mine_hard_negatives
from tillroll.llm.periods import collapse_runs


def plain_runs(words, min_exponent, min_words):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(min_words, min_exponent * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [word for i, word in enumerate(words) if i not in dropped]


@pytest.mark.parametrize("min_exponent,min_words", [(2, 2), (4, 6), (3, 10)])
def test_runs_equal_a_direct_search(spark, min_exponent, min_words):
    # Made-up texts of few words, with loops.
    rng = random.Random(min_exponent)
    texts = []
    for i in range(150):
        words = rng.choices("a b é ab".split()[: rng.randint(1, 4)], k=rng.randint(0, 60))
        loop = rng.choices("a b c dd ee".split(), k=rng.randint(1, 9))
        words += (loop * 12)[: rng.randint(0, 12 * len(loop))] + rng.choices("a b".split(), k=rng.randint(0, 9))
        texts.append(rng.choice([" ", "\n\t", "  "]).join(words))
    texts += [None, "", "  ", "one", "x " * 5000, "a b c " * 3000 + "d", " ".join(map(str, range(4000))), texts[5], texts[5]]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = collapse_runs(frame, min_exponent, min_words).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        if len(words) > 1000:
            continue
        runs = plain_runs(words, min_exponent, min_words)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), runs)
        assert row.text.split() == plain_collapse(words, runs)
    long = {row.doc_id: row for row in found if row.n_words > 1000}
    assert [[tuple(run) for run in long[i].runs] for i in sorted(long)] == [[(0, 5000, 1)], [(0, 9000, 3)], []]
    assert long[155].text == "a b c d"
    assert collapse_runs(frame.limit(0)).count() == 0


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_give_back_every_page(spark, tmp_path, monkeypatch):
    # Made-up pages; one holds the marks of a record itself.
    htmls = ["<p>ä</p>", "", None, "WARC/1.1\r\nContent-Length: 9\r\n\r\n<p>", "x" * 100_000, "<p>b</p>\n\n"]
    urls = ["http://a.org/1", "https://B.a.org/x?y#z", None, "no scheme", "http://a.org/1\r\nWARC-Type: x", "http://é.org/ü"]
    rng = random.Random(2)
    rows = [(i, rng.choice(urls), rng.choice(htmls), "z") for i in range(300)]
    pages = spark.createDataFrame([*rows, rows[7], (None, "u", "<p>ä</p>", "z")], "page_id long, url string, html string, refers_to string")
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 40)
    monkeypatch.setattr(archives, "SAMPLED_STEP", 4)
    monkeypatch.setattr(archives, "ARCHIVE_BYTES", 400_000)
    folder = str(tmp_path / "archives")
    write_archives(pages.repartition(5), folder)
    found = capture_histories(spark, folder).orderBy("range", "place").collect()
    first = {}
    for page_id, _, html, _ in rows:
        first.setdefault(html or "", page_id)
    expected = []
    for page_id, _, html, _ in [*rows, rows[7]]:
        source = first[html or ""]
        again = source != page_id
        expected.append((page_id, len((html or "").encode()), digest(html), "revisit" if again else "response", source if again else None))
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(tuple(r[f] for f in fields) for r in found if r.page_id is not None) == sorted(expected)
    assert [r.record_type for r in found if r.page_id is None] == ["response"]
    keys = [(r.url_key, r.captured_at, r.archive, r.offset) for r in found]
    assert keys == sorted(keys) and len({r.range for r in found}) > 3
    assert "org,a,b)/x?y#z" in {r.url_key for r in found}

    payloads = {}
    for path in glob.glob(f"{folder}/part-*"):
        with open(path, "rb") as file:
            for headers, _, payload, _, _ in archive_records(file.read()):
                if headers["warc-type"] == "response":
                    payloads[headers["warc-record-id"]] = payload.decode()
    assert {payloads[f"<urn:page:{i}>"] for i in first.values()} == {html or "" for html in htmls}


def test_small_payloads_are_stored_each_time_and_damage_is_found(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://a.org", "<p>") for i in range(3)], "page_id long, url string, html string")
    folder = str(tmp_path / "small")
    write_archives(pages.coalesce(1), folder, min_bytes=4)
    assert {r.record_type for r in capture_histories(spark, folder).collect()} == {"response"}
    [path] = glob.glob(f"{folder}/part-*")
    with open(path, "rb") as file:
        content = file.read()
    with pytest.raises(ValueError, match="damaged"):
        archives.read_run("made-up", content.replace(b"<p>", b"<q>", 1))
    none = str(tmp_path / "none")
    write_archives(pages.limit(0), none)
    assert capture_histories(spark, none).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for count in [*range(9), 40]:
        runs = [
            sorted(({"url_key": rng.choice("abc"), "captured_at": "", "archive": str(i), "offset": rng.randint(0, 9)} for _ in range(rng.randint(0, 6))), key=archives._place)
            for i in range(count)
        ]
        assert list(map(archives._place, merge_runs(runs))) == sorted(archives._place(c) for run in runs for c in run)


def plain_negatives(vectors, every):
    usable = {}
    for vec_id, vector, label in vectors:
        if label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            usable[vec_id] = (np.floor(256 * np.array(vector)).astype(int), label)
    found = []
    for anchor, (query, label) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-int(v @ query), i) for i, (v, _) in usable.items() if i != anchor)
        for positive_score, positive in [s for s in scores if usable[s[1]][1] == label][:5]:
            hard = [s for s in scores if usable[s[1]][1] != label and 80 * -positive_score <= 100 * -s[0] <= 100 * -positive_score]
            found += [(anchor, positive, rank, i, -positive_score, -s) for rank, (s, i) in enumerate(hard[:5], start=1)]
    return sorted(found)


def test_hard_negatives_equal_a_direct_search(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 9))
    rows = centres[rng.integers(0, 12, 500)] + rng.normal(size=(500, 9)) * 0.4
    rows[50:90] = rows[50]
    vectors = [(i, row.tolist(), int(rng.integers(0, 4))) for i, row in enumerate(rows)]
    vectors += [(1000, None, 1), (1010, [1.0] * 8 + [None], 1), (1020, [float("nan")] * 9, 2), (1030, [1.0] * 9, None), (1040, [0.0] * 9, 1)]
    monkeypatch.setattr("tillroll.llm.negatives.VECTOR_BLOCK", 150)
    monkeypatch.setattr("tillroll.llm.negatives.ANCHOR_BLOCK", 20)
    monkeypatch.setattr("tillroll.llm.negatives.SCORED_AT_ONCE", 10)
    frame = spark.createDataFrame([(*v, 0) for v in vectors], "vec_id long, embedding array<double>, label int, rank int")
    found = mine_hard_negatives(frame, "vec_id % 10 = 0")
    assert sorted(tuple(r) for r in found.collect()) == plain_negatives(vectors, 10)
    assert mine_hard_negatives(frame.limit(0), "true").count() == 0
    assert mine_hard_negatives(frame, "false").count() == 0
    assert mine_hard_negatives(frame.where(F.col("vec_id") == 10), "true").count() == 0
