"""Archives and URL verdicts for pages with odd rows."""

import hashlib

import numpy as np
import pytest

from peerscore.llm import url_filter, warc
from peerscore.llm.elias_fano import EliasFano, PairTrie


@pytest.fixture(scope="module")
def pages(spark):
    """Pages made up for the test."""
    big = "<p>" + "text " * 300
    rows = [
        (1, "https://a.example.org/x", big),
        (2, "HTTP://A.Example.ORG/es/1?q", big),
        (3, "no scheme", "small"),
        (4, None, "small"),
        (5, "http://example.org/en/12\r\nX: y", None),
        (None, "http://example.com/de/", big),
        (7, "http://example.org", "é\r\n\r\n" * 600),
        (7, "http://xexample.org/es/", "other"),
        (8, "ftp://org//", ""),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)


@pytest.mark.parametrize("copies", [1, 30])
def test_archives_hold_every_page(spark, pages, copies, tmp_path):
    from pyspark.sql import functions as F

    rows = pages.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn("page_id", F.col("page_id") + 10 * F.col("n"))
    expected, last = [], {}
    for r in rows.collect():
        data = (r.html or "").encode()
        last[data] = max(last.get(data, -1), -1 if r.page_id is None else r.page_id)
    for r in rows.collect():
        data = (r.html or "").encode()
        to = last[data] if len(data) >= 1000 and r.page_id is not None and r.page_id < last[data] else None
        digest = hashlib.sha1(data).hexdigest()
        expected.append((r.page_id, len(data), digest, "response" if to is None else "revisit", to, None if to else data))
    found = warc.read_archives(warc.write_archives(rows.drop("n"), str(tmp_path / "archives")), payloads=True)
    found = found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()
    assert sorted(((*r[:5], None if r[5] is None else bytes(r[5])) for r in found), key=repr) == sorted(expected, key=repr)


def test_no_pages_no_archives(pages):
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_longest_rule_decides(spark, pages):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "", "block"), ("com", "", "allow"), (None, "/", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = {(r.page_id, r.url): (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, table).join(pages.select("page_id", "url"), ["page_id", "url"]).collect()}
    by_id = {k[0]: v for k, v in found.items() if k[0] != 7}
    assert by_id[1] == ("a.example.org", "/x", "org/", "allow")
    assert by_id[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert by_id[3] == ("", "", None, "allow")
    assert by_id[5][2:] == ("example.org/en/1", "block")
    assert found[7, "http://example.org"] == ("example.org", "", None, "allow")
    assert found[7, "http://xexample.org/es/"][2:] == ("org/", "allow")
    assert {r.verdict for r in url_filter.judge_urls(pages.filter("page_id IS NULL"), table).collect()} == {"block"}
    assert {r.verdict for r in url_filter.judge_urls(pages, table.limit(0), "block").collect()} == {"block"}


def test_verdicts_are_alike_with_one_trie_or_several(spark, pages, monkeypatch):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "", "allow"), ("com", "", "block")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    once = url_filter.judge_urls(pages, table).collect()
    monkeypatch.setattr(url_filter, "TRIE_RULES", 1)
    assert sorted(url_filter.judge_urls(pages, table).collect(), key=repr) == sorted(once, key=repr)


@pytest.mark.parametrize("n,most", [(0, 5), (1, 1), (5, 3), (1000, 50), (3000, 10**12)])
def test_elias_fano_finds_what_a_sorted_array_finds(n, most):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, most, n))
    coded = EliasFano(values)
    if n:
        assert (coded.get(np.arange(n)) == values).all()
        asked = rng.integers(0, most + 5, 500)
        assert (coded.find(asked) == np.searchsorted(values, asked)).all()


def test_pair_trie_finds_stored_pairs_only():
    rng = np.random.default_rng(1)
    pairs = np.unique(rng.integers(0, 90, (900, 2)), axis=0)
    trie = PairTrie(pairs[:, 0], pairs[:, 1], np.arange(len(pairs)).astype(np.uint16))
    place = {tuple(p): i for i, p in enumerate(pairs.tolist())}
    asked = rng.integers(0, 95, (3000, 2))
    assert trie.find(asked[:, 0], asked[:, 1]).tolist() == [place.get(tuple(p), -1) for p in asked.tolist()]
