"""Very long texts and URLs, and results that do not depend on how lists are divided."""

import os
import time

import numpy as np
import pytest

from peerscore.llm import decontaminate, line_quality, quality_classifier, token_rollup, url_filter


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as file:
        return token_rollup.TokenCounter(file.read())


def test_long_white_space_is_counted(counter, monkeypatch):
    for blank in ("\n", " ", "　"):
        piece = len(counter.blank.encode_ordinary(blank * 999_999))
        assert counter.count(f"a{blank * 1_000_000}b") == piece + counter.count("a") + counter.count(f"{blank}b")
        assert counter.count("a" + blank * 999_999) == piece + 1
    monkeypatch.setattr(token_rollup, "LONG_RUN", token_rollup.re.compile(token_rollup.LONG_RUN.pattern.replace("10000", "3")))
    rng = np.random.default_rng(0)
    for _ in range(500):
        text = "".join(rng.choice(list("ab1!' \n\t \x1c"), 60, p=[0.1, 0.05, 0.05, 0.05, 0.05, 0.3, 0.2, 0.1, 0.05, 0.05]))
        assert counter.count(text) == len(counter.encoding.encode_ordinary(text)), repr(text)


def test_token_counts_of_a_table(spark, docs, tokenizer_dir, counter):
    rows = token_rollup.count_tokens(docs, os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "v1").collect()
    expected = [(r.doc_id, r.source, r.lang, "v1", len(counter.encoding.encode_ordinary(r.text or ""))) for r in docs.collect()]
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_url_rules_equal_a_plain_loop():
    rng = np.random.default_rng(1)

    def some(letters, most):
        return "".join(rng.choice(list(letters), rng.integers(0, most)))

    rules = [(".".join(some("ab", 3) or "a" for _ in range(rng.integers(1, 4))), "/" + some("ab/", 6), str(rng.choice(["allow", "block"]))) for _ in range(300)]
    trie = url_filter.RuleTrie(rules)
    for _ in range(3000):
        host, path = ".".join(some("ab", 3) or "b" for _ in range(rng.integers(1, 5))), "/" + some("ab/", 9)
        fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        assert trie.find(host, path) == max(fits, default=None)


def test_a_long_path_takes_little_time():
    trie = url_filter.RuleTrie([("org", "/", "allow"), ("org", "/aaa", "block"), ("org", "/a/b", "block")])
    start = time.perf_counter()
    assert trie.find("x.org", "/" + "a" * 1_000_000)[3] == "block"
    assert time.perf_counter() - start < 0.5


def test_leaks_are_scored_alike_in_one_index_or_several(spark, monkeypatch):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choice(words, 25)), " ".join(rng.choice(words, 6))) for i in range(40)]
    texts = [(i, f"before {q} {a} after") for i, q, a in items[::3]]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, question string, answer string")

    def found():
        rows = decontaminate.with_leaks(docs, table).collect()
        return sorted((r.doc_id, x.item, round(x.score, 9), x.overlap) for r in rows for x in r.leaks)

    once = found()
    monkeypatch.setattr(decontaminate, "INDEX_ITEMS", 10)
    assert [(i, item) for i, item, *_ in once] == [(i, i) for i, _ in texts]
    assert once == found()


JUNK = [b"BUY!! NOW!! CHEAP!!", b"a | b | c | d |", b"win### 777$$$ &&&"]


def test_a_junk_line_in_a_good_text_is_marked():
    # Made-up texts: good ones of plain sentences, bad ones of junk lines.
    rng = np.random.default_rng(3)
    plain = [b"The cat sat on the old mat.", b"It was a long day, and everybody slept.", b"Then they went home again."]
    good = [[plain[i] + b" %d" % n for i in rng.integers(0, 3, n)] for n in range(2, 40)]
    bad = [[JUNK[i] for i in rng.integers(0, 3, n)] for n in range(1, 20)]
    labeller = line_quality.fit_labeller([(line_quality.line_features(x)[0], y) for y, xs in ((1, good), (0, bad)) for x in xs])
    for lines in good:
        at = int(rng.integers(len(lines)))
        labels = labeller.label(line_quality.line_features([*lines[:at], JUNK[at % 3], *lines[at:]])[0])
        assert not labels[at] and labels.sum() == len(lines)


def test_repeated_ids_do_not_enlarge_the_samples(spark, monkeypatch):
    rows = [(i % 4, f"text number {n} of this one\n" * 3000) for n, i in enumerate(range(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4)], "doc_id long, quality int")
    sizes = []
    monkeypatch.setattr(line_quality, "fit_labeller", lambda texts: sizes.append([len(f) for f, _ in texts]))
    monkeypatch.setattr(quality_classifier, "fit_hinge", lambda grams, *_: sizes.append([1] * len(grams)))
    line_quality.train_labeller(docs, labels)
    quality_classifier.train(docs, labels)
    assert len(sizes[0]) == len(sizes[1]) == 4 and max(sizes[0]) <= 64 * line_quality.LINE_RUNS
