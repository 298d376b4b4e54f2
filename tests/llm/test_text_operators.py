"""Corpus operators against plain brute-force versions, on odd rows and empty tables."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from peerscore.llm import bpe, decontaminate, line_dedup, line_quality, ngram_lm, quality_classifier, simhash, token_rollup


def plain(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_token_round_trip_equals_the_library(spark, docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    expected, digests = [], []
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((row.doc_id, ids, text))
        hashes = [hashlib.sha256(x).hexdigest() for x in (np.array(ids, "<u4").tobytes(), text.encode())]
        digests.append((row.doc_id, len(ids), *hashes))
    assert plain(bpe.round_trip(docs, path).collect()) == plain(expected)
    assert plain(bpe.digests(docs, path).collect()) == plain(digests)
    assert plain(bpe.decode(bpe.encode(docs, path), path).collect()) == plain(expected)
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_quality_measures_match_a_plain_count(docs):
    def expected(text):
        data = (text or "").encode()
        words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(len(w.decode()) for w in words), symbols, len(lines) - len(set(lines)), len(covered)

    labeller = line_quality.fit_labeller([])
    found = line_quality.quality(docs, labeller).select("doc_id", "text", "quality.*").collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row[2:7]) == expected(row.text)
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (not row.base_failed)  # without labels every line is content


@pytest.mark.parametrize("words", ["a b c d e f g h " * 3, "a b c d e f g h i", "x " * 40, "a b c d e f g h z a b c d e f g h"])
def test_repeated_windows(words):
    words = words.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    assert line_quality.repeated_words(words) == len(covered)


def test_line_labels_follow_all_lines_together():
    rng = np.random.default_rng(0)
    labeller = line_quality.LineLabeller(rng.normal(size=(2, line_quality.N_FEATURES)), rng.normal(size=(2, 2)))
    features = rng.integers(0, line_quality.N_FEATURES, (7, 8))

    def score(labels):
        own = sum(labeller.weights[y, f].sum() for y, f in zip(labels, features, strict=True))
        return own + sum(labeller.moves[a, b] for a, b in zip(labels, labels[1:], strict=False))

    every = [tuple(n >> i & 1 for i in range(7)) for n in range(128)]
    assert tuple(labeller.label(features).astype(int)) == max(every, key=score)


def test_line_labeller_learns_junk():
    good = [line_quality.line_features([b"This is a plain sentence about cats and dogs."] * n)[0] for n in range(1, 9)]
    bad = [line_quality.line_features([b"Buy### now$$$ cheap%%% pills&&&", b"a | b | c | d |"] * n)[0] for n in range(1, 9)]
    labeller = line_quality.fit_labeller([(f, 1) for f in good] + [(f, 0) for f in bad])
    assert all(labeller.label(f).all() for f in good) and not any(labeller.label(f).any() for f in bad)


def test_spread_lines_go_but_for_the_first(docs):
    rows = docs.collect()
    sites, first = defaultdict(set), {}
    for row in rows:
        for line in {x for x in (row.text or "").split("\n") if x.encode().strip()}:
            sites[line] |= {row.source} - {None}
            first[line] = min(first.get(line, np.inf), np.inf if row.doc_id is None else row.doc_id)
    expected = []
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if len(sites[x]) < 5 or first[x] == row.doc_id]
        expected.append((row.doc_id, None if row.text is None else "\n".join(kept), row.fp, row.t1, len(lines) - len(kept)))
    found = line_dedup.drop_spread_lines(docs)
    assert found.columns == [*docs.columns, "removed_lines"]
    assert plain(found.select("doc_id", "text", "fp", "t1", "removed_lines").collect()) == plain(expected)
    assert line_dedup.drop_spread_lines(docs.limit(0)).count() == 0


def test_masks_cover_every_pair_of_bits():
    for radius in (1, 2):
        masks = simhash.covering_masks(radius)
        for i in range(64):
            for j in range(64) if radius == 2 else [i]:
                assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_near_links_join_all_pairs_within_the_radius(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 2**63, 20, np.uint64)]
    prints = {b ^ sum({1 << int(i) for i in rng.integers(0, 64, rng.integers(0, 4))}) for b in base for _ in range(12)} | {0, 3, 2**64 - 1}
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 2:
                group[max(root(a), root(b))] = min(root(a), root(b))
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    edges = simhash.near_links(spark.createDataFrame(signed, "fp long"), 2)
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in edges.collect())
    found = {r.a % 2**64: r.root % 2**64 for r in simhash.components(edges).collect()}
    same = defaultdict(set)
    for p in prints:
        same[found.get(p, p)].add(p)
    expected = defaultdict(set)
    for p in prints:
        expected[root(p)].add(p)
    assert sorted(map(sorted, same.values())) == sorted(map(sorted, expected.values()))


def test_one_text_of_each_class_stays(docs):
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    of = {r.doc_id: r.component_id for r in found.collect() if r.doc_id not in (None, 2)}
    assert of[1] == 1 and of[3] == of[4] == of[5] == 3
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns
    classes = {(r.component_id, r.fingerprint if r.component_id is None else "") for r in found.collect()}
    assert kept.count() == len(classes)
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_leaks_match_a_plain_search(spark, docs):
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(words[i : i + 12 + i]), "the answer is " + str(i)) for i in range(12)]
    items += [(100, "one two", ""), (101, None, None), (None, "w1 w2", "x"), (102, "All rights", "reserved."), (100, "Tail5 word6", None)]
    held = [(50 + i, " ".join(["noise"] * (7 * i) + [q.upper(), a] + words[:5]), None, None) for i, q, a in items[:12]]
    held += [(80, " ".join(words[3:18]) + " the wrong answer", None, None)]
    texts = docs.select("doc_id", "text", "lang", "source").union(spark.createDataFrame(held, "doc_id long, text string, lang string, source string"))
    expected = set()
    for row in texts.collect():
        text = b" %s " % b" ".join((row.text or "").encode().lower().split())
        for number, q, a in items:
            parts = decontaminate.shingles(f"{q or ''} {a or ''}".encode().lower().split(), 5)
            if number is not None and parts and sum(b" %s " % p in text for p in parts) >= 0.8 * len(parts):
                expected.add((row.doc_id, number))
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = decontaminate.with_leaks(texts, table)
    assert {(r.doc_id, x.item) for r in found.collect() for x in r.leaks} == expected
    assert decontaminate.with_leaks(texts, table.limit(0)).filter("size(leaks) > 0").count() == 0


def test_items_with_inserted_words_are_found_wherever_they_stand():
    item = [b"i%d" % i for i in range(40)]
    index = decontaminate.ItemIndex([(1, b" ".join(item[:30]), b" ".join(item[30:]))], 0.8, 5)
    for before in range(80):
        words = [b"noise"] * before + item[:28] + [b"inserted"] * 12 + item[28:] + [b"noise"] * 80
        assert [x[0] for x in index.leaks(b" ".join(words))] == [1], before


def test_short_items_are_found_with_a_label_before_the_answer():
    question, answer = b"q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11", b"a1 a2 a3 a4 a5"
    index = decontaminate.ItemIndex([(1, question, answer), (2, b"Which one is it?", b"Neither")], 0.8, 5)
    for before in range(40):
        noise = b"noise " * before
        assert [x[0] for x in index.leaks(noise + question + b" Answer: " + answer + b" noise" * 40)] == [1], before
        assert [x[0] for x in index.leaks(noise + b"which one is it? Answer: neither" + b" noise" * 40)] == [2], before
        assert index.leaks(noise + question + b" Answer: a1 a2 other a4 a5") == []


@pytest.mark.parametrize("order", [2, 3])
def test_text_likelihood_matches_plain_counts(docs, order):
    from pyspark.sql import functions as F

    rows = [(r.doc_id, (r.text or "").encode().lower().split() + [b" "]) for r in docs.collect()]
    train = [w for i, w in rows if i is not None and i != 2]
    count = Counter(w for words in train for w in words)
    pairs = Counter(p for words in train for p in zip([b" ", *words], words, strict=False))
    triples = Counter(t for words in train for t in zip([b" ", *words], words, words[1:], strict=False))
    total, rest = sum(count.values()), sum(count.values()) + len(count) + 1

    def score(words):
        after_one = [(pairs[a, b] + 100 * (count[b] + 1) / rest) / (count[a] + 100) for a, b in zip([b" ", *words], words, strict=False)]
        if order == 2:
            return np.log10(after_one).sum()
        contexts = zip([b" ", *words], words, words[1:], after_one[1:], strict=False)
        return np.log10([after_one[0], *((triples[a, b, c] + 100 * p) / (pairs[a, b] + 100) for a, b, c, p in contexts)]).sum()

    found = ngram_lm.score(docs.repartition(5).withColumn("train", F.col("doc_id") != 2), order=order).collect()
    expected = [(i, len(w), sum(count[x] > 0 for x in w), total, sum(np.log10((count[x] + 1) / rest) for x in w), score(w)) for i, w in rows]
    order_of = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    for got, want in zip(sorted(((r[0], *r[2:]) for r in found), key=order_of), sorted(expected, key=order_of), strict=True):
        assert got[:4] == want[:4]
        assert got[4] == pytest.approx(want[4]) and got[5] == pytest.approx(want[5], abs=0.001 * want[1])


def test_classifier_separates_held_out_texts(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    text = lambda bad: " ".join(f"w{rng.integers(400)}" + ("###" if bad and rng.random() < 0.5 else "") for _ in range(40))
    rows = [(i, text(i % 3 == 0), int(i % 3 != 0)) for i in range(240)] + [(None, None, 1), (900, "", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_classifier.train(texts, texts.filter("doc_id < 160").select("doc_id", "quality"))
    scored = texts.withColumn("score", quality_classifier.quality_score(F.col("text"), model, spark)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.quality == 1) for r in scored if r.text and r.doc_id >= 160)
    nothing = quality_classifier.train(texts.limit(0), texts.select("doc_id", "quality").limit(0))
    assert 0 <= nothing.score(quality_classifier.ngrams(b"some text")) <= 1


def test_token_totals_follow_changes(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, tokens long"
    before = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), ("b", None, "v1", 3)], kind)
    after = spark.createDataFrame([("a", "en", "v1", 6), ("a", "de", "v1", None), ("c", "en", "v2", 1)], kind)
    state = str(tmp_path / "totals")
    token_rollup.commit(state, "1", token_rollup.signed_changes(None, before))
    for _ in range(2):  # a repeated commit counts once
        token_rollup.commit(state, "2", token_rollup.signed_changes(before, after))
    found = plain(token_rollup.totals(spark, state).collect())
    assert found == plain([("a", "en", "v1", 1, 6), ("a", "de", "v1", 1, 0), ("c", "en", "v2", 1, 1)])


def test_no_marked_text_is_filtered_out(spark):
    from pyspark.sql import functions as F

    docs = spark.range(5_000).select(F.col("id").alias("doc_id")).union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    marked = docs.filter("doc_id % 7 = 3")
    found = quality_classifier.likely_marked(docs, marked)
    assert found.join(marked, "doc_id", "left_semi").count() == marked.count()
    assert found.count() < marked.count() + 50
    assert quality_classifier.likely_marked(docs, marked.limit(0)).count() == 0
