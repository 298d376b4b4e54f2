"""Centroid clusters, importance resampling and sequence packing against plain versions of the same."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from peerscore.llm import centroids, importance, packing


def plain_clusters(vectors: dict[int, list[int]], starts: list[int], rounds: int):
    means = [list(vectors[i]) for i in starts]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        members = [[] for _ in means]
        for v in vectors.values():
            members[nearest(v)[1]].append(v)
        means = [[sum(x) // len(own) for x in zip(*own, strict=True)] if own else m for own, m in zip(members, means, strict=True)]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, means


@pytest.mark.parametrize("spread,rounds", [(2, 3), (40, 6), (9000, 4)])
def test_clusters_equal_a_plain_run(spark, spread, rounds):
    rng = np.random.default_rng(spread)
    middles = rng.integers(-spread, spread, (7, 5))
    made = np.concatenate([middles[rng.integers(0, 7, 400)] + rng.integers(-spread // 2, spread // 2 + 1, (400, 5)), middles[[0, 0, 1]]])
    rows = [(i, [float(x) + 0.5 for x in v], "x") for i, v in enumerate(made.tolist())]
    bad = [(900, None, "x"), (901, [1.0] * 4, "x"), (902, [1.0] * 4 + [None], "x"), (903, [1.0] * 4 + [float("nan")], "x"), (904, [1.0] * 4 + [float("inf")], "x"), (905, [], "x"), (906, [1.0] * 4 + [1e300], "x")]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, cluster string").repartition(4)
    vectors = centroids.integer_vectors(table, 5, scale=1)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:9]
    expected, means = plain_clusters(dict(enumerate(made.tolist())), order, rounds)
    assigned, final = centroids.cluster(vectors, centroids.first_by_hash(vectors, 9, seed=1), rounds)
    found = centroids.with_inertia(assigned, final).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected and len(found) == len(rows)
    assert final.tolist() == means
    assert {r.inertia for r in found} == {sum(d for _, d in expected.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()


def test_bounds_spare_vectors_the_full_comparison():
    rng = np.random.default_rng(3)
    middles = rng.integers(-1000, 1000, (8, 6))
    x = middles[rng.integers(0, 8, 5000)] + rng.integers(-20, 21, (5000, 6))
    state = [np.zeros(5000, np.int32), np.zeros(5000, np.int64), np.zeros(5000, np.int32), np.zeros(5000, np.int64), np.zeros(5000, np.int32)]
    history, compared = [middles + 15], []
    for _ in range(4):
        compared.append(centroids.Bounds(history).update(x, *state))
        assert (state[0] == centroids.squared_distances(x, history[-1]).argmin(1)).all()
        history.append(history[-1] + rng.integers(-9, 10, (8, 6)))
    assert compared[0] == 5000 and sum(compared[1:]) < 500


def test_clusters_of_few_or_no_rows(spark):
    rows = spark.createDataFrame([(1, [1.0]), (1, [1.0]), (None, [5.0])], "vec_id long, embedding array<float>")
    vectors = centroids.integer_vectors(rows, 1)
    assigned, _ = centroids.cluster(vectors, centroids.first_by_hash(vectors, 16, 1), 2)
    # Both starts are alike: the first takes all rows, moves away, and leaves the two to the second.
    assert sorted((r.vec_id or 0, r.cluster) for r in assigned.collect()) == [(0, 0), (1, 1), (1, 1)]
    none = centroids.integer_vectors(rows.limit(0), 1)
    empty = centroids.with_inertia(*centroids.cluster(none, centroids.first_by_hash(none, 16, 1), 2))
    assert empty.count() == 0 and len(empty.columns) == 6


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_runs(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_features_are_the_checksums_of_word_runs(docs, longest):
    found = importance.text_features(docs.select("doc_id", "text", "lang"), 997, longest).collect()
    expected = [(r.doc_id, len(plain_runs(r.text, 1)), [zlib.crc32(x.encode()) % 997 for x in plain_runs(r.text, longest)]) for r in docs.collect()]
    assert sorted(((r.doc_id, r.n_words, np.frombuffer(r.features, "<u4").tolist()) for r in found), key=repr) == sorted(expected, key=repr)


def test_resampling_equals_a_plain_run(spark, docs):
    target = spark.createDataFrame([("one two THREE, the cat.",), (None,), ("",)], "text string")
    for wanted in (target, target.limit(0)):
        found = {(r.doc_id, r.n_features): r for r in importance.resample(docs, wanted, 50, buckets=101, least_words=5).collect()}
        rows = [(r.doc_id, [zlib.crc32(x.encode()) % 101 for x in plain_runs(r.text, 1)]) for r in docs.collect()]
        source = np.bincount([b for _, f in rows for b in f], minlength=101).tolist()
        of_target = np.bincount([zlib.crc32(x.encode()) % 101 for r in wanted.collect() for x in plain_runs(r.text, 1)], minlength=101).astype(int).tolist()
        gains = [math.floor(1000 * math.log((t + 1) * (sum(source) + 101) / ((s + 1) * (sum(of_target) + 101)))) for s, t in zip(source, of_target, strict=True)]
        scored = []
        for i, f in rows:
            h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
            weight = sum(gains[b] for b in f)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
            assert (found[i, len(f)].weight, found[i, len(f)].score) == (weight, score)
            if len(f) >= 5:
                scored.append((-score, -1 if i is None else i, len(f)))
        drawn = {(None if i < 0 else i, n): place for place, (_, i, n) in enumerate(sorted(scored)[: len(scored) * 50 // 100], 1)}
        assert {k: r.rank for k, r in found.items() if r.rank} == drawn
    assert importance.resample(docs.limit(0), target, 50).count() == 0


def test_packed_texts_hold_all_tokens(spark, docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack(packing.cut_texts(docs, path, 64, end=1), 64)
    rows = packed.collect()
    texts, sequences = {}, {r.sequence_id: r.ids for r in packing.joined_sequences(packed).collect()}
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == 64 * r.piece and len(r.ids) == 4 * r.length
        assert sequences[r.sequence_id][4 * r.offset :][: len(r.ids)] == r.ids
        if r.doc_id not in (None, 2):  # these two ids stand for two texts each
            texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    assert sum(map(len, sequences.values())) == 4 * sum(r.length for r in rows) and max(map(len, sequences.values())) <= 256
    expected = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    assert {i: np.frombuffer(x, "<u4").tolist() for i, x in texts.items()} == {i: x for i, x in expected.items() if i not in (None, 2)}
    assert packing.pack(packing.cut_texts(docs.limit(0), path, 64, end=1), 64).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_once_and_few_sequences(seed):
    rng = np.random.default_rng(seed)
    size = 200
    lengths = [rng.integers(1, 201, 3000), rng.integers(60, 110, 999), rng.integers(1, 30, 5000), np.full(100, 200), rng.geometric(0.02, 4000).clip(1, 200), np.array([7])][seed]
    counts = np.bincount(lengths, minlength=size + 1)
    plan = packing.best_plan(counts, size)
    used = np.zeros_like(counts)
    for times, held in plan:
        assert times > 0 and sum(n * m for n, m in held.items()) <= size
        for n, m in held.items():
            used[n] += times * m
    assert (used == counts).all()
    # First-fit decreasing, a common plain packing, as the measure.
    rooms = []
    for n in sorted(lengths.tolist(), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(size - n)
        else:
            rooms[at] -= n
    assert sum(times for times, _ in plan) <= len(rooms)


def test_too_long_pieces_are_refused(spark):
    with pytest.raises(ValueError, match="does not fit"):
        packing.pack(spark.createDataFrame([(5,)], "length long"), 4)


def test_words_are_encoded_as_the_library_does(tokenizer_dir):
    from tokenizers import Tokenizer

    with open(os.path.join(tokenizer_dir, "word_bpe_49k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    tokenizer, encoder = Tokenizer.from_str(vocabulary), packing.WordEncoder(vocabulary)
    rng = np.random.default_rng(5)
    signs = list("abAB12.,'!-\"<|>é«»’ ́\u00a0\u2003 \n") + ["<|endoftext|>", "<|EndOfText|>", "'s", "..."]
    for text in ["", "end.<|endoftext|>", "<|ENDOFTEXT|>", "it's. 'tis' x'.", "word.\u0301", "a>\u0338", *("".join(rng.choice(signs, 40)) for _ in range(800))]:
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text
