"""Text quality from line labels: a linear-chain conditional random field marks each line content or boilerplate."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_NOT_FIRST = bytes(range(0x80, 0xC0))
_NOT_UPPER = bytes(sorted(set(range(256)) - set(range(65, 91))))
_NOT_DIGIT = bytes(sorted(set(range(256)) - set(range(48, 58))))
_MARKS = b"!?=_~^@+/\\{}[]"

#: Runs of 64 lines that a single text may add to the sample from which labels are learnt.
LINE_RUNS = 16

#: Upper bounds of each measure's bins; the last bin is open. Measures per word but for the last four.
BINS = {
    "symbols": (0.0, 0.1, 0.5),
    "marks": (0.0, 0.1, 0.5),
    "capitals": (0.5, 1.5, 3.0),
    "digits": (0.0, 0.5, 2.0),
    "distinct words": (0.2, 0.5, 0.8),
    "words": (3.0, 10.0, 40.0),
    "no end mark": (0.0,),
    "seen before": (0.0,),
}
_STARTS = np.r_[0, np.cumsum([len(b) + 1 for b in BINS.values()])]
N_FEATURES = int(_STARTS[-1])

RESULT = (
    "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, "
    "content_words: long, base_failed: boolean, kept: boolean>"
)


def line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every line with a word, in order: the features that it has (one per measure), and its number of words."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        n = len(words)
        rows.append(
            (
                (len(line) - len(line.translate(None, _SYMBOLS))) / n,
                (len(line) - len(line.translate(None, _MARKS))) / n,
                len(line.translate(None, _NOT_UPPER)) / n,
                len(line.translate(None, _NOT_DIGIT)) / n,
                len(set(words)) / n,
                n,
                words[-1][-1] not in b".!?:;\"')",
                line in seen,
            )
        )
        sizes.append(n)
        seen.add(line)
    values = np.array(rows, float).reshape(-1, len(BINS))
    found = [_STARTS[i] + np.searchsorted(b, values[:, i]) for i, b in enumerate(BINS.values())]
    return np.stack(found, 1), np.array(sizes, np.int64)


class LineLabeller:
    """A conditional random field over a text's lines with the labels boilerplate (0) and content (1)."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights = weights  # label x feature
        self.moves = moves  # score of a label after a label

    def label(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines together (Viterbi)."""
        scores = self.weights[:, features].sum(2).T.tolist()
        (stay0, to1), (to0, stay1) = self.moves.tolist()
        best0, best1, back = 0.0, 0.0, []
        for i, (own0, own1) in enumerate(scores):
            if i:
                from0, from1 = best0 + stay0 < best1 + to0, best0 + to1 < best1 + stay1
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
                back.append((from0, from1))
            best0, best1 = best0 + own0, best1 + own1
        labels = [int(best1 >= best0)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1], bool)


def spliced(texts: list[tuple[np.ndarray, int]], every: int = 3) -> list[tuple[np.ndarray, np.ndarray]]:
    """Good texts with some lines of bad ones between their own, as (line features, label of each line).

    Texts marked as a whole never change their label, so a field that learns
    from them alone takes single junk lines for content. For `every` lines a
    good text of two lines or more gets a run of one to three junk lines.
    """
    rng = np.random.default_rng(0)
    bad = [f for f, y in texts if y == 0 and len(f)]
    found = []
    for f, y in texts:
        if y == 1 and len(f) > 1 and bad:
            labels = np.ones(len(f), int)
            for _ in range(1 + len(f) // every):
                junk, at = bad[rng.integers(len(bad))], rng.integers(len(f) + 1)
                first = rng.integers(len(junk))
                junk = junk[first : first + rng.integers(1, 4)]
                f = np.r_[f[:at], junk, f[at:]]
                labels = np.r_[labels[:at], np.zeros(len(junk), int), labels[at:]]
            found.append((f, labels))
    return found


def fit_labeller(texts: list[tuple[np.ndarray, int]], steps: int = 150, rate: float = 0.2, decay: float = 1e-3) -> LineLabeller:
    """Fit the field to texts given as (line features, label of all lines) by gradient ascent on its log-likelihood.

    Texts of bad lines among good ones are made from them, see `spliced`. Texts
    are cut into runs of 64 lines; good and bad texts weigh the same in total.
    Without texts of both labels, every line is content.
    """
    whole = [(f, np.full(len(f), y)) for f, y in texts]
    runs = [(f[i : i + 64], y[i : i + 64]) for f, y in whole + spliced(texts) for i in range(0, len(f), 64)]
    if len({y for f, y in texts if len(f)}) < 2:
        return LineLabeller(np.array([np.zeros(N_FEATURES), np.ones(N_FEATURES)]), np.zeros((2, 2)))
    n, longest = len(runs), max(len(f) for f, _ in runs)
    hot = np.zeros((n, longest, N_FEATURES), np.float32)
    there = np.zeros((n, longest), bool)
    for i, (f, _) in enumerate(runs):
        np.put_along_axis(hot[i, : len(f)], f, 1, 1)
        there[i, : len(f)] = True
    y = np.zeros((n, longest), int)
    for i, (_, labels) in enumerate(runs):
        y[i, : len(labels)] = labels
    bad = np.array([not labels.any() for _, labels in runs])
    share = np.where(bad, 0.5 / there[bad].sum(), 0.5 / there[~bad].sum())
    weights, moves = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
    mean, square = [np.zeros(2 * N_FEATURES + 4) for _ in range(2)]
    both = there[:, 1:] & there[:, :-1]
    seen_moves = np.einsum("n,nt,nta,ntb->ab", share, both, np.eye(2)[y[:, :-1]], np.eye(2)[y[:, 1:]])
    for step in range(1, steps + 1):
        own = (hot @ weights.T.astype(np.float32)).astype(float)
        ahead, behind = own.copy(), np.zeros_like(own)
        for t in range(1, longest):
            ahead[:, t] += np.where(there[:, t, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, 1), 0)
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(moves + (own[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(there[:, t + 1, None], after, 0)
        total = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], 1)
        chance = np.exp(ahead + behind - total[:, None, None]) * there[..., None]
        pairs = ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - total[:, None, None, None]
        pairs = np.exp(np.where(both[..., None, None], pairs, -np.inf))
        off = (np.eye(2)[y] - chance) * there[..., None] * share[:, None, None]
        slope_w = np.einsum("ntl,ntf->lf", off, hot) - decay * weights
        slope_m = seen_moves - np.einsum("n,ntab->ab", share, pairs) - decay * moves
        slope = np.r_[slope_w.ravel(), slope_m.ravel()]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        change = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights += change[:-4].reshape(2, -1)
        moves += change[-4:].reshape(2, 2)
    return LineLabeller(weights, moves)


def some_runs(features: np.ndarray) -> np.ndarray:
    """At most LINE_RUNS runs of 64 lines, spread evenly over a text."""
    step = max(1, -(-len(features) // (64 * LINE_RUNS)))
    return features[np.arange(len(features)) // 64 % step == 0]


def train_labeller(docs: DataFrame, labels: DataFrame, per_label: int = 2_000) -> LineLabeller:
    """Learn line labels from texts marked by hand: lines of good texts are content, lines of bad ones boilerplate.

    `labels` has doc_id and quality (1 or 0). At most `per_label` texts of each
    mark are read, chosen by a hash of their id; that bound keeps the sample
    fit for the driver, with at most LINE_RUNS runs of 64 lines from each text,
    spread over it. Of repeated ids one text counts. Only line features are collected.
    """
    marked = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    chosen = [marked.filter(F.col("quality") == q).orderBy(order, "doc_id").limit(per_label) for q in (0, 1)]

    @F.arrow_udf("struct<features: array<int>, lines: int>")
    def features(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = [some_runs(line_features((x or b"").split(b"\n"))[0]) for x in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(
                [{"features": f.ravel(), "lines": len(f)} for f in found],
                pa.struct([("features", pa.list_(pa.int32())), ("lines", pa.int32())]),
            )

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    of_id = sample.select("doc_id", "quality", features("text").alias("f")).groupBy("doc_id", "quality").agg(F.min("f").alias("f"))
    rows = of_id.orderBy("doc_id", "quality").collect()
    return fit_labeller([(np.array(r.f.features, int).reshape(-1, len(BINS)), r.quality) for r in rows if r.f.lines])


def repeated_words(words: list[bytes], width: int = 8) -> int:
    """How many words stand in a window of `width` words (a power of two) that the text has twice or more."""
    if len(words) <= width:
        return 0
    number: dict[bytes, int] = {}
    codes = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    mixed, step = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while step < width:
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        step *= 2
    mixed.sort()
    if not (mixed[1:] == mixed[:-1]).any():  # equal windows have equal hashes
        return 0
    step = 1
    while step < width:
        codes = np.unique(codes[:-step] * (len(words) + 1) + codes[step:], return_inverse=True)[1]
        step *= 2
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    edges = np.bincount(starts, minlength=len(words) + width) - np.bincount(starts + width, minlength=len(words) + width)
    return int((np.cumsum(edges) > 0).sum())


def judge(text: bytes, labeller: LineLabeller, min_content: float) -> tuple:
    """The measures of one text and whether it stays."""
    words, lines = text.split(), text.split(b"\n")
    with_word = [x for x in lines if x.strip()]
    repeated = repeated_words(words)
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    content = 0
    if words:
        features, sizes = line_features(lines)
        content = int(sizes[labeller.label(features)].sum())
    return (
        len(words),
        len(text.translate(None, _SPACE + _NOT_FIRST)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(with_word) - len(set(with_word)),
        repeated,
        content,
        failed,
        not failed and content >= min_content * len(words),
    )


def quality(docs: DataFrame, labeller: LineLabeller, min_content: float = 0.5, text_col: str = "text", into: str = "quality"):
    """Add a struct column with each whole text's measures and verdict; see RESULT.

    A text stays (`kept`) if it has 20 words or more, at most 30% of them stand
    in repeated windows of eight words, and at least `min_content` of its words
    are in lines labelled content. Null and empty texts have no words and fail.
    Rows are judged one by one, so repeated rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labeller)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_words", "base_failed", "kept")

    @F.arrow_udf(RESULT)
    def measure(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            rows = [judge(x.as_buffer().to_pybytes() if x.is_valid else b"", shared.value, min_content) for x in batch]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            types = [pa.int64()] * 6 + [pa.bool_()] * 2
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.withColumn(into, measure(F.col(text_col)))
