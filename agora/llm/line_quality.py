"""Score document quality with a linear-chain conditional random field over lines.

Every line is labelled good or bad. A line's evidence comes from its own shape
(symbols, capitals, digits, word lengths, words said twice) and that of the
lines before and after it; a second term ties the labels of neighbours together.
The forward-backward procedure gives each line's probability of being good with
all lines of the document taken into account, and their mean, weighted by line
length, is the document's quality.

With two labels a message along the chain is one number, the log-odds of good
against bad. The chains of a whole batch of documents are handled side by side, and a
chain of a million lines takes twenty steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.llm.words import by_bytes, range_hashes, split_words

_NEWLINE = 10
_CLASSES = {
    "capitals": range(65, 91),
    "digits": range(48, 58),
    "marks": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~",
    "punctuation": b".,;:",
    "beyond_ascii": range(128, 256),
}
_IN_CLASS = np.zeros((len(_CLASSES), 256), dtype=np.int8)
for _row, _members in zip(_IN_CLASS, _CLASSES.values()):
    _row[list(_members)] = 1


@dataclass
class Lines:
    """Lines of some texts: each one's own shape, its weight, and each text's first line."""

    own: np.ndarray
    weights: np.ndarray
    first: np.ndarray

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Which lines begin a text, and which end one."""
        opens, closes = np.zeros((2, len(self.own)), dtype=bool)
        opens[self.first[:-1]] = closes[self.first[1:] - 1] = True
        return opens, closes

    def features(self) -> np.ndarray:
        """The evidence on every line: its own shape, its neighbours', whether it is at an edge, and a constant."""
        opens, closes = self.edges()
        before, after = np.zeros_like(self.own), np.zeros_like(self.own)
        before[1:][~opens[1:]] = self.own[:-1][~opens[1:]]
        after[:-1][~closes[:-1]] = self.own[1:][~closes[:-1]]
        edges = np.stack([opens, closes, np.ones(len(self.own))], axis=1)
        return np.concatenate([self.own, before, after, edges], axis=1)

    def odds(self, weights: np.ndarray) -> np.ndarray:
        """``features() @ weights`` without holding the features of neighbours three times."""
        opens, closes = self.edges()
        own, before, after = np.split(weights[:-3], 3)
        odds = self.own @ own + weights[-3] * opens + weights[-2] * closes + weights[-1]
        odds[1:] += np.where(opens[1:], 0, (self.own @ before)[:-1])
        odds[:-1] += np.where(closes[:-1], 0, (self.own @ after)[1:])
        return odds


def line_features(texts: pa.Array) -> Lines:
    """Describe every line of every text. An empty text has one empty line."""
    words = split_words(texts)
    data, text_starts = words.data, words.offsets
    breaks = np.flatnonzero(data == _NEWLINE)
    first = np.searchsorted(breaks, text_starts) + np.arange(len(text_starts))
    starts = np.empty(first[-1], dtype=np.int64)
    opens = np.zeros(first[-1], dtype=bool)
    opens[first[:-1]] = True
    starts[opens], starts[~opens] = text_starts[:-1], breaks + 1
    ends = np.empty_like(starts)
    closes = np.zeros(first[-1], dtype=bool)
    closes[first[1:] - 1] = True
    ends[closes], ends[~closes] = text_starts[1:], breaks

    size = (ends - starts).astype(np.float64)
    word_from, word_to = np.searchsorted(words.starts, starts), np.searchsorted(words.starts, ends)
    n_words = word_to - word_from
    hashes = words.hashes()
    again = np.zeros(len(hashes) + 1, dtype=np.int64)
    again[1:] = np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]])[: len(hashes)]
    columns = [np.log1p(size) / 8, np.log1p(n_words) / 6, n_words == 0, size / np.maximum(n_words, 1) / 16]
    for members in _IN_CLASS:
        counted = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(members[data], out=counted[1:])
        columns.append((counted[ends] - counted[starts]) / np.maximum(size, 1))
        columns.append((counted[ends] - counted[starts]) / np.maximum(n_words, 1))
    columns.append((again[word_to] - again[np.minimum(word_from + 1, word_to)]) / np.maximum(n_words, 1))
    return Lines(np.minimum(np.stack(columns, axis=1), 4.0), size + 1, first)


def _heard(odds: np.ndarray, place: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """Log-odds that each line hears from all lines before it; ``place`` counts the lines of a text from 0.

    Passing on a line's labels is a product with a matrix of two by two. Products over the
    last 1, 2, 4, ... lines are built from each other, so a long text takes few steps.
    """
    label = np.r_[0.0, np.clip(odds[:-1], -300, 300)]
    highest = np.maximum(tie[0].max(), tie[1].max() + label)
    # Weights of bad after bad, bad after good, good after bad, good after good.
    step = [np.exp(tie[0, 0] - highest), np.exp(tie[1, 0] + label - highest), np.exp(tie[0, 1] - highest), np.exp(tie[1, 1] + label - highest)]
    reach, later = 1, np.flatnonzero(place > 1)
    while len(later):
        a, b, c, d = (part[later] for part in step)
        e, f, g, h = (part[later - reach] for part in step)
        longer = a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h
        scale = 1 / (longer[0] + longer[1] + longer[2] + longer[3])
        for part, product in zip(step, longer):
            part[later] = product * scale
        reach *= 2
        later = later[place[later] > reach]
    return np.where(place > 0, np.log(step[2] + step[3]) - np.log(step[0] + step[1]), 0.0)


def _messages(odds: np.ndarray, first: np.ndarray, tie: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each line hears from the lines before it and from those after it."""
    sizes = np.diff(first)
    place = np.arange(len(odds)) - np.repeat(first[:-1], sizes)
    to_end = np.repeat(sizes, sizes) - 1 - place
    return _heard(odds, place, tie), _heard(odds[::-1], to_end[::-1], tie.T)[::-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class LineModel:
    """Weights of the line features and of neighbouring labels, ``tie[label, next label]``."""

    weights: np.ndarray
    tie: np.ndarray

    def line_scores(self, lines: Lines) -> np.ndarray:
        """Each line's probability of being good, given its whole text."""
        odds = lines.odds(self.weights)
        ahead, back = _messages(odds, lines.first, self.tie)
        return _sigmoid(odds + ahead + back)

    def text_scores(self, lines: Lines) -> np.ndarray:
        good = np.add.reduceat(self.line_scores(lines) * lines.weights, lines.first[:-1])
        return good / np.add.reduceat(lines.weights, lines.first[:-1])


def fit(lines: Lines, good: np.ndarray, steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximise the likelihood of the labels ``good`` (0 or 1 for each text, held by all its lines)."""
    sizes = np.diff(lines.first)
    # Steps are taken on features of equal spread; the last one is constant and takes up their means.
    features = lines.features()
    mean_of, spread = features.mean(axis=0), features.std(axis=0)
    mean_of[-1], spread[spread < 1e-9] = 0, 1
    features = (features - mean_of) / spread
    label = np.repeat(good.astype(np.float64), sizes)
    share = np.repeat(1.0 / sizes, sizes) / len(sizes)  # every text counts the same
    followed = np.ones(len(label), dtype=bool)
    followed[lines.first[1:] - 1] = False
    one = np.flatnonzero(followed)
    weights, tie = np.zeros(features.shape[1]), np.zeros((2, 2))
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (weights, tie)]
    for step in range(1, steps + 1):
        odds = features @ weights
        ahead, back = _messages(odds, lines.first, tie)
        slope = features.T @ ((label - _sigmoid(odds + ahead + back)) * share) - penalty * weights
        left, right = (ahead + odds)[one], (back + odds)[one + 1]
        joint = np.stack([np.stack([tie[a, b] + a * left + b * right for b in (0, 1)]) for a in (0, 1)])
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        joint /= joint.sum(axis=(0, 1))
        seen = np.array([[((label[one] == a) * share[one]).sum() * (a == b) for b in (0, 1)] for a in (0, 1)])
        pull = seen - (joint * share[one]).sum(axis=2) - penalty * tie * 10
        for parameter, gradient, (mean, square) in zip((weights, tie), (slope, pull), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            parameter += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = weights / spread
    weights[-1] -= mean_of @ weights
    return LineModel(weights, tie)


#: Parts that labelled texts are dealt to by a hash of their id, for a sample of whole texts.
PARTS = 10_000


def _sampled_parts(texts: DataFrame, known: DataFrame, sample: int, lines: int) -> list[int]:
    """Parts with up to ``sample`` labelled texts and ``lines`` lines in all; a part that no longer fits is passed over."""
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    # Counted before the join, which then moves no texts.
    sizes = texts.select("doc_id", "part", n_lines.alias("lines")).join(known, "doc_id")
    sizes = sizes.groupBy("part").agg(F.count(F.lit(1)).alias("texts"), F.sum("lines").alias("lines"))
    chosen = []
    for row in sorted(sizes.collect()):
        if row.texts <= sample and row.lines <= lines:
            chosen.append(row.part)
            sample, lines = sample - row.texts, lines - row.lines
    return chosen


def learn(docs: DataFrame, labels: DataFrame, sample: int = 6000, lines: int = 30_000) -> LineModel | None:
    """Fit the model on whole texts of ``docs`` with a ``quality`` of 0 or 1 in ``labels``.

    Up to about ``sample`` texts with up to ``lines`` lines in all teach the model, chosen by
    a hash of ``doc_id`` and so the same for any order of the input. This bounds what comes to
    the driver. Rows with a null id, label or text are left out. None if no text is left.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part")
    texts = docs.select("doc_id", "text", part).dropna()
    chosen = texts.filter(F.col("part").isin(_sampled_parts(texts, known, sample, lines))).join(known, "doc_id")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text"):
                found = line_features(batch["text"])
                own = [found.own[a:b].astype("<f4").tobytes() for a, b in zip(found.first, found.first[1:])]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "quality": batch["quality"], "own": pa.array(own, pa.binary())})

    rows = chosen.drop("part").mapInArrow(described, "doc_id bigint, quality int, own binary").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return None
    width = line_features(pa.array([""])).own.shape[1]
    chains = [np.frombuffer(f, dtype="<f4").reshape(-1, width) for f in rows["own"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(c) for c in chains])])
    own = np.concatenate(chains).astype(np.float64)
    return fit(Lines(own, np.ones(len(own)), first), rows["quality"].to_numpy())


def score_column(text: Column | str, model: LineModel | None) -> Column:
    """Quality of each whole text between 0 and 1; null counts as empty. Without a model all have 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            whole = pa.RecordBatch.from_arrays([texts], names=["text"])
            parts = [model.text_scores(line_features(b["text"])) for b in by_bytes(whole, "text")]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return scored(text)
