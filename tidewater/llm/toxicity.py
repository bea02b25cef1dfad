"""Toxicity by multiple-instance learning: document labels train a model of sentences.

A document counts as toxic if at least one of its sentences is. With p_s the
probability of sentence s, the document's is the noisy-or 1 - product(1 - p_s).
Only documents carry labels; fitting that product teaches the sentence model,
which then scores whole texts and points at the offending sentences.

A sentence's log-odds are a bias plus the weights of its words and of their
first four and five letters, so that inflected forms share what is learned.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W_]+")
SAMPLE_PER_LABEL = 4000  # labelled documents of each class that the model is fitted on, at most
REMEMBERED = 500_000
SCORES = ("doc_id long, score double, worst_start int, worst_end int, worst_score double, n_offending int")


def features(word: str) -> tuple[str, ...]:
    """The word and its stems, marked so that a stem is no word."""
    return (word,) if len(word) < 4 else (word, word[:4] + "-", word[:5] + "-")


@dataclass
class SentenceModel:
    """Weights of features and the bias of a sentence."""

    weights: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        """Sum of the weights of a word's features."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def log_odds(self, sentence: str) -> float:
        """Log-odds that a sentence is toxic."""
        return self.bias + sum(map(self.word_weight, WORD.findall(sentence.lower())))

    def score(self, text: str) -> tuple[float, int | None, int | None, float | None, int]:
        """Noisy-or of a text, its worst sentence's start, end and score, and how many sentences reach 0.5.

        A text without a sentence scores 0 and has no worst sentence.
        """
        spans = [m.span() for m in SENTENCE.finditer(text)]
        if not spans:
            return 0.0, None, None, None, 0
        z = np.array([self.log_odds(text[a:b]) for a, b in spans])
        worst = int(z.argmax())
        return (float(-np.expm1(-np.logaddexp(0, z).sum())), *spans[worst],
                float(np.exp(-np.logaddexp(0, -z[worst]))), int((z >= 0).sum()))


def fit_sentence_model(
    texts: list[str], labels: list[int], epochs: int = 12, batch: int = 128, rate: float = 0.05, decay: float = 1e-4,
    min_docs: int = 5, seed: int = 3,
) -> SentenceModel:
    """Fit the sentence model to labelled documents by Adam on the noisy-or likelihood.

    Features of fewer than ``min_docs`` documents are left out. ``decay`` pulls
    weights towards zero; choose it on labelled documents kept out of the fit,
    never on those that the model is measured with. Without both
    labels the model says 0 or 1 for all texts alike.
    """
    if len(set(labels)) < 2:
        return SentenceModel({}, 30.0 if labels and labels[0] else -30.0)
    seen = Counter(f for t in texts for f in {f for w in set(WORD.findall(t.lower())) for f in features(w)})
    index = {f: i for i, (f, n) in enumerate(sorted(seen.items())) if n >= min_docs}
    index = {f: i for i, f in enumerate(index)}
    ids, sentence_ends, doc_ends = array("i"), array("q"), array("q")
    for t in texts:
        for s in SENTENCE.findall(t) or [""]:
            ids.extend(index[f] for w in WORD.findall(s.lower()) for f in features(w) if f in index)
            sentence_ends.append(len(ids))
        doc_ends.append(len(sentence_ends))
    ids = np.frombuffer(ids, np.int32) if len(ids) else np.zeros(0, np.int32)
    s_at, d_at = np.r_[0, np.frombuffer(sentence_ends, np.int64)], np.r_[0, np.frombuffer(doc_ends, np.int64)]
    y, rng = np.array(labels, float), np.random.default_rng(seed)
    w = np.zeros(len(index) + 1)
    w[-1] = -5.0
    m, v, step = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            docs = order[at : at + batch]
            sentences = np.concatenate([np.arange(d_at[d], d_at[d + 1]) for d in docs])
            owner = np.repeat(np.arange(len(docs)), d_at[docs + 1] - d_at[docs])
            sizes = s_at[sentences + 1] - s_at[sentences]
            own = np.repeat(np.arange(len(sentences)), sizes)
            x = ids[np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(s_at[sentences], sizes)]
            z = np.bincount(own, w[x], len(sentences)) + w[-1]
            total = np.bincount(owner, np.logaddexp(0, z), len(docs))
            # d loss / d total: 1 for clean documents, -1 / (e^total - 1) for toxic ones.
            slope = np.where(y[docs] > 0, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
            g = np.clip(slope, -50, 1)[owner] / (1 + np.exp(-np.clip(z, -60, 60))) / len(docs)
            grad = np.r_[np.bincount(x, g[own], len(index)), g.sum()] + decay * np.r_[w[:-1], 0]
            step += 1
            m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return SentenceModel({f: float(w[i]) for f, i in index.items() if abs(w[i]) > 1e-3}, float(w[-1]))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``per_label`` documents of each class, chosen by a hash of their ids."""
    known = labels.select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = known.filter("toxic = 1").orderBy(F.xxhash64("id"), "id").limit(per_label).unionByName(
        known.filter("toxic = 0").orderBy(F.xxhash64("id"), "id").limit(per_label))
    # At most 2 * per_label rows, whatever the size of the tables.
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "text", "toxic").collect()
    rows.sort(key=lambda r: (r.id, r.text or "", r.toxic))
    return [r.text or "" for r in rows], [r.toxic for r in rows]


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """Score every document's whole text.

    Returns ``doc_id, score, worst_start, worst_end, worst_score, n_offending``,
    one row per input row: the noisy-or, the character span and probability of
    the worst sentence, and the number of sentences at 0.5 or more. A null text
    is an empty one and scores 0 without a worst sentence. Rows are scored on
    their own: ties, repeated rows and other columns change nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = SentenceModel(*shared.value)
        for batch in batches:
            found = [fitted.score(t.as_py() or "") for t in batch.column(1)]
            columns = list(zip(*found, strict=True)) or [[]] * 5
            types = [pa.float64(), pa.int32(), pa.int32(), pa.float64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["doc_id", "score", "worst_start", "worst_end", "worst_score", "n_offending"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(score, SCORES)
