"""Toxicity scores from subword embeddings.

A word's vector is the mean of its character n-gram vectors, so a misspelling or
an unseen inflection lies near the words it resembles. A passage's vector is the
mean of its words', and a linear softmax turns it into class probabilities.
A document is as toxic as its worst passage. Vectors and softmax are trained
together in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.wordgrams import Words, fit_on_sample, held_out, labelled_sample, text_words

SIZES = range(3, 7)
BUCKETS = 1 << 17
WIDTH = 8
PASSAGE = 16
PER_LABEL = 1600
EPOCHS = 120
#: Epochs that average whole texts, to find what sets toxic documents apart, before passages are picked.
WHOLE_TEXT = 25
STEP = 1.0
LEAST_SEEN = 5
THRESHOLD = 0.3


class Model(NamedTuple):
    """What scoring needs: each n-gram's part in the toxic class's lead, and the bias."""

    gram: np.ndarray
    bias: float


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First place of each passage, and the first passage of each row and the end."""
    count = np.diff(words.bounds)
    passages = -(-count // PASSAGE)
    first = np.concatenate([[0], np.cumsum(passages)])
    at = np.repeat(words.bounds[:-1] - first[:-1] * PASSAGE, passages) + np.arange(first[-1]) * PASSAGE
    return at, first


def _passage_means(words: Words, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, first = _passages(words)
    if not len(at):
        return np.zeros(0), first
    ends = np.minimum(at + PASSAGE, np.repeat(words.bounds[1:], np.diff(first)))
    total = np.concatenate([[0.0], np.cumsum(value[words.which])])
    return (total[ends] - total[at]) / (ends - at), first


def train(words: Words, toxic: np.ndarray, seed: int = 3) -> Model:
    """Fit vectors and softmax on documents' worst passages, by full-batch gradient descent."""
    rng = np.random.default_rng(seed)
    size = np.maximum(np.bincount(words.of, minlength=words.distinct), 1).astype(np.float32)
    vectors = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (2, WIDTH)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    params = [vectors, softmax, bias]
    moments = [np.zeros_like(p) for p in params]
    at, first = _passages(words)
    rows = np.flatnonzero(np.diff(first))
    ends = np.minimum(at + PASSAGE, np.repeat(words.bounds[1:], np.diff(first)))
    label = toxic[rows].astype(np.float32)
    weight = np.where(label > 0, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1)).astype(np.float32)
    order = np.argsort(words.of, kind="stable")
    grams, begins = words.grams[order], np.searchsorted(words.of[order], np.arange(words.distinct + 1))
    # An n-gram seen a few times only tells documents apart, not classes.
    seen = np.bincount(words.which, minlength=words.distinct)
    common = np.bincount(words.grams, seen[words.of], minlength=BUCKETS) >= LEAST_SEEN
    vectors *= common[:, None]
    for epoch in range(EPOCHS):
        lead = softmax[1] - softmax[0]
        score = np.bincount(words.of, (vectors @ lead)[words.grams], minlength=words.distinct) / size
        if epoch < WHOLE_TEXT:
            begin, until = words.bounds[rows], words.bounds[rows + 1]
            total = np.concatenate([[0.0], np.cumsum(score[words.which])])
            top = (total[until] - total[begin]) / (until - begin)
        else:
            mean, _ = _passage_means(words, score)
            top = np.maximum.reduceat(mean, first[rows])
            picked = np.flatnonzero(mean == np.repeat(top, np.diff(first)[rows]))
            picked = picked[np.unique(np.repeat(np.arange(len(rows)), np.diff(first)[rows])[picked], return_index=True)[1]]
            begin, until = at[picked], ends[picked]
        chance = 1 / (1 + np.exp(-np.clip(top + bias[1] - bias[0], -30, 30)))
        slope = (weight * (chance - label)).astype(np.float32)
        chance_left = float(np.abs(weight * (chance - label)).sum())
        # Spread each document's slope over the words read, then over their n-grams.
        length = until - begin
        place = np.repeat(begin - (np.cumsum(length) - length), length) + np.arange(length.sum())
        word = words.which[place]
        pull = np.bincount(word, np.repeat(slope / length, length), minlength=words.distinct) / size
        used = np.flatnonzero(pull)
        count = begins[used + 1] - begins[used]
        gram = grams[np.repeat(begins[used] - (np.cumsum(count) - count), count) + np.arange(count.sum())]
        by_gram = np.bincount(gram, np.repeat(pull[used], count), minlength=BUCKETS).astype(np.float32) * common
        toward = by_gram @ vectors
        gradient = [by_gram[:, None] * lead, np.stack([-toward, toward]), np.array([-slope.sum(), slope.sum()], dtype=np.float32)]
        # Steps keep the ratios within a gradient: n-grams that many documents share move furthest.
        for p, g, m in zip(params, gradient, moments):
            m += 0.3 * (g - m)
            p -= STEP * chance_left / max(float(np.abs(m).max()), 1e-12) * m
    return Model((vectors @ (softmax[1] - softmax[0])).astype(np.float32), float(bias[1] - bias[0]))


def score(model: Model, texts: pa.Array) -> np.ndarray:
    """The toxic class's probability for each text; a text without words gets that of no evidence."""
    out = []
    for words in text_words(texts, SIZES, BUCKETS):
        size = np.maximum(np.bincount(words.of, minlength=words.distinct), 1)
        mean, first = _passage_means(words, np.bincount(words.of, model.gram[words.grams], minlength=words.distinct) / size)
        top = np.full(len(first) - 1, -np.inf)
        rows = np.flatnonzero(np.diff(first))
        if len(rows):
            top[rows] = np.maximum.reduceat(mean, first[rows])
        out.append(1 / (1 + np.exp(-np.clip(top + model.bias, -30, 30))))
    return np.concatenate(out) if out else np.zeros(0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> DataFrame:
    """(doc_id, held_out, score, predicted) for each row of `docs` (doc_id, text), learned from `labels` (doc_id, toxic).

    One document in four is held out of training by a hash of its doc_id. At most
    about `per_label` documents of each class are learned from; their whole texts
    are used. Null labels are ignored; of several, the toxic one counts. A null or blank text scores close to 0. If
    either class has no document to learn from, every score is 0. Repeated rows
    score alike. Other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labelled_sample(known, "toxic", per_label)
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    model = None
    if len(counts) == 2:
        # Training weighs the classes alike; lean halfway back to how common each is.
        lean = np.log(counts[0] / counts[1]) / 2

        def learn(rows: pa.Table) -> Model:
            words = next(text_words(rows.column("text").combine_chunks(), SIZES, BUCKETS, limit=1 << 40))
            fitted = train(words, np.array(rows.column("toxic").to_pylist(), dtype=bool))
            return fitted._replace(bias=fitted.bias - lean)

        fitted = fit_on_sample(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), learn)
        model = Model(*fitted) if fitted else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(model, batch.column("text")) if model else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= THRESHOLD).astype(np.int32))],
                names=["doc_id", "held_out", "score", "predicted"],
            )

    marked = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    return marked.mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")
