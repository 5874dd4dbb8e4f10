"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One linear classifier per bit reads the
hashed character n-grams of a text and says which side of the bit it is on. The
codeword with the least loss over all bits, weighted by how reliable each bit's
classifier is, names the language; a close runner-up marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.wordgrams import fit_on_sample, held_out, labelled_sample, text_words

SIZES = range(2, 5)
BUCKETS = 1 << 12
PER_LANGUAGE = 400
EPOCHS = 150
UNKNOWN = "und"
#: Texts whose best language has less than this lead in probability are ambiguous.
CLOSE = 0.2


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray


def codewords(languages: int, seed: int = 11) -> np.ndarray:
    """One row of +1/-1 bits per language, far apart; no bit is the same for all.

    Up to five languages use every way to split them in two. More use the best of
    many random codes, by the least distance between two rows.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 5:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    best, found = -1.0, None
    for _ in range(300):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        apart = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if apart.min() > best and (np.abs(code.sum(axis=0)) < languages).all():
            best, found = apart.min(), code
    return found


def _features(texts: pa.Array) -> np.ndarray:
    """Square roots of each text's n-gram shares."""
    rows = []
    for words in text_words(texts, SIZES, BUCKETS):
        size = np.bincount(words.of, minlength=words.distinct)
        begin = np.concatenate([[0], np.cumsum(size)])
        order = np.argsort(words.of, kind="stable")
        grams = words.grams[order]
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            word = words.which[a:b]
            count = size[word]
            place = np.repeat(begin[word] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            share = np.bincount(grams[place], minlength=BUCKETS)
            rows.append((share / max(share.sum(), 1)).astype(np.float32))
    return np.stack(rows) if rows else np.zeros((0, BUCKETS), np.float32)


def train(texts: pa.Array, languages: list[str]) -> Model:
    """Fit one logistic classifier per bit by gradient descent; each language weighs the same."""
    names, which, count = np.unique(languages, return_inverse=True, return_counts=True)
    codes = codewords(len(names))
    x = _features(texts)
    scale = 1 / np.maximum(np.sqrt((x * x).mean(axis=0)), 1e-4)
    x *= scale
    side = codes[which].astype(np.float32)
    weight = (1 / (count[which] * len(names))).astype(np.float32)[:, None]
    w, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    step = 4 / max(float((x * x).sum(axis=1).mean()), 1)
    for _ in range(EPOCHS):
        slope = -side / (1 + np.exp(np.clip(side * (x @ w + bias), -30, 30))) * weight
        w -= step * (x.T @ slope)
        bias -= 0.1 * slope.sum(axis=0)
    right = (weight * (side * (x @ w + bias) > 0)).sum(axis=0)
    trust = np.clip(np.log((right + 0.01) / (1.01 - right)), 0.01, None)
    return Model([str(n) for n in names], codes, (w * scale[:, None]).astype(np.float32), bias, trust / trust.sum())


def decode(model: Model, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of bit margins the probability of each language, and the order from best to worst."""
    loss = np.stack([np.logaddexp(0, -4 * margins * code) @ model.trust for code in model.codes], axis=1)
    near = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    near /= near.sum(axis=1, keepdims=True)
    return near, np.argsort(-near, axis=1, kind="stable")


def identify(model: Model, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language index, probability and ambiguity of each text."""
    margins = []
    for words in text_words(texts, SIZES, BUCKETS):
        bits = [np.bincount(words.of, model.weights[words.grams, b], minlength=words.distinct) for b in range(len(model.bias))]
        bits.append(np.bincount(words.of, minlength=words.distinct))
        totals = [np.concatenate([[0.0], np.cumsum(v[words.which])]) for v in bits]
        *sums, count = (t[words.bounds[1:]] - t[words.bounds[:-1]] for t in totals)
        margins.append(np.stack(sums, axis=1) / np.maximum(count, 1)[:, None] + model.bias)
    near, order = decode(model, np.concatenate(margins))
    rows = np.arange(len(near))
    best = near[rows, order[:, 0]]
    close = best - near[rows, order[:, 1]] < CLOSE if near.shape[1] > 1 else np.zeros(len(rows), bool)
    return order[:, 0], best, close


def with_language(docs: DataFrame, per_language: int = PER_LANGUAGE) -> DataFrame:
    """`docs` (doc_id, text, lang, ...) with `lang_pred`, `lang_score` and `lang_ambiguous`.

    The classifiers learn from at most about `per_language` whole texts of each
    non-null lang, without the one document in four that a hash of doc_id holds
    out. A null text, a text without a letter, and every text when no language is
    known are `und` with score 0. Columns that already have these names are
    replaced. Repeated rows get the same answer; an empty table gives no rows.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(~held_out(F.col("doc_id")))
    sample = labelled_sample(known.select("doc_id", "lang", "text"), "lang", per_language).select("text", "lang")
    fitted = fit_on_sample(sample, lambda rows: train(rows.column("text").combine_chunks(), rows.column("lang").to_pylist()))
    model = Model(*fitted) if fitted else None
    columns = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_ambiguous")]
    names = pa.array(model.languages if model else [UNKNOWN])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = batch.column("_has_letter")
            if model and len(batch):
                which, best, close = identify(model, batch.column("text"))
                mask = letters.to_numpy(zero_copy_only=False)
                found = [pa.array(np.where(mask, names.take(pa.array(which)).to_numpy(zero_copy_only=False), UNKNOWN), pa.string()),
                         pa.array(np.where(mask, best, 0.0)), pa.array(mask & close)]
            else:
                found = [pa.array([UNKNOWN] * len(batch), pa.string()), pa.array([0.0] * len(batch), pa.float64()), pa.array([False] * len(batch), pa.bool_())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in columns], *found], names=[*columns, "lang_pred", "lang_score", "lang_ambiguous"]
            )

    schema = docs.select(columns).withColumns(
        {"lang_pred": F.lit(""), "lang_score": F.lit(0.0), "lang_ambiguous": F.lit(False)}
    ).schema
    return docs.select(*columns, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_has_letter")).mapInArrow(run, schema)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of `docs` in a language that can be named; texts without letters go."""
    return with_language(docs).where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)
