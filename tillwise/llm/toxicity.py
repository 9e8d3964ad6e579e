"""Toxic texts, told by the parts of their words.

Every run of three to five letters has a vector.  A text's vector is the mean
over all its runs, and a softmax layer turns it into a probability.  Vectors
and layer are trained together.  A misspelt word shares most of its runs with
the word that was meant, so it counts much the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import NOT_ALPHANUMERIC, mix, split_words, text_blocks, utf8_buffer
from tillwise.session import shared_dir

BUCKET_BITS, LENGTHS, DIMENSIONS = 19, (3, 4, 5), 8
#: Runs get a vector if toxic texts hold them so many times as often, by so many standard errors.
MIN_RATIO, MIN_ERRORS = 3, 3
#: Bytes of text handled at once; its runs take many times as much memory.
BLOCK_BYTES = 1 << 20
#: Runs without meaning that every text is taken to hold besides its own; they steady short texts.
NEUTRAL_RUNS = 200
_FOLDED = np.where(NOT_ALPHANUMERIC, 0x20, np.arange(256)).astype(np.uint8)
_FOLDED[ord("A"):ord("Z") + 1] += 32


class ToxicityModel(NamedTuple):
    """What each run of letters adds to a text's log odds, on average, and the odds of an empty text."""

    weights: np.ndarray
    bias: float


def train_toxicity(docs: DataFrame, labels: DataFrame, rows_per_label: int = 2000, steps: int = 300) -> ToxicityModel:
    """Fit a model on the documents whose ``labels.toxic`` is 1 or 0.

    At most ``rows_per_label`` documents of each label are used, chosen by a
    hash of their ids.  The driver gets only the runs of letters that tell
    toxic texts apart, however long the texts are.  Rows without label or id
    are ignored.  Without labelled documents every text scores 0.5.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_label)
              for label in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    shared_dir(docs.sparkSession)
    texts = sample.select("toxic", "text").mapInArrow(_count_runs, "toxic int, runs array<int>, parts array<float>").checkpoint()
    telling = _telling_runs(texts)
    rows = texts.mapInArrow(_keep_runs(telling), texts.schema).toArrow()
    if not rows.num_rows:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0)
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    runs, parts = rows["runs"].combine_chunks(), rows["parts"].combine_chunks()
    sizes = runs.value_lengths().to_numpy()
    vectors, bias = _fit(toxic, runs.flatten().to_numpy(), parts.flatten().to_numpy(), sizes, len(telling), steps)
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[telling] = vectors
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``; null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for block, scores in _scored_blocks(batches, sent.value):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that score below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for block, scores in _scored_blocks(batches, sent.value):
            yield block.filter(pa.array(scores < threshold))

    return docs.mapInArrow(keep, docs.schema)


def _scored_blocks(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The same rows in small blocks, each with its texts' scores."""
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        runs, texts = _letter_runs(block.column("text"))
        sums = np.bincount(texts, model.weights[runs], block.num_rows)
        counts = np.bincount(texts, minlength=block.num_rows)
        yield block, 1 / (1 + np.exp(-(sums / (counts + NEUTRAL_RUNS) + model.bias)))


def _letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of letters in each text's distinct words, and the text that each is in.

    A run may begin or end with the border of its word, written as a space.
    """
    data, _ = utf8_buffer(column)
    words = split_words(column, NOT_ALPHANUMERIC)
    owners = np.repeat(np.arange(len(column)), np.diff(words.first))
    distinct = np.sort(np.unique(mix(words.hashes + owners.astype(np.uint64)), return_index=True)[1])
    starts, sizes, owners = words.starts[distinct], (words.ends - words.starts)[distinct], owners[distinct]
    begins = np.cumsum(sizes + 1) - sizes  # of each word behind its border
    padded = np.full(int((sizes + 1).sum()) + 1, 0x20, np.uint8)
    letters = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    padded[np.repeat(begins, sizes) + letters] = _FOLDED[data[np.repeat(starts, sizes) + letters]]
    owners = np.append(np.repeat(owners, sizes + 1), 0)
    before = np.concatenate([[0], np.cumsum(padded == 0x20)])
    values = mix(padded.astype(np.uint64) + np.uint64(1))
    runs, texts = [], []
    for length in LENGTHS:
        count = max(len(padded) - length + 1, 0)
        places = np.flatnonzero(before[length - 1:][:count] == before[1:][:count])
        hashes = np.zeros(len(places), np.uint64)
        for offset in range(length):
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + values[places + offset]
        runs.append((mix(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        texts.append(owners[places])
    return np.concatenate(runs), np.concatenate(texts)


def _count_runs(batches):
    """Each text's distinct runs, with the part of all its runs that each makes up."""
    for block in text_blocks(batches, "text", BLOCK_BYTES):
        runs, texts = _letter_runs(block.column("text"))
        distinct, counts = np.unique(texts.astype(np.int64) << BUCKET_BITS | runs, return_counts=True)
        owners = distinct >> BUCKET_BITS
        totals = np.bincount(texts, minlength=block.num_rows)
        offsets = np.searchsorted(owners, np.arange(block.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [block.column("toxic").cast(pa.int32()),
             pa.ListArray.from_arrays(offsets, (distinct & ((1 << BUCKET_BITS) - 1)).astype(np.int32)),
             pa.ListArray.from_arrays(offsets, (counts / (totals + NEUTRAL_RUNS)[owners]).astype(np.float32))],
            ["toxic", "runs", "parts"])


def _telling_runs(texts: DataFrame) -> np.ndarray:
    """Runs that toxic texts hold clearly more often, in ascending order.

    Others would tell single texts, topics or languages apart.  Spark counts
    the texts of each run, so only a count per bucket reaches the driver.
    """
    totals = dict(texts.groupBy("toxic").count().collect())
    held = texts.select("toxic", F.explode("runs").alias("run")).groupBy("run").agg(
        *(F.count_if(F.col("toxic") == label).alias(f"texts_{label}") for label in (0, 1))).toArrow()
    texts_of = [totals.get(label, 0) + 1 for label in (0, 1)]
    shares = [(held[f"texts_{label}"].to_numpy() + 0.5) / texts_of[label] for label in (0, 1)]
    error = np.sqrt(sum(share * np.maximum(1 - share, 0) / count for share, count in zip(shares, texts_of)))
    telling = (shares[1] > MIN_RATIO * shares[0]) & (shares[1] - shares[0] > MIN_ERRORS * error)
    return np.sort(held["run"].to_numpy()[telling])


def _keep_runs(telling: np.ndarray):
    """Reduce each text to its telling runs, numbered by their place in ``telling``."""
    def keep(batches):
        number = np.full(1 << BUCKET_BITS, -1, np.int32)
        number[telling] = np.arange(len(telling))
        for batch in batches:
            runs, parts = batch.column("runs"), batch.column("parts")
            numbers = number[runs.flatten().to_numpy()]
            kept = numbers >= 0
            ends = np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
            offsets = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.ListArray.from_arrays(offsets, numbers[kept]),
                 pa.ListArray.from_arrays(offsets, parts.flatten().to_numpy()[kept])], ["toxic", "runs", "parts"])

    return keep


def _fit(toxic: np.ndarray, runs: np.ndarray, parts: np.ndarray, sizes: np.ndarray, n_runs: int, steps: int) -> tuple[np.ndarray, float]:
    """Train vectors and softmax layer together with Adam, on batches of 512 texts; both labels weigh the same.

    Returns what each run adds to a text's log odds, and the odds of an empty text.
    """
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.1, (n_runs, DIMENSIONS))
    layer, bias = random.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    ends = np.cumsum(sizes)
    moments = [(np.zeros_like(value), np.zeros_like(value)) for value in (vectors, layer, bias)]
    for step in range(1, steps + 1):
        texts = random.choice(len(toxic), min(512, len(toxic)), replace=False)
        places = np.concatenate([np.arange(ends[t] - sizes[t], ends[t]) for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes[texts])
        found, part = runs[places], parts[places]
        odds = vectors @ layer
        odds = np.stack([np.bincount(owner, odds[found, label] * part, len(texts)) for label in (0, 1)], axis=1) + bias
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        errors = odds / odds.sum(axis=1, keepdims=True) - np.stack([1 - toxic[texts], toxic[texts]], axis=1)
        errors *= weight[texts][:, None] / len(texts)
        pulls = np.stack([np.bincount(found, errors[owner, label] * part, len(vectors)) for label in (0, 1)], axis=1)
        gradients = (pulls @ layer.T, vectors.T @ pulls, errors.sum(axis=0))
        for value, gradient, (mean, square) in zip((vectors, layer, bias), gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0])
