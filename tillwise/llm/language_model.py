"""Scores of texts under a word-pair model whose counts are held in a log-frequency Bloom filter.

Word counts are exact.  Counts of word pairs are rounded down to steps of a
geometric scale, and a pair is entered once for every step up to its own.
Probing a pair step by step until one is missing gives its count back.  Every
pair is entered, however rare.  The filter lies in segments of bounded size,
whose number grows with the texts; probes are sent to their segment.  Only
the most frequent words and pairs, whose number has a bound, are broadcast.

Tokens travel as 32-bit codes: the place of a frequent word, or else a hash.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.words import mix, split_words, text_blocks
from tillwise.session import fresh_path

#: So many of the most frequent words, and of the most frequent pairs, are broadcast at most.
MOST = 1 << 20
#: Tokens for each segment of the filter.
SEGMENT_TOKENS = 1 << 20
#: Bytes of text that a task splits into tokens at once.
TEXT_BYTES = 1 << 20
#: Tokens whose pairs a task counts before it sends them on.
COUNTED_TOKENS = 1 << 20
#: Pairs of a word with at least this part of all tokens are dealt to all segments.
HOT = 2.0 ** -16
#: Texts whose open tokens are sent to the segments at once.
PROBED_TEXTS = 1 << 11
#: Texts whose scores are summed up together, as a power of two.
BLOCK_BITS = 12
#: Ratio of neighbouring steps of the count scale, and what each pair leaves to unseen ones.
STEP, DISCOUNT = 1.25, 0.5
PROBES, BITS_PER_ENTRY = 6, 10
#: Stands for the end of a text.
END = np.uint64(1)
#: The code of the word before a text's first one.
NOTHING = (1 << 32) - 1
_COUNTED = "segment long, bits binary, words binary, counts binary, seen binary, pairs binary, steps binary"
_PROBES = "segment long, row binary, pair binary, n binary"


class Words(NamedTuple):
    """Words in ascending order of their hashes, with their counts.

    ``seen`` is the part of that count that goes to the followers known from the texts.
    """

    words: np.ndarray
    counts: np.ndarray
    seen: np.ndarray


class LanguageModel(NamedTuple):
    """Counts of the training texts: all words and pairs as tables, frequent ones as arrays."""

    vocabulary: DataFrame
    pairs: DataFrame
    segments: int
    tokens: int
    distinct: int
    frequent: Words
    frequent_pairs: np.ndarray
    frequent_steps: np.ndarray


def train_language_model(docs: DataFrame, frequent: float = 0.0,
                         segment_tokens: int = SEGMENT_TOKENS) -> LanguageModel:
    """Count the words and word pairs of all texts of ``docs``.

    Words are separated by white space, A-Z count as a-z, and each text ends
    with one more token.  Null texts count as empty, repeated rows as often as
    they occur.  ``frequent`` is the least part of all tokens that a broadcast
    word or pair has, and ``segment_tokens`` says how large a segment is; the
    counts don't depend on them.
    """
    spark, texts = docs.sparkSession, docs.select("text")
    path = fresh_path(spark, "language_model")
    counted = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{path}/words")
    vocabulary = spark.read.schema(counted.schema).parquet(f"{path}/words")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    rows = vocabulary.where(F.col("n") >= max(tokens * frequent, _least_count(vocabulary))).toArrow()
    words, counts = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.argsort(words)
    words, counts = words[order], counts[order]
    segments = tokens // segment_tokens + 1
    sent = spark.sparkContext.broadcast((words, counts >= tokens * HOT))
    pairs = (texts.mapInArrow(_pair_counter(sent, segments), "segment long, pair binary, n binary")
             .groupBy("segment").applyInArrow(_segment_builder(len(words), tokens * frequent, MOST // segments + 1), _COUNTED))
    pairs.write.parquet(f"{path}/pairs")
    pairs = spark.read.schema(pairs.schema).parquet(f"{path}/pairs")
    # pairs of a hot word lie in many segments
    parts = pairs.select("words", "seen").mapInArrow(_frequent_parts(len(words)), "word long, seen double")
    parts = parts.groupBy("word").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(len(words))
    seen[parts["word"].to_numpy()] = parts["seen"].to_numpy()
    often = pairs.select("pairs", "steps").toArrow()
    keys, steps = _values(often["pairs"], np.uint64), _values(often["steps"], np.uint8)
    order = np.argsort(keys)
    return LanguageModel(vocabulary, pairs.select("segment", "bits", "words", "counts", "seen"), segments, tokens,
                         distinct, Words(words, counts, seen), keys[order], steps[order])


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``base_score`` is the log10 probability of the text's tokens by their
    counts alone, each raised by 0.1.  ``score`` takes the word before into
    account where that pair is known, and falls back to the count otherwise.
    A null or empty text has the end as its only token.
    """
    spark = docs.sparkSession
    total = model.tokens + 0.1 * (model.distinct + 1)
    hot = model.frequent.counts >= model.tokens * HOT
    sent = spark.sparkContext.broadcast((model.frequent, model.frequent_pairs, model.frequent_steps, total))
    dealt = spark.sparkContext.broadcast(hot)
    path = fresh_path(spark, "language_model")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scorer(sent), "row long, doc_id long, n_tokens long, n_frequent long, base double, gain double, "
                       "before binary, word binary, rare_before binary, rare binary").write.parquet(path)
    scored = spark.read.parquet(path)
    rare = (scored.select("row", "rare_before", "rare").mapInArrow(_rare_tokens, "row long, before long, word long")
            .join(model.vocabulary, "word", "left"))
    path = fresh_path(spark, "language_model")
    rare.write.parquet(path)
    rare = spark.read.schema(rare.schema).parquet(path)
    probes = scored.select("row", "before", "word").mapInArrow(_frequent_probes(dealt, model.segments), _PROBES).union(
        rare.where(F.col("before") != NOTHING).mapInArrow(_rare_probes(dealt, model.segments), _PROBES))
    gains = (probes.groupBy("segment").cogroup(model.pairs.groupBy("segment"))
             .applyInArrow(_segment_gains(sent), "block long, row binary, more binary")
             .groupBy("block").applyInArrow(_summed_gains, "row long, more double"))
    share = (F.coalesce("n", F.lit(0)) + 0.1) / total
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(share)).alias("rare_base"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored.select("row", "doc_id", "n_tokens", "n_frequent", "base", "gain").join(rare, "row", "left").join(
        gains, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("gain") + F.coalesce("more", F.lit(0.0))).alias("score"))


def _least_count(vocabulary: DataFrame) -> int:
    """The smallest count that no more than ``MOST`` words reach."""
    sizes = vocabulary.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toArrow()
    counts, reached = sizes["n"].to_numpy(), np.cumsum(sizes["words"].to_numpy())
    return int(counts[reached <= MOST].min(initial=np.iinfo(np.int64).max))


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end behind each, and where each text begins."""
    words = split_words(column)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


class _Places:
    """Finds many values in a large ascending array, mostly with one look at a table."""

    def __init__(self, ordered: np.ndarray):
        self.ordered = ordered
        self.shift = np.uint64(63 - len(ordered).bit_length())
        self.table = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.table[self._slots(ordered)] = np.arange(len(ordered), dtype=np.int32)

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values * np.uint64(0x9E3779B97F4A7C15) >> self.shift

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1."""
        if not len(self.ordered):
            return np.full(len(values), -1)
        at = self.table[self._slots(values)].astype(np.int64)
        other = self.ordered[at] != values
        # values that share their slot with another one
        again = np.flatnonzero(other & (at >= 0))
        at[again] = _find(self.ordered, values[again])
        return at


def _codes(at: np.ndarray, tokens: np.ndarray, frequent: int) -> np.ndarray:
    """The code of each token, given its place among the frequent words or -1."""
    return np.where(at >= 0, at.astype(np.uint64), _rare_codes(tokens, frequent))


def _rare_codes(tokens: np.ndarray, frequent: int) -> np.ndarray:
    return tokens % np.uint64(NOTHING - frequent) + np.uint64(frequent)


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return before.astype(np.uint64) << np.uint64(32) | words


def _halves(pairs: np.ndarray, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the word before and of the word among the frequent ones, or -1."""
    halves = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(NOTHING)).astype(np.int64)
    return tuple(np.where(half < frequent, half, -1) for half in halves)


def _dealt(pairs: np.ndarray, hot: np.ndarray, segments: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each segment, with its values of every column as bytes.

    All pairs of a first word share a segment; only those of a hot one are dealt.
    """
    spread = np.append(hot, False)[_halves(pairs, len(hot))[0]]
    segment = mix(np.where(spread, pairs, pairs >> np.uint64(32))) % np.uint64(segments)
    order = np.argsort(segment, kind="stable")
    held, starts = np.unique(segment[order], return_index=True)
    edges = np.append(starts, len(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(held.astype(np.int64)), *(_bytes(column[order], edges) for column in columns.values())],
        ["segment", *columns])


def _bytes(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Runs of values between ascending edges as the bytes of one row each.

    The lowest bytes of a run come first and its highest last, which compresses well.
    """
    planes = values.view(np.uint8).reshape(len(values), values.itemsize)
    return pa.array([planes[a:b].T.tobytes() for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())], pa.binary())


def _values(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    """The values of all rows of a column written by ``_bytes``."""
    size = np.dtype(kind).itemsize
    runs = [np.frombuffer(run, np.uint8).reshape(size, -1).T for run in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, size), np.uint8), *runs])).view(kind).ravel()


def _token_runs(batches):
    """The tokens of many texts at a time."""
    held, size = [], 0
    for block in text_blocks(batches, "text", TEXT_BYTES):
        held.append(_tokens(block.column("text"))[0])
        size += len(held[-1])
        if size >= COUNTED_TOKENS:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def _count_words(batches):
    for tokens in _token_runs(batches):
        words, counts = np.unique(tokens, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _pair_counter(sent, segments: int):
    def count_pairs(batches):
        words, hot = sent.value
        places = _Places(words)
        for tokens in _token_runs(batches):
            codes = _codes(places.find(tokens), tokens, len(words))
            pairs, counts = np.unique(_pairs(codes[:-1], codes[1:])[tokens[:-1] != END], return_counts=True)
            yield _dealt(pairs, hot, segments, pair=pairs, n=counts)
    return count_pairs


def _segment_builder(frequent: int, often: float, most: int):
    def build(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        pairs, same = np.unique(_values(rows["pair"], np.uint64), return_inverse=True)
        counts = np.bincount(same, _values(rows["n"], np.int64))
        steps = np.floor(np.log(counts) / np.log(STEP) + 1e-9).astype(np.int64)
        words, place = np.unique((pairs >> np.uint64(32)).astype(np.uint32), return_inverse=True)
        known = np.flatnonzero(counts >= often)
        before, word = _halves(pairs[known], frequent)
        known = known[(before >= 0) & (word >= 0)]
        known = np.sort(known[np.argsort(-counts[known], kind="stable")[:most]])
        held = {"bits": _filter_bits(pairs, steps), "words": words, "counts": np.bincount(place, counts).astype(np.int64),
                "seen": np.bincount(place, STEP ** steps - DISCOUNT), "pairs": pairs[known], "steps": steps[known].astype(np.uint8)}
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int64()),
                         **{name: _bytes(one, np.array([0, len(one)])) for name, one in held.items()}})
    return build


def _frequent_parts(frequent: int):
    def parts(batches):
        for batch in batches:
            words, seen = _values(batch.column("words"), np.uint32), _values(batch.column("seen"), np.float64)
            held = words < frequent
            yield pa.RecordBatch.from_arrays([pa.array(words[held].astype(np.int64)), pa.array(seen[held])], ["word", "seen"])
    return parts


def _scorer(sent):
    def score(batches):
        frequent, pairs, steps, total = sent.value
        words, known_pairs = _Places(frequent.words), _Places(pairs)
        row = TaskContext.get().partitionId() << 33
        for block in text_blocks(batches, "text", TEXT_BYTES):
            tokens, first = _tokens(block.column("text"))
            at = words.find(tokens)
            codes = _codes(at, tokens, len(frequent.words)).astype(np.uint32)
            begins, known = np.append(END, tokens[:-1]) == END, at >= 0
            before = np.where(begins, np.uint32(NOTHING), np.append(np.uint32(0), codes[:-1]))
            share = (np.append(frequent.counts, 0)[at] + 0.1) / total
            base = np.where(known, np.log10(share), 0.0)
            pair = known_pairs.find(_pairs(before, codes))
            often = np.flatnonzero(pair >= 0)
            gain = np.zeros(len(tokens))
            gain[often] = _gains(STEP ** steps[pair[often]], share[often], frequent, before[often])
            # other tokens need a segment of the filter, or a rare word's count
            left, rare = known & ~begins & (pair < 0), ~known
            left_edges, rare_edges = (np.concatenate([[0], np.cumsum(held)])[first] for held in (left, rare))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + block.num_rows)), block.column("doc_id"), pa.array(np.diff(first)),
                 pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                 pa.array(np.add.reduceat(base, first[:-1])), pa.array(np.add.reduceat(gain, first[:-1])),
                 _bytes(before[left], left_edges), _bytes(codes[left], left_edges),
                 _bytes(before[rare], rare_edges), _bytes(tokens[rare], rare_edges)],
                ["row", "doc_id", "n_tokens", "n_frequent", "base", "gain", "before", "word", "rare_before", "rare"])
            row += block.num_rows
    return score


def _gains(counts: np.ndarray, share: np.ndarray, words: Words, at: np.ndarray) -> np.ndarray:
    """What the word before adds to the log10 probability of words with a ``share`` of all tokens.

    ``counts`` are those of the pairs, 0 for unseen ones, and ``at`` says where
    the word before is in ``words``.  It gives its followers their part, and
    the rest to all words by their share.
    """
    before = words.counts[at]
    return np.log10(np.maximum(counts - DISCOUNT, 0) / before / share + 1 - words.seen[at] / before)


def _rows(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    """The row of each value in a column of bytes."""
    sizes = [len(one) // np.dtype(kind).itemsize for one in batch.column(column).to_pylist()]
    return np.repeat(batch.column("row").to_numpy(), sizes)


def _rare_tokens(batches):
    for batch in batches:
        before, words = _values(batch.column("rare_before"), np.uint32), _values(batch.column("rare"), np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(_rows(batch, "rare", np.uint64)), pa.array(before.astype(np.int64)),
                                          pa.array(words.view(np.int64))], ["row", "before", "word"])


def _frequent_probes(dealt, segments: int):
    def probes(batches):
        # a batch may hold the open tokens of ten thousand texts
        for batch in (batch.slice(at, PROBED_TEXTS) for batch in batches for at in range(0, batch.num_rows, PROBED_TEXTS)):
            pairs = _pairs(_values(batch.column("before"), np.uint32), _values(batch.column("word"), np.uint32))
            # the segment looks the counts of frequent words up itself
            yield _dealt(pairs, dealt.value, segments, row=_rows(batch, "word", np.uint32), pair=pairs,
                         n=np.zeros(len(pairs), np.int64))
    return probes


def _rare_probes(dealt, segments: int):
    def probes(batches):
        for batch in batches:
            words = _rare_codes(batch.column("word").to_numpy().view(np.uint64), len(dealt.value))
            pairs = _pairs(batch.column("before").to_numpy(), words)
            yield _dealt(pairs, dealt.value, segments, row=batch.column("row").to_numpy(), pair=pairs,
                         n=batch.column("n").fill_null(0).to_numpy())
    return probes


def _segment_gains(sent):
    def gains(probes: pa.Table, segment: pa.Table) -> pa.Table:
        frequent, _, _, total = sent.value
        own = Words(*(_values(segment[name], kind) for name, kind in
                      (("words", np.uint32), ("counts", np.int64), ("seen", np.float64))))
        bits, found = _values(segment["bits"], np.uint8), []
        for part in _parts(probes):
            row, pairs, n = (_values(part[name], kind) for name, kind in
                             (("row", np.int64), ("pair", np.uint64), ("n", np.int64)))
            often, word = _halves(pairs, len(frequent.words))
            share = (np.where(word >= 0, np.append(frequent.counts, 0)[word], n) + 0.1) / total
            here = _find(own.words, (pairs >> np.uint64(32)).astype(np.uint32))
            counts = _filter_counts(bits, pairs)
            gain = np.zeros(len(row))
            for words, at in ((frequent, often), (own, np.where(often < 0, here, -1))):
                held = np.flatnonzero(at >= 0)
                gain[held] = _gains(counts[held], share[held], words, at[held])
            rows, more = _summed(row, gain)
            # a text has tokens in most segments, so many texts' sums travel as one row
            blocks, starts = np.unique(rows >> BLOCK_BITS, return_index=True)
            edges = np.append(starts, len(rows))
            found.append(pa.table({"block": blocks, "row": _bytes(rows, edges), "more": _bytes(more, edges)}))
        return pa.concat_tables(found or [pa.schema(
            {"block": pa.int64(), "row": pa.binary(), "more": pa.binary()}).empty_table()])
    return gains


def _summed_gains(sums: pa.Table) -> pa.Table:
    return pa.table(dict(zip(("row", "more"), _summed(_values(sums["row"], np.int64), _values(sums["more"], np.float64)))))


def _summed(rows: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row once, with the sum of its gains."""
    rows, place = np.unique(rows, return_inverse=True)
    return rows, np.bincount(place, gains, len(rows)).astype(np.float64)


def _parts(probes: pa.Table) -> list[pa.Table]:
    """The probes in slices of about a megabyte of pairs, which bounds the memory of looking them up."""
    ends = np.cumsum(pc.binary_length(probes["pair"]).to_numpy(), dtype=np.int64)
    starts = np.unique(ends >> 20, return_index=True)[1].tolist()
    return [probes.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(ends)])]


def _bit(pairs: np.ndarray, step: int, probe: int, size: int) -> np.ndarray:
    """The bit that a probe for one step of each pair looks at."""
    return (mix(pairs * np.uint64(1024) + np.uint64(step * PROBES + probe)) % np.uint64(size)).astype(np.int64)


def _filter_bits(pairs: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """A segment of the filter that holds the given pairs."""
    size = (int((steps + 1).sum()) * BITS_PER_ENTRY // 8 + 64) * 8
    held = np.zeros(size, dtype=bool)
    for step in range(int(steps.max(initial=-1)) + 1):
        entered = pairs[steps >= step]
        for probe in range(PROBES):
            held[_bit(entered, step, probe, size)] = True
    return np.packbits(held, bitorder="little")


def _filter_counts(bits: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The rounded count of each pair; 0 for those never entered."""
    found, places, step = np.zeros(len(pairs)), np.arange(len(pairs) if len(bits) else 0), 0
    while len(places):
        for probe in range(PROBES):
            bit = _bit(pairs[places], step, probe, len(bits) * 8)
            places = places[bits[bit >> 3] >> (bit & 7) & 1 == 1]
        found[places] = STEP ** step
        step += 1
    return found
