"""Which tokens of two tokenizers cover the same text.

Both encodings of a text spell the same bytes.  Where a token of each ends at
the same byte, the text falls into groups: the smallest stretches that both
encodings cover with whole tokens.  Every token of a group is linked with every
token that the other encoding has there.  Such links carry embeddings or
statistics from one vocabulary to another.
"""

from __future__ import annotations

import functools
import hashlib
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.spans import cut_spans
from tillwise.llm.words import hash_spans, text_blocks, utf8_buffer
from tillwise.session import fresh_path

SPACE = "▁"
#: Distinct spans that the tokenizers get at once, which bounds their memory.
SPANS_AT_ONCE = 20_000
#: Text aligned at once; the larger the block, the fewer spans are distinct.
BLOCK_BYTES = 8 << 20

_GROUPS_SCHEMA = "doc_id long, groups string"
_LINKS_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
                 "links array<int>, pairs array<long>, documents array<int>")
_RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                  "groups_sha256 string")


class AlignedBlock(NamedTuple):
    """Distinct spans of some texts with their alignment, and the spans of each text.

    ``sizes`` has each span's numbers of tokens of A and B, groups and links.
    Text ``i`` has the spans ``place[first[i]:first[i + 1]]``; ``valid`` marks
    the texts that both encodings spell in full.
    """

    groups: list[str]
    sizes: np.ndarray
    links: np.ndarray
    place: np.ndarray
    first: np.ndarray
    valid: np.ndarray


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece BPE model (B).

    The model puts a space before each text, so A gets the same space.
    """

    def __init__(self, byte_bpe_path: str, piece_path: str):
        self.a = Tokenizer.from_file(byte_bpe_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        signs = _byte_signs()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(signs[c] for c in entry) if signs.keys() >= set(entry) else entry.encode()
                        for entry in entries]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(one) for one in table], np.int64) for table in (self.a_bytes, self.b_bytes))
        #: Whether tokens of B have spaces only at their start, so that each word begins a token.
        self.words_apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)

    def align(self, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes where tokens of both end, and how many ids of A and of B lie before each."""
        a_ends, b_ends = (dict(zip(np.cumsum(sizes[ids]).tolist(), count(1)))
                          for sizes, ids in ((self.a_sizes, a_ids), (self.b_sizes, b_ids)))
        ends = sorted(a_ends.keys() & b_ends.keys())
        a_cuts, b_cuts = (np.fromiter(map(table.__getitem__, ends), np.int64, len(ends)) for table in (a_ends, b_ends))
        return np.array(ends, np.int64), a_cuts, b_cuts

    def block(self, texts: pa.Array) -> AlignedBlock:
        """Align all texts of a column, each distinct span once."""
        data, offsets = utf8_buffer(texts)
        filled = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1], 0x20)
        offsets = offsets + np.arange(len(offsets))
        starts, ends, first = cut_spans(data, offsets, self._cuts(data))
        _, at, place = np.unique(hash_spans(data, starts, ends, exact=True), return_index=True, return_inverse=True)
        raw = data.tobytes()
        spans = [raw[start:end] for start, end in zip(starts[at].tolist(), ends[at].tolist())]
        parts = [self._align_spans(spans[low:low + SPANS_AT_ONCE]) for low in range(0, max(len(spans), 1), SPANS_AT_ONCE)]
        groups, sizes, links, spelled = zip(*parts)
        wrong = np.concatenate([[0], np.cumsum(~np.concatenate(spelled)[place])])
        return AlignedBlock([text for part in groups for text in part], np.concatenate(sizes), np.concatenate(links),
                            place, first, filled & (np.diff(wrong[first]) == 0))

    def _align_spans(self, spans: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups, sizes and links of each span, and whether both encodings spell it.

        All spans are aligned at once, one behind the other, since both
        encodings have a token's end where a span ends.
        """
        written = [span.decode() for span in spans]
        encoded = [[one.ids for one in self.a.encode_batch_fast(written, add_special_tokens=False)],
                   self.b.encode([text[1:] for text in written], num_threads=1)]
        spelled = np.ones(len(spans), dtype=bool)
        for table, lists in zip((self.a_bytes, self.b_bytes), encoded):
            spelled &= [b"".join(map(table.__getitem__, ids)) == span for ids, span in zip(lists, spans)]
        for number in np.flatnonzero(~spelled).tolist():
            encoded[0][number] = encoded[1][number] = []
        (n_a, a_ids), (n_b, b_ids) = (
            (np.fromiter(map(len, lists), np.int64, len(lists)), np.fromiter(chain.from_iterable(lists), np.int64)) for lists in encoded)
        ends, a_cuts, b_cuts = self.align(a_ids, b_ids)
        a_first, b_first = (np.concatenate([[0], cuts])[:-1] for cuts in (a_cuts, b_cuts))
        a_size, b_size = a_cuts - a_first, b_cuts - b_first

        n_links = a_size * b_size
        group = np.repeat(np.arange(len(ends)), n_links)
        number = np.arange(len(group)) - (np.cumsum(n_links) - n_links)[group]
        links = a_ids[a_first[group] + number // b_size[group]] << 32 | b_ids[b_first[group] + number % b_size[group]]

        texts = np.empty(len(ends), object)
        alone = n_links == 1
        pairs, which = np.unique(links[alone[group]], return_inverse=True)
        texts[alone] = np.array([f"{pair >> 32}|{pair & 0xFFFFFFFF}" for pair in pairs.tolist()], object)[which]
        for i in np.flatnonzero(~alone).tolist():
            texts[i] = "|".join(",".join(map(str, ids[low:high].tolist())) for ids, low, high in (
                (a_ids, a_first[i], a_cuts[i]), (b_ids, b_first[i], b_cuts[i])))
        lengths = np.fromiter(map(len, spans), np.int64, len(spans)) * spelled
        owner = np.searchsorted(np.cumsum(lengths), ends)
        n_groups = np.bincount(owner, minlength=len(spans))
        until, texts = np.cumsum(n_groups), texts.tolist()
        groups = [";".join(texts[low:high]) for low, high in zip((until - n_groups).tolist(), until.tolist())]
        links_of = np.bincount(owner, n_links, minlength=len(spans)).astype(np.int64)
        return groups, np.stack([n_a, n_b, n_groups, links_of], axis=1), links, spelled

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Single spaces that begin a token in both encodings: those between two visible characters.

        Bytes that can belong to other white space, or to the sign that stands
        for a space, are left out.
        """
        cuts = np.zeros(len(data), dtype=bool)
        if self.words_apart:
            before = (data > 0x20) & (data != SPACE.encode()[-1])
            after = (data > 0x20) & ~np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
            cuts[1:-1] = before[:-2] & (data[1:-1] == 0x20) & after[2:]
        return cuts


@functools.lru_cache(maxsize=1)
def token_aligner(byte_bpe_path: str, piece_path: str) -> TokenAligner:
    """The aligner of two tokenizer files, made once per worker."""
    return TokenAligner(byte_bpe_path, piece_path)


def token_groups(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """Return ``doc_id, groups`` for every row of ``docs``.

    ``groups`` lists the ids of both encodings group by group, such as
    ``a1,a2|b1;a3|b2,b3``.  Strings of special tokens are plain text.  It is
    empty for a null or empty text, and for one that an encoding can't spell.
    Repeated rows each get their groups; further columns change nothing.
    """
    def align(batches):
        aligner = token_aligner(byte_bpe_path, piece_path)
        for rows in text_blocks(batches, "text", BLOCK_BYTES):
            aligned = aligner.block(rows.column("text"))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(_written(aligned), pa.string())],
                                             ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _GROUPS_SCHEMA)


def link_statistics(docs: DataFrame, byte_bpe_path: str, piece_path: str) -> DataFrame:
    """How well the links of each document agree with those of all documents.

    The count of an id pair is the number of rows of ``docs`` that link it.
    Returns per row ``doc_id``; ``n_a, n_b, n_groups, n_links``, the numbers of
    tokens, groups and links; ``n_best``, the links whose count is the highest
    that their A id has with any partner; ``count_sum``, the counts of all
    links added up; and ``groups_sha256``, the checksum of ``token_groups``.
    Rows without groups have zeros and an empty checksum.

    Documents go through the tokenizers once, in blocks of 8 MB of text.  Only
    the distinct pairs of each block are shuffled, to be counted and sent back.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "token_alignment")

    def align(batches):
        aligner = token_aligner(byte_bpe_path, piece_path)
        numbers = count(TaskContext.get().partitionId() << 32)
        for rows in text_blocks(batches, "text", BLOCK_BYTES):
            yield from _block_rows(next(numbers), rows.column("doc_id"), aligner.block(rows.column("text")))

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, _LINKS_SCHEMA)
     .write.option("compression", "zstd").parquet(path))
    blocks = spark.read.schema(_LINKS_SCHEMA).parquet(path)

    found = blocks.where(F.col("pairs").isNotNull()).select(
        "block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "one")
    ).select("block", "place", F.col("one.pairs").alias("pair"), F.col("one.documents").alias("documents"))
    totals = found.groupBy("pair").agg(F.sum("documents").alias("total")).withColumn("a", F.shiftright("pair", 32))
    # one row per id of A, so never larger than its vocabulary
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    counts = totals.join(F.broadcast(highest), "a").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))
    known = found.select("block", "place", "pair").join(counts, "pair").select(
        F.col("block").alias("of_block"), "place", "total", "best")
    return (blocks.where(F.col("pairs").isNull()).drop("pairs", "documents").groupBy("block")
            .cogroup(known.groupBy("of_block")).applyInArrow(_add_counts, _RESULT_SCHEMA))


def _written(aligned: AlignedBlock) -> list[str]:
    """The groups of each text."""
    place, first = aligned.place.tolist(), aligned.first.tolist()
    return [";".join([aligned.groups[i] for i in place[low:high]]) if valid else ""
            for low, high, valid in zip(first, first[1:], aligned.valid.tolist())]


def _block_rows(block: int, doc_ids: pa.Array, aligned: AlignedBlock):
    """One row per text, whose links are places in the block's list of pairs; then a row with that list."""
    place, first = aligned.place, aligned.first
    totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(aligned.sizes[place, :3], axis=0)])
    n_a, n_b, n_groups = (np.diff(totals[first], axis=0) * aligned.valid[:, None]).T
    sizes = aligned.sizes[:, 3]
    pairs, pool = np.unique(aligned.links, return_inverse=True)
    lengths = np.where(np.repeat(aligned.valid, np.diff(first)), sizes[place], 0)
    running = np.concatenate([[0], np.cumsum(lengths)])
    begins = np.cumsum(sizes) - sizes
    links = pool[np.repeat(begins[place] - running[:-1], lengths) + np.arange(running[-1])]
    offsets = running[first]
    texts = np.repeat(np.arange(len(first) - 1), np.diff(offsets))
    distinct = np.unique(texts * max(len(pairs), 1) + links) % max(len(pairs), 1)
    documents = np.bincount(distinct, minlength=len(pairs))
    digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in _written(aligned)]
    names = ["block", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links", "pairs", "documents"]
    n = len(digests)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), doc_ids, pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(digests, pa.string()),
         pa.ListArray.from_arrays(offsets.astype(np.int32), links.astype(np.int32)),
         pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int32()))], names)
    kept = np.flatnonzero(documents)  # pairs of texts that can't be spelled in full have no documents
    zero, none = pa.array([0]), pa.nulls(1, pa.list_(pa.int32()))
    if len(kept):
        yield pa.RecordBatch.from_arrays(
            [pa.array([block]), pa.nulls(1, pa.int64()), zero, zero, zero, pa.array([""]), none,
             pa.array([pairs.tolist()], pa.list_(pa.int64())), pa.array([documents.tolist()], pa.list_(pa.int32()))], names)


def _add_counts(rows: pa.Table, known: pa.Table) -> pa.Table:
    """Replace the links of a block's rows by how many there are, how many are best, and their counts."""
    place = known.column("place").to_numpy()
    total, best = np.zeros((2, int(place.max(initial=-1)) + 1), np.int64)
    total[place] = known.column("total").to_numpy()
    best[place] = known.column("best").to_numpy()
    links = rows.column("links").combine_chunks()
    links = links.combine_chunks() if isinstance(links, pa.ChunkedArray) else links
    offsets = links.offsets.to_numpy() - links.offsets[0].as_py() if len(links) else np.zeros(1, np.int64)
    flat = links.flatten().to_numpy()

    def sums(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values[flat])])[offsets]))

    return pa.table({name: rows.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")} | {
        "n_links": pa.array(np.diff(offsets).astype(np.int64)), "n_best": sums(best), "count_sum": sums(total),
        "groups_sha256": rows.column("groups_sha256")})


def _byte_signs() -> dict[str, int]:
    """The characters with which byte-level vocabularies write bytes.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, for the characters from U+0100.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(0x100) if byte not in printable)
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}
