"""Token ids of a corpus as ORC files, in the order of the document ids.

ORC stores the ids with its integer run-length encoding in stripes that tasks
read in parallel.  Row indexes and a Bloom filter on ``doc_id`` let a reader of
single documents skip stripes and rows by their metadata.
"""

from __future__ import annotations

import functools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm.spans import KnownSpans, cut_spans
from tillwise.llm.words import text_blocks, utf8_buffer

_FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
_ENDS_WORD = b".,;:!?)\n"
_WHITE = b" \t\n\v\f\r\x1c\x1d\x1e\x1f"


class SpanEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each repeated piece once."""

    def __init__(self, tokenizer_path: str):
        # each core has a worker of its own, so threads would only add memory
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.known = KnownSpans(self._ids)
        self.cuts = self._cuts()

    @staticmethod
    def _cuts() -> np.ndarray:
        """Pairs of bytes that always lie in two pieces of the tokenizer's split pattern.

        These are a letter and a sign such as a full stop behind it.  Signs
        that special tokens hold are left out.
        """
        cuts = np.zeros((256, 256), dtype=bool)
        letters = [b for b in range(128) if chr(b).isalpha()]
        cuts[np.ix_(letters, list(_ENDS_WORD))] = True
        return cuts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts behind each other, and the number of ids of each text."""
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = self.cuts[data[:-1], data[1:]]
        # letters such as é take two bytes, of which the first is 0xC3
        cuts[2:] |= (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7) & self.cuts[ord("a")][data[2:]]
        cuts[:-1] |= (data[:-1] == 0x20) & _opens_word()[data[1:]]
        starts, ends, first = cut_spans(data, offsets, cuts)
        place = self.known.find(data, starts, ends, np.zeros(len(starts), bool))
        sizes = self.known.sizes[place]
        running = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self.known.pool[np.repeat(self.known.begins[place] - running[:-1], sizes) + np.arange(running[-1])]
        return ids, np.diff(running[first])

    def _ids(self, spans: list[tuple[str, bool]]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast([text for text, _ in spans], add_special_tokens=False)
        return [one.ids for one in encoded]


@functools.lru_cache(maxsize=1)
def _opens_word() -> np.ndarray:
    """Bytes that surely begin a visible character and no special token."""
    opens = np.ones(256, dtype=bool)
    opens[[*_WHITE, ord("<"), 0xC2, 0xE1, 0xE2, 0xE3, 0x85]] = False
    return opens


@functools.lru_cache(maxsize=1)
def span_encoder(tokenizer_path: str) -> SpanEncoder:
    """The encoder of a tokenizer file, made once per worker."""
    return SpanEncoder(tokenizer_path)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Encode every text of ``docs``, append ``end_id`` to each, and write ORC files to the new folder ``path``.

    Rows are in ascending ``doc_id`` order within and across files, with null
    ids first and rows of equal ids ordered by a hash of their text.  A null
    text is written as an empty one: its only id is ``end_id``.  Further
    columns of ``docs`` are not written.
    """
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange(*order).sortWithinPartitions(*order))

    def encode(batches):
        encoder, part, written = span_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        for block in text_blocks(batches, "text"):
            ids, sizes = encoder.encode(*utf8_buffer(block.column("text")))
            ends = np.cumsum(sizes)
            ids, sizes = np.insert(ids, ends, end_id), sizes + 1
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)),
                 pa.array(offsets[:-1] + written), pa.array(sizes),
                 pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            written += int(offsets[-1])

    (ordered.mapInArrow(encode, _FILE_SCHEMA).write
     .option("orc.bloom.filter.columns", "doc_id").option("compression", "zstd").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    rows = spark.read.schema(_FILE_SCHEMA).orc(path)
    # one row per file, so this window and the broadcast stay small
    sizes = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return (rows.join(F.broadcast(sizes.select("part", before.alias("before"))), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""
    def checksums(batches):
        for batch in batches:
            ids = batch.column("ids")
            offsets = ids.offsets.to_numpy()
            raw = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
