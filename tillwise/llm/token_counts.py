"""Exact token counts of texts and of all their prefixes, for a SentencePiece BPE model.

The encoding of a prefix ends in one token, and what stands before that token
is the encoding of a shorter prefix.  Going through a text once, each prefix
therefore takes its count from an earlier one.  The counts answer how many
tokens any prefix has, and how much of a text fits a budget, without encoding
the text again.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.spans import KnownSpans, cut_spans
from tillwise.llm.words import text_blocks, utf8_buffer

SPACE = "▁"


class PrefixCounter:
    """Counts the tokens of every prefix as the model's own library would."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                       if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.pieces = list(self.scores)
        #: Tokens by their characters from the last to the first; a token's number stands under "".
        self.endings: dict = {}
        for number, piece in enumerate(self.pieces):
            node = self.endings
            for character in reversed(piece):
                node = node.setdefault(character, {})
            node[""] = number
        #: For each token the tokens that were tried behind it, and whether they stay apart.
        self.neighbours: list[dict[int, bool]] = [{} for _ in self.pieces]
        self.totals = KnownSpans(lambda spans: [self.word_counts(_written(*span))[-1:] for span in spans])
        self.cuts = self._cuts()

    def _cuts(self) -> np.ndarray:
        """Pairs of bytes between which a text can be cut, since no token has them side by side."""
        cuts = np.ones((256, 256), dtype=bool)
        cuts[:, 0x80:0xC0] = False  # inside a character
        for byte in SPACE.encode():
            cuts[byte, :] = cuts[:, byte] = False  # a text may hold the sign that stands for spaces
        for piece in self.pieces:
            written = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            cuts[written[:-1], written[1:]] = False
        return cuts

    def counts(self, text: str) -> list[int]:
        """Token counts of the prefixes of ``text`` with 0, 1, 2 ... characters."""
        return [0, *self.word_counts(SPACE + text.replace(" ", SPACE))[2:]] if text else [0]

    def word_counts(self, word: str) -> list[int]:
        """The same for text whose spaces are already written as the model writes them."""
        counts, last = [0], [-1]
        for end in range(1, len(word) + 1):
            node = self.endings
            for start in range(end - 1, -1, -1):
                node = node.get(word[start])
                if node is None:
                    # a character that the model lacks has a token for each of its bytes
                    counts.append(counts[end - 1] + len(word[end - 1].encode()))
                    last.append(-1)
                    break
                token = node.get("")
                if token is None:
                    continue
                before = last[start]
                if before >= 0:
                    apart = self.neighbours[before].get(token)
                    if apart is None:
                        apart = self._stay_apart(self.pieces[before], self.pieces[token])
                        self.neighbours[before][token] = apart
                    if not apart:
                        continue
                counts.append(counts[start] + 1)
                last.append(token)
                break
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the encoding of both together is these two tokens.

        Joins the best-scored pair of neighbours until none is left, as the
        model does, and stops when a join crosses the border.
        """
        score = self.scores.get
        if left + right in self.scores:
            return False
        parts, border = [*left, *right], len(left)
        joined = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while joined:
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            if at == border - 1:
                return False
            border -= at < border
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(joined):
                joined[at] = score(parts[at] + parts[at + 1], -np.inf)
        return len(parts) == 2


@functools.lru_cache(maxsize=1)
def prefix_counter(model_path: str) -> PrefixCounter:
    """The counter of a model file, made once per worker."""
    return PrefixCounter(model_path)


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit, fitting_bytes`` per row of ``docs``.

    ``over_limit`` marks texts with more than ``limit`` tokens and
    ``fitting_bytes`` is the length of the longest prefix that has no more.
    A null text counts as empty and has no tokens.  Repeated rows, null ids
    and further columns change nothing.
    """
    def count(batches):
        counter = prefix_counter(model_path)
        for block in text_blocks(batches, "text"):
            data, offsets = utf8_buffer(block.column("text"))
            totals, fitting = _count_block(counter, data, offsets, limit)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(offsets)), pa.array(totals), pa.array(totals > limit),
                 pa.array(fitting)], ["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_bytes long")


def store_prefix_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id, prefix_tokens``: at index n, the exact tokens of the text's first n characters.

    A null text has the counts of an empty one, ``[0]``.
    """
    def store(batches):
        counter = prefix_counter(model_path)
        for block in text_blocks(batches, "text"):
            counts = [counter.counts(text or "") for text in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(counts, pa.list_(pa.int32()))],
                                             ["doc_id", "prefix_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        store, "doc_id long, prefix_tokens array<int>")


def _written(span: str, opens_text: bool) -> str:
    """A span as the model writes it."""
    return SPACE * opens_text + span.replace(" ", SPACE)


def _count_block(counter: PrefixCounter, data: np.ndarray, offsets: np.ndarray,
                 limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and bytes of its longest prefix within the limit.

    Counts add up at places that no token of the model can span.
    """
    cuts = np.zeros(len(data), dtype=bool)
    cuts[1:] = counter.cuts[data[:-1], data[1:]]
    starts, ends, first = cut_spans(data, offsets, cuts)
    opens = np.zeros(len(starts), dtype=bool)
    opens[first[:-1][np.diff(offsets) > 0]] = True  # the model puts a space before the text

    place = counter.totals.find(data, starts, ends, opens)
    counts = counter.totals.pool[counter.totals.begins[place]]
    running = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    totals = running[first[1:]] - running[first[:-1]]
    fitting = np.diff(offsets)
    for text in np.flatnonzero(totals > limit):
        before = running[first[text]]
        span = int(np.searchsorted(running, before + limit, "right")) - 1
        opened = bool(opens[span])
        word = data[starts[span]:ends[span]].tobytes().decode()
        counts = counter.word_counts(_written(word, opened))[opened:]
        counts[0] = 0
        length = max(i for i, n in enumerate(counts) if running[span] - before + n <= limit)
        fitting[text] = starts[span] - offsets[text] + len(word[:length].encode())
    return totals, fitting
