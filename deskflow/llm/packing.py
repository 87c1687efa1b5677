"""Pack tokenized documents into training sequences of equal length and even cost.

A sequence costs what its layers compute: a part in proportion to its tokens, and
attention, which grows with the square of each document piece in it. Each task packs
its documents in pools of a few hundred sequences: in order of falling length, every
document goes to the lowest-cost sequence that still has room for it. A document that
fits nowhere whole is cut, and so is one longer than a sequence.

A pool has exactly as many places as tokens, so its sequences are full. What is left at
the end of a task makes a few shorter sequences, each a power of two long. No text is
shuffled; sequences are numbered by task, so the numbers depend on how the input is split.

A null text counts as empty and leaves only the closing token. Repeated rows are packed
each on its own.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from deskflow.llm.token_counts import _WORD, REMEMBERED, _byte_letters, _plain_tokenizer
from deskflow.sources.tables import read_table

#: Sequences that one pool fills.
POOL = 256
#: Bytes of text that are turned into ids at once, but for longer single texts.
SLICE = 8_000_000
#: Width of the model that the costs are meant for. Its layers spend 12 times this on a token, in units of what
#: attention spends on a pair of tokens.
WIDTH = 1024


class PieceIds:
    """Token ids of texts, as unsigned 32-bit numbers; each distinct piece between white space is encoded once."""

    def __init__(self, definition: str, end: int):
        self.tokenizer = _plain_tokenizer(definition)
        self.letters = _byte_letters()
        self.end = array("I", [end]).tobytes()
        self.seen: dict[str, bytes] = {"": b""}

    def _whole(self, text: str) -> bytes:
        if text not in self.seen:
            self.seen[text] = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self.seen[text]

    def _merged(self, word: str) -> bytes:
        if word not in self.seen:
            coded = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            self.seen[word] = array("I", [token.id for token in self.tokenizer.model.tokenize(coded)]).tobytes()
        return self.seen[word]

    def piece(self, piece: str) -> bytes:
        """A Latin word between punctuation marks needs only the merges, anything else the whole tokenizer."""
        parts = _WORD.fullmatch(piece)
        word = parts[2].lower() if parts else ""
        ids = self._whole(parts[1]) + self._merged(word) + self._whole(parts[3]) if word.isalpha() else self._whole(piece)
        self.seen[piece] = ids
        return ids

    def texts(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text and the closing token."""
        if len(self.seen) > REMEMBERED:
            self.seen = {"": b""}
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        each = np.empty(len(distinct) + 1, object)
        each[:] = [*(self.seen.get(p) or self.piece(p) for p in distinct), self.end]
        ends = pieces.offsets.to_numpy()[1:] - pieces.offsets[0].as_py()
        order = np.insert(coded.indices.to_numpy(), ends, len(distinct))
        stop = np.cumsum(np.fromiter(map(len, each), np.int64, len(each))[order])[ends + np.arange(len(ends))] // 4
        return np.split(np.frombuffer(b"".join(each[order].tolist()), "<u4"), stop[:-1])


def arrange(lengths: list[int], room: list[int], width: int = WIDTH) -> list[tuple[int, int, int, int, int]]:
    """(document, start in it, length, sequence, offset there) of the pieces that fill sequences with ``room`` tokens.

    The lengths add up to at most the room there is.
    """
    left, cost, placed = np.array(room), np.zeros(len(room)), []
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            rest = lengths[doc] - start
            fits = left >= rest
            to = int(np.where(fits, cost, np.inf).argmin() if fits.any() else left.argmax())
            length = min(rest, int(left[to]))
            placed.append((doc, start, length, to, room[to] - int(left[to])))
            left[to] -= length
            cost[to] += length * (12 * width + length)
            start += length
    return placed


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end: int = 2) -> DataFrame:
    """The pieces of all ``docs`` (doc_id, text) in sequences of at most ``length`` tokens, a power of two.

    ``start`` and ``length`` place a piece in its document, whose ids and closing id ``end``
    are ``doc_tokens`` in number; ``sequence_id`` and ``offset`` place it in its sequence.
    ``tokens`` holds its ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = PieceIds(shared.value, end), TaskContext.get().partitionId() << 32
        pool, held = [], 0

        def filled() -> pa.RecordBatch:
            nonlocal number
            rest = held % length
            room = [length] * (held // length) + [1 << k for k in reversed(range(length.bit_length())) if rest >> k & 1]
            columns = [[] for _ in fields]
            for doc, start, size, to, offset in sorted(arrange([len(ids) for *_, ids in pool], room), key=lambda p: p[3:]):
                doc_id, before, total, ids = pool[doc]
                piece = ids[start : start + size].tobytes()
                for column, value in zip(columns, (doc_id, before + start, size, total, number + to, offset, piece), strict=True):
                    column.append(value)
            number += len(room)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values(), strict=True)], names=list(fields))

        fields = {}
        for batch in batches:
            fields = {"doc_id": batch["doc_id"].type} | dict.fromkeys(["start", "length", "doc_tokens", "sequence_id", "offset"], pa.int64()) | {"tokens": pa.binary()}
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64)
            firsts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE, prepend=-1)).tolist()
            for first, last in pairwise([*firsts, len(batch)]):
                part = batch.slice(first, last - first)
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.texts(part["text"]), strict=True):
                    total, before = len(ids), 0
                    while held + len(ids) >= POOL * length:
                        taken = POOL * length - held
                        pool.append((doc_id, before, total, ids[:taken]))
                        held, before, ids = held + taken, before + taken, ids[taken:]
                        yield filled()
                        pool, held = [], 0
                    if len(ids):
                        pool.append((doc_id, before, total, ids))
                        held += len(ids)
        if held:
            yield filled()

    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    )


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
