"""Count the tokens of texts without encoding each text.

White space ends a token in the word-level vocabulary, so a text's count is the
sum over its white-space separated pieces. Which vocabulary strings encode alone
as a single token is proved once, before the job starts, by encoding all of them.
A word that is such a string counts as one; only the others go through the
merges, each distinct one once. Pieces that aren't a Latin word between
punctuation marks are encoded by the whole tokenizer.

Null texts count as empty. Counts equal the tokenizer's own, without added begin
or end tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from deskflow.sources.tables import read_table

#: Words whose counts a task remembers between batches.
REMEMBERED = 500_000


def _plain_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(definition: str) -> frozenset[str]:
    """The strings that the tokenizer turns into exactly one token, taken from its vocabulary."""
    tokenizer = _plain_tokenizer(definition)
    suffix = json.loads(definition)["model"].get("end_of_word_suffix") or ""
    words = [w.removesuffix(suffix) for w in tokenizer.get_vocab() if w.endswith(suffix)]
    words = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
    counts = map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False))
    return frozenset(w for w, n in zip(words, counts, strict=True) if n == 1)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte that prints as itself, the others as the letters from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(256 + i) for i, b in enumerate(others)}


#: A Latin word between ASCII punctuation; apostrophes can be part of tokens, and ``<`` of special ones.
_WORD = re.compile(r"([!-&(-/:;=-@\[-`{-~]*)([A-Za-z\u00C0-\u024F]+)([!-&(-/:;=-@\[-`{-~]*)")


class PieceCounter:
    """Counts tokens of texts and remembers the words and marks it has seen."""

    def __init__(self, definition: str, whole: frozenset[str]):
        self.tokenizer = _plain_tokenizer(definition)
        self.whole = whole
        self.letters = _byte_letters()
        self.seen: dict[str, int] = {}

    def encode(self, piece: str) -> int:
        """Tokens of any string, by the whole tokenizer."""
        if piece not in self.seen:
            self.seen[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return self.seen[piece]

    def word(self, word: str) -> int:
        """Tokens of a lower-case word of letters: one, or as many as the merges leave."""
        if word in self.whole:
            return 1
        if word not in self.seen:
            coded = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            self.seen[word] = len(self.tokenizer.model.tokenize(coded))
        return self.seen[word]

    def piece(self, piece: str) -> int:
        parts = _WORD.fullmatch(piece)
        if parts is None:
            return self.encode(piece)
        before, word, after = parts.groups()
        word = word.lower()
        if not word.isalpha():
            return self.encode(piece)
        return self.word(word) + (self.encode(before) if before else 0) + (self.encode(after) if after else 0)

    def count(self, texts: pa.Array) -> np.ndarray:
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = pieces.flatten().dictionary_encode()
        each = np.fromiter(map(self.piece, coded.dictionary.to_pylist()), np.int64, len(coded.dictionary))
        total = np.concatenate([[0], np.cumsum(each[coded.indices.to_numpy()])])
        offsets = pieces.offsets.to_numpy() - pieces.offsets[0].as_py()
        return total[offsets[1:]] - total[offsets[:-1]]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``docs`` plus ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``; these replace columns of the same name."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.arrow_udf("long")
    def n_tokens(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(*shared.value)
        for batch in texts:
            yield pa.array(counter.count(batch))

    return docs.withColumns({
        "n_bytes": F.octet_length(F.coalesce("text", F.lit(""))).cast("long"),
        "n_tokens": n_tokens("text"),
    }).withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size of every document in bytes and tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(docs, path).drop("text")
