"""Identify a text's language by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with counts of
the byte that followed. A byte costs -log2 of its share in the longest context
that the tree holds; a byte not seen there costs an escape first and is then
looked up one context shorter, down to a uniform guess. The counts stay frozen
while scoring, so a text's cost is the exact length of its code, and the
language with the shortest code wins.

The trees are fitted on a bounded sample of labelled texts. Before scoring they
are flattened into one table of code lengths by (context, byte, language), which
makes scoring two look-ups a byte. Null texts and texts without a letter are
``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from deskflow.llm.common import cut, sized
from deskflow.sources.tables import read_table

ORDER = 3
UNDETERMINED = "und"
#: What precedes a text's first byte.
LEAD = b"\n" * ORDER


@dataclass
class LanguageModel:
    """Code lengths in bits: ``bits[context of the three bytes before, byte, language]``.

    ``symbol`` numbers the bytes of the sample from 1 and gives all others 0;
    ``context`` maps three numbered bytes to the longest context kept.
    """

    languages: list[str]
    symbol: np.ndarray
    context: np.ndarray
    bits: np.ndarray

    def code_lengths(self, text: bytes, block: int = 1 << 18) -> np.ndarray:
        """Bits that each language needs for the text."""
        s = self.symbol[np.frombuffer(LEAD + text, np.uint8)].astype(np.int64)
        total, base = np.zeros(len(self.languages)), self.bits.shape[1]
        for start in range(0, len(text), block):
            part = s[start : start + block + ORDER]
            at = (part[:-3] * base + part[1:-2]) * base + part[2:-1]
            total += self.bits[self.context[at], part[3:]].sum(axis=0, dtype=np.float64)
        return total


def fit(samples: dict[str, list[bytes]], min_count: int = 12) -> LanguageModel:
    """A model from lower-case texts by language. Contexts seen less than ``min_count`` times are left out."""
    languages = sorted(samples)
    joined = {name: np.frombuffer(b"".join(LEAD + t for t in samples[name]), np.uint8) for name in languages}
    present = np.unique(np.concatenate([*joined.values(), np.frombuffer(LEAD, np.uint8)]))
    symbol = np.zeros(256, np.int64)
    symbol[present] = np.arange(1, len(present) + 1)
    base, n_lang = len(present) + 1, len(languages)
    coded = [symbol[joined[name]] for name in languages]

    def lengths(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Escapes take as much room as there are different bytes."""
        total, kinds = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        room = np.maximum(total + kinds, 1)
        found = -np.log2(np.maximum(counts, 1) / room)
        return np.where(counts > 0, found, np.where(total > 0, shorter - np.log2(np.maximum(kinds, 1) / room), shorter))

    def followers(length: int, kept: np.ndarray) -> np.ndarray:
        """Counts of (context, byte, language) for the sorted contexts ``kept``."""
        counts = np.zeros((len(kept), base, n_lang), np.float64)
        for k, s in enumerate(coded):
            before = np.zeros(max(0, len(s) - length), np.int64)
            for i in range(length):
                before = before * base + s[i : len(s) - length + i]
            at = np.searchsorted(kept, before)
            found = (at < len(kept)) & (kept[np.minimum(at, len(kept) - 1)] == before)
            np.add.at(counts, (at[found], s[length:][found], k), 1)
        return counts

    def frequent(length: int) -> np.ndarray:
        grams = []
        for s in coded:
            before = np.zeros(max(0, len(s) - length), np.int64)
            for i in range(length):
                before = before * base + s[i : len(s) - length + i]
            seen, counts = np.unique(before, return_counts=True)
            grams.append(seen[counts >= min_count])
        return np.unique(np.concatenate(grams))

    tables = [lengths(followers(0, np.zeros(1, np.int64)), np.full((1, base, n_lang), 8.0))]
    longest = np.zeros(1, np.int64)
    for length in range(1, ORDER + 1):
        kept = frequent(length)
        shorter = longest[kept % base ** (length - 1)]
        first = sum(map(len, tables))
        tables.append(lengths(followers(length, kept), np.concatenate(tables)[shorter]))
        longest = np.tile(longest, base)
        longest[kept] = first + np.arange(len(kept))
    return LanguageModel(languages, symbol, longest.astype(np.int32), np.concatenate(tables).astype(np.float32))


def fit_sample(labelled: DataFrame, docs_per_language: int = 300, max_bytes: int = 20_000) -> LanguageModel | None:
    """Fit on a sample: per language at most ``docs_per_language`` texts of at most ``max_bytes`` each.

    Takes ``doc_id``, ``lang`` and ``text``. None if nothing is labelled. The sample is
    chosen by id, and only its texts are sent; documents without an id aren't in it.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.octet_length("text").between(1, max_bytes)).select("lang", "doc_id", "text")
    chosen = usable.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    rows = (
        usable.join(sized(cut(chosen.select("lang", "doc_id").distinct())), ["lang", "doc_id"])
        .select("lang", F.lower("text").alias("text")).toLocalIterator()
    )
    samples: dict[str, list[bytes]] = {}
    for lang, text in rows:
        samples.setdefault(lang, []).append(text.encode())
    return fit(samples) if samples else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``bits_per_byte``.

    The score is the winner's share if all languages were equally likely before; of
    equal ones the first by name wins. ``bits_per_byte`` is the length of the winner's
    code; a text in none of the languages needs more room than its plain bytes. It is
    null for ``und``. Every row is predicted by itself, so repeated rows get equal results.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0), "bits_per_byte": F.lit(None).cast("double")})
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.symbol, model.context, model.bits))

    @F.arrow_udf("struct<lang_pred: string, score: double, bits_per_byte: double>")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = LanguageModel(*shared.value)
        for batch in texts:
            lettered = pc.fill_null(pc.match_substring_regex(batch, r"\pL"), False).to_pylist()
            names, scores, rates = [], [], []
            for text, has_letter in zip(batch, lettered, strict=True):
                if not has_letter:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    rates.append(None)
                    continue
                coded = text.as_py().lower().encode()
                bits = known.code_lengths(coded)
                best = int(bits.argmin())
                names.append(known.languages[best])
                scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                rates.append(float(bits[best]) / len(coded))
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())], ["lang_pred", "score", "bits_per_byte"]
            )

    found = docs.withColumn("_found", predict("text"))
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("lang_pred", "score", "bits_per_byte")}).drop("_found")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by a model fitted on those that aren't held out."""
    docs = read_table(spark, root, "documents")
    model = fit_sample(docs.where(~held_out(F.col("doc_id"))))
    out = identify(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
