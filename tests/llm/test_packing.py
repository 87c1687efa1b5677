"""Packed pieces hold every token once, in full sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from deskflow.llm.packing import arrange, pack_documents
from tests.conftest import data_root
from tests.llm.samples import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, length):
    """The pieces of each document join to its ids; sequences have no gaps, and few aren't full."""
    tokenizer = Tokenizer.from_file(FILE)
    right = sorted(([r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]] for r in docs.collect()), key=str)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, FILE, length).collect():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length and end & (end - 1) == 0
    once = {i for i, _ in right if sum(i == j for j, _ in right) == 1}
    got = [[i, sum((ids for _, ids, _ in sorted(found)), [])] for i, found in pieces.items() if i in once]
    assert sorted(got, key=str) == [x for x in right if x[0] in once]
    assert sum(len(ids) for found in pieces.values() for _, ids, _ in found) == sum(len(ids) for _, ids in right)
    for i in once:
        found = sorted(pieces[i])
        assert [start for start, *_ in found] == np.cumsum([0, *[len(ids) for _, ids, _ in found]]).tolist()[:-1]
        assert {total for *_, total in found} == {sum(len(ids) for _, ids, _ in found)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    check(spark.read.parquet(os.path.join(data_root(folder), "documents.parquet")), 4096)


@pytest.mark.parametrize("length", [4, 4096])
def test_odd_rows(spark, length):
    """Nulls, special strings, letters of several scripts, repeated rows, texts far longer than a sequence."""
    docs = documents(spark).select("doc_id", "text", "n")
    added = [(90, "<|endoftext|>a<|startoftext|> It's", "x"), (91, "don't ÉTÉ 語 3.14 ...  x́ \x1c y\x85z", "x"), (92, "İstanbul ǅ ſ", "x")]
    check(docs.union(spark.createDataFrame(added, docs.schema)), length)
    assert pack_documents(docs.limit(0), FILE).count() == 0


def test_even_cost():
    """Long documents are spread over the sequences; there are fewer cuts than sequences."""
    lengths = np.random.default_rng(3).lognormal(6, 1, 900).astype(int).clip(1, 4096).tolist()
    room = [4096] * (sum(lengths) // 4096) + [sum(lengths) % 4096]
    placed = arrange(lengths, room)
    cost = np.zeros(len(room))
    for _, _, length, to, _ in placed:
        cost[to] += length * (12 * 1024 + length)
    assert cost[:-1].max() < 1.35 * cost[:-1].min()
    assert len(placed) - len(lengths) < len(room)
