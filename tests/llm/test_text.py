"""Line dedup, token counts, licence scan and language ID over odd texts and whole tables."""

import os
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from deskflow.llm import language_id, license_scan, line_dedup, token_counts
from tests.conftest import data_root
from tests.llm.samples import LOWER, NOTICE, documents

BLANK = " \t\n\x0b\f\r"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark, folder):
    return spark.read.parquet(os.path.join(data_root(folder), "documents.parquet"))


def without_repeated_lines(rows, min_chars=40, min_docs=5):
    held = defaultdict(set)
    key = lambda line: line.strip(BLANK).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= min_chars:
                held[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(held[key(x)]) < min_docs or max(held[key(x)]) == i]
        yield i, "\n".join(kept), len(lines), len(lines) - len(kept)


@pytest.mark.parametrize("source", ["made up", "sf0.01", "odd"])
def test_repeated_lines_go(spark, source):
    docs = documents(spark) if source == "made up" else table(spark, source)
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = line_dedup.drop_repeated_lines(docs)
    assert set(docs.columns) <= set(got.columns)
    result = [tuple(r) for r in got.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(result, key=str) == sorted(without_repeated_lines(rows), key=str)


def test_a_repeated_line_stays_in_the_last_document(spark):
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark)).collect()}
    assert [i for i, text in texts.items() if NOTICE in text] == [25]


@pytest.mark.parametrize("source", ["made up", "sf0.01"])
def test_token_counts_equal_the_tokenizers(spark, source):
    docs = documents(spark) if source == "made up" else table(spark, source)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = token_counts.count_tokens(docs, TOKENIZER, limit=100).collect()
    assert len(got) == docs.count()
    for r in got:
        n = len(tokenizer.encode(r.text or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 100)


_definition = open(TOKENIZER, encoding="utf-8").read()
_counter = token_counts.PieceCounter(_definition, token_counts.whole_tokens(_definition))
_tokenizer = Tokenizer.from_str(_definition)
_parts = st.sampled_from(["don't", "<|endoftext|>", "<|end", "oftext|>", "é", "́", "İ", "ß", "\x1c", " ", " ", "x2y", "(Word).", "naïve", "'", " ", "\n"])


@settings(max_examples=1500, deadline=None)
@given(st.lists(_parts | st.text(max_size=6), max_size=8).map("".join))
def test_token_counts_of_any_text(text):
    import pyarrow as pa

    assert _counter.count(pa.array([text], pa.string())).tolist() == [len(_tokenizer.encode(text, add_special_tokens=False))]


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    found = []
    for phrase, label in license_scan.PHRASES.items():
        parts = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
    places = [k for k, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("source", ["made up", "sf0.01", "odd"])
def test_licence_phrases(spark, source):
    docs = documents(spark) if source == "made up" else table(spark, source)
    for r in license_scan.scan_licenses(docs).collect():
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(r.text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_licence_notices():
    """Texts made up for the test, with overlapping and repeated phrases."""
    find = license_scan._automaton()
    scan = lambda text: license_scan.scan(text, find)
    for text in ("MIT License mit-license", "cc by cc by", "apache license license", "mit licenses", "GNU General Public License", "", None):
        r = scan(text)
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == phrase_places(text)
    r = scan("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND Apache-2.0\n")
    assert r["labels"] == "apache,gpl,mit" and r["permitted"]
    assert not scan("SPDX-License-Identifier: GPL-3.0 AND MIT")["permitted"]
    assert scan("SPDX-License-Identifier: )(")["permitted"] is False
    assert scan("All rights reserved.")["labels"] == "reserved"


@pytest.mark.parametrize(("expression", "named"), [
    ("(GPL-2.0 OR MIT", {"gpl", "mit"}), ("MIT/GPL-3.0", {"mit", "gpl"}), ("MIT, Apache-2.0 */ int x", {"mit", "apache"}),
    ("(GPL-2.0 WITH Classpath-exception-2.0 OR MIT // see", {"gpl", "mit"}),
])
def test_malformed_expressions_name_all_licences(expression, named):
    """Expressions corrupted for the test."""
    assert license_scan.evaluate(expression) == (named, False)


def test_expression_order():
    assert license_scan.postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert license_scan.postfix("(a or b) and c") == ["a", "b", "or", "c", "and"]
    for bad in ("", "a or", "(a", "a)", "or a", "a (b)"):
        assert license_scan.postfix(bad) is None


def test_languages_of_held_out_documents(spark):
    rows = language_id.run_language_id(spark, data_root("sf0.01")).collect()
    docs = {r.doc_id: r for r in table(spark, "sf0.01").collect()}
    assert len(rows) == len(docs)
    judged = [(r.lang_pred, docs[r.doc_id].lang) for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert len(judged) > 100 and sum(a == b for a, b in judged) >= 0.95 * len(judged)
    for r in rows:
        lettered = any(c.isalpha() for c in docs[r.doc_id].text or "")
        assert (r.lang_pred == "und") == (not lettered) and 0 <= r.score <= 1


def test_language_of_odd_texts(spark):
    docs = documents(spark)
    got = language_id.identify(docs, language_id.fit_sample(docs)).collect()
    assert len(got) == docs.count()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3}
    assert language_id.fit_sample(docs.where("false")) is None
    assert {r.lang_pred for r in language_id.identify(docs, None).collect()} == {"und"}


def test_code_lengths_add_up_to_one():
    """Exact code lengths: in any context, the chances of all known bytes add up to one at most."""
    model = language_id.fit({"a": [b"abracadabra " * 30], "b": [b"banana bandana " * 30]})
    chances = 2.0 ** -model.bits[:, 1:].astype(float)
    assert (chances.sum(axis=1) <= 1 + 1e-4).all()


def test_no_documents(spark):
    none = documents(spark, [])
    assert line_dedup.drop_repeated_lines(none).collect() == []
    assert token_counts.count_tokens(none, TOKENIZER).collect() == []
    assert license_scan.scan_licenses(none).collect() == []
