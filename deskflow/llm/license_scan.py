"""Find licence notices and identifier tags in texts.

One Aho-Corasick automaton searches the words of a text for all phrases at once.
Where it meets an identifier tag, the licence expression behind the tag is read
from the text itself, turned into postfix order by a shunting-yard parser, and
evaluated: ``or`` leaves a choice, ``and`` asks for both sides, ``with`` adds an
exception to a licence.

Words are runs of a-z, 0-9 and characters beyond ASCII, after A-Z are lower-cased.
Null texts have no words. Expressions that can't be parsed still give the licences
they name, and are not ``permitted``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from deskflow.sources.tables import read_table

#: Phrases that name a licence, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further wording of notices, and its label.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: First parts of identifiers that name a family of licences.
FAMILIES = ("agpl", "lgpl", "gpl", "apache", "mit", "mpl", "bsd", "cc-by", "cc0", "isc", "unlicense")
#: Families whose texts may be used without sharing alike.
PERMISSIVE = frozenset({"apache", "mit", "bsd", "cc-by", "cc0", "isc", "unlicense", "public-domain"})

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_PART = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*", re.IGNORECASE)
_BINDS = {"or": 1, "and": 2, "with": 3}
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def family(identifier: str) -> str:
    """The licence family of an identifier such as ``GPL-3.0-only``; itself in lower case if unknown."""
    name = identifier.lower()
    return next((f for f in FAMILIES if name == f or name.startswith((f + "-", f + "+"))), name)


def split(expression: str) -> tuple[list[str], bool]:
    """The parts of a licence expression, and whether a slash or comma joins any names.

    The expression ends where a name follows another with nothing to join them.
    """
    parts, end, joined = [], 0, False
    for found in _PART.finditer(expression):
        is_name = found[0] not in "()" and found[0].lower() not in _BINDS
        if is_name and parts and parts[-1] != "(" and parts[-1].lower() not in _BINDS:
            if expression[end : found.start()].strip() not in ("/", ","):
                break
            joined = True
        parts.append(found[0])
        end = found.end()
    return parts, joined


def postfix(expression: str) -> list[str] | None:
    """The parts of a licence expression in postfix order; None if it isn't well formed."""
    out, waiting, operand_next = [], [], True
    parts, joined = split(expression)
    if joined:
        return None
    for part in parts:
        low = part.lower()
        if part == "(":
            if not operand_next:
                return None
            waiting.append(part)
        elif operand_next:
            if part == ")" or low in _BINDS:
                return None
            out.append(part)
            operand_next = False
        elif part == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= _BINDS[low]:
                out.append(waiting.pop())
            waiting.append(low)
            operand_next = True
    if operand_next or "(" in waiting:
        return None
    return out + waiting[::-1]


def evaluate(expression: str, permitted: frozenset[str] = PERMISSIVE) -> tuple[set[str], bool]:
    """The families that an expression names, and whether it can be met with permitted ones alone."""
    parts = postfix(expression)
    if parts is None:
        found, _ = split(expression)
        # What follows "with" is an exception, not a licence.
        named = [p for before, p in zip(["", *found], found) if p not in "()" and p.lower() not in _BINDS and before.lower() != "with"]
        return {family(p) for p in named}, False
    stack: list[tuple[set[str], bool]] = []
    for part in parts:
        if part not in _BINDS:
            stack.append(({family(part)}, family(part) in permitted))
            continue
        (right, right_ok), (left, left_ok) = stack.pop(), stack.pop()
        if part == "with":
            stack.append((left, left_ok))
        else:
            stack.append((left | right, left_ok or right_ok if part == "or" else left_ok and right_ok))
    return stack[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **PHRASES, TAG: ""}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in PHRASES))
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> dict:
    """What one text holds."""
    words = (text or "").encode().translate(_TO_WORDS).split()
    line = " " + b" ".join(words).decode("latin-1") + " "
    base, added, places, tagged = set(), set(), [], False
    for end, (length, label, is_base) in automaton.iter(line):
        if is_base:
            places.append(end - length)
            base.add(label)
        elif label:
            added.add(label)
        else:
            tagged = True
    permitted = None
    if tagged:
        results = [evaluate(found) for found in _EXPRESSION.findall(text)]
        added = added.union(*(names for names, _ in results))
        permitted = all(ok for _, ok in results) if results else None
    first, last = (line.count(" ", 0, at) for at in (min(places), max(places))) if places else (None, None)
    return {
        "n_words": len(words), "n_base": len(places), "first_word": first, "last_word": last,
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | added)),
        "permitted": permitted, "score": 1 - 0.5 ** (len(places) + len(added)),
    }


SCHEMA = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("permitted", pa.bool_()), ("score", pa.float64()),
])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` plus what ``scan`` finds in ``text``; its columns replace those of the same name.

    ``n_base`` counts the places of PHRASES; ``first_word`` and ``last_word`` are
    the first and last of them in words from 0. ``labels`` also has what NOTICES
    and identifier tags name. ``permitted`` is null without a tag.
    """

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permitted boolean, score double")
    def found(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton()
        for batch in texts:
            yield pa.array([scan(text.as_py(), automaton) for text in batch], SCHEMA)

    scanned = docs.withColumn("_scan", found("text"))
    return scanned.withColumns({f.name: F.col("_scan")[f.name] for f in SCHEMA}).drop("_scan")


def run_license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names."""
    return scan_licenses(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
