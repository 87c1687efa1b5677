"""Small made-up inputs with odd rows, and plain-Python helpers to check results with."""

import re
import string
from collections import defaultdict

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PROSE = "the quick brown fox jumps over the lazy dog while seven slow turtles watch from a warm grey stone wall".split()


def prose(start: int, n: int) -> str:
    """``n`` words that hardly repeat in the same order."""
    return " ".join(_PROSE[(start * 7 + k * k + k * start) % len(_PROSE)] + str((start + k) % 13) for k in range(n))


LONG = prose(3, 60_000)
NOTICE = "This Notice is repeated in many documents of the test set."

#: (doc_id, text, lang, source): nulls, empty, blank and very long texts, copies, ties and a repeated row.
DOCUMENTS = [
    (1, None, "en", "web"), (2, "", None, None), (3, " \t\n \r\n", "en", "web"), (4, "word", "de", "web"),
    (5, "WORD ", "de", "books"), (6, LONG, "en", "web"), (7, LONG.upper(), "en", None), (8, prose(1, 40), "en", "web"),
    (9, prose(1, 40) + " tail", "en", "web"), (10, prose(2, 40), None, "books"), (11, prose(2, 39), None, "books"),
    (11, prose(2, 39), None, "books"), (12, "Ünï ça été \U0001f600 x́y", "fr", "web"), (None, prose(1, 40), "en", "web"),
    *((20 + k, f"{prose(k + 5, 12)}\n  {NOTICE}\t\n{prose(k + 30, 9)}\n\n{NOTICE.upper()}", "en", "web") for k in range(6)),
]
SCHEMA = "doc_id long, text string, lang string, source string"


def documents(spark, rows=DOCUMENTS):
    """The documents with extra columns whose names the operators might use themselves."""
    from pyspark.sql import functions as F

    clashing = ["id", "n", "h", "row", "key", "lines", "gone", "size", "rep", "score", "n_lines", "n_tokens", "shard", "number"]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit("extra") for name in clashing})


def components(nodes, links) -> dict:
    """Smallest node that each node is joined with."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        waiting = [node] if node not in found else []
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = node
                waiting.extend(near[at])
    return found


def shingles(text, width, word=r"[^\x20\x09-\x0D]+", whole=True) -> set:
    words = re.findall(word, (text or "").translate(LOWER))
    if words and len(words) < width:
        return {tuple(words)} if whole else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def overlaps(sets: dict) -> dict:
    """Number of common elements of every two sets that have any."""
    held, common = defaultdict(list), defaultdict(int)
    for name, members in sets.items():
        for m in members:
            held[m].append(name)
    for names in held.values():
        for i, a in enumerate(names):
            for b in names[:i]:
                common[min(a, b), max(a, b)] += 1
    return common
