"""Benchmark decontamination by pigeonhole edit matching.

An item may occur in a document with a few edits. Split into one piece more than
the edits allowed, at least one piece of it must occur unchanged. An automaton
of all pieces finds these hits in one pass over a text, and Myers's bit-parallel
edit distance verifies each of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import unused_name

_WORD = re.compile(r"\w+")


def normalised(text: str | None) -> str:
    """Lower-case words joined by one space."""
    return " ".join(_WORD.findall((text or "").lower()))


def best_match(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``pattern`` to any substring of ``text``, and where that ends."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, distance = every, 0, len(pattern)
    best = (distance, 0)
    for end, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        plus, minus = down | (every & ~(horizontal | up)), up & horizontal
        distance += bool(plus & last) - bool(minus & last)
        plus, minus = (plus << 1) & every, (minus << 1) & every
        up, down = minus | (every & ~(vertical | plus)), plus & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


class ItemMatcher:
    """Finds items in texts within ``error_rate`` edits per character.

    An item includes the spaces around its words, so that it is not found inside longer words.
    """

    def __init__(self, items: list[tuple[object, str]], error_rate: float):
        import ahocorasick

        self.items = [(i, f" {t} ", int(len(t) * error_rate)) for i, t in items if t]
        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for n, (_, t, budget) in enumerate(self.items):
            cuts = [len(t) * j // (budget + 1) for j in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[t[start:end]].append((n, end))
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, owners)
        self.automaton.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """(item id, edits, first word, last word) of each item in a normalised text, at its closest match.

        The first word is counted back from the last by the item's own length."""
        regions: dict[int, list[list[int]]] = {}
        if not self.items:
            return
        text = f" {text} "
        for end, owners in self.automaton.iter(text):
            for n, own_end in owners:
                _, item, budget = self.items[n]
                start = end + 1 - own_end - budget
                stop = start + len(item) + 2 * budget
                spans = regions.setdefault(n, [])
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(stop, spans[-1][1])
                    spans[-1][0] = min(start, spans[-1][0])
                else:
                    spans.append([start, stop])
        for n, spans in regions.items():
            key, item, budget = self.items[n]
            found = min((*best_match(item, text[max(a, 0) : b]), max(a, 0)) for a, b in spans)
            if found[0] <= budget:
                end = found[2] + found[1]
                first = text.count(" ", 1, max(1, end - len(item) + 1))
                yield key, found[0], first, text.count(" ", 1, max(1, end - 1))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    error_rate: float = 0.06,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Which benchmark items occur in which documents: the key, item id, ``edits``, ``first_word`` and ``last_word``.

    Texts are compared as lower-case words. A match may differ from the whole item by up to
    ``error_rate`` edits per character. Items without a word match nothing, nor do NULL or empty
    documents. Repeated rows each give their own. The benchmark is read in blocks of about ``block_bytes``; each is a
    pass over the documents.
    """
    rows = benchmark.select(F.col(item).alias("id"), F.col(item_text).alias("t")).filter(F.col("t").isNotNull()).distinct()
    size = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    schema = (
        f"`{key}` {docs.schema[key].dataType.simpleString()}, `{item}` {benchmark.schema[item].dataType.simpleString()},"
        " edits int, first_word int, last_word int"
    )
    found = None
    for block in range(blocks):
        own = rows.filter(F.pmod(F.xxhash64("id", "t"), F.lit(blocks)) == block).collect()
        items = [(r["id"], normalised(r["t"])) for r in own]
        part = docs.select(key, text).mapInArrow(_matcher(key, text, item, items, error_rate), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _matcher(key: str, text: str, item: str, items: list[tuple[object, str]], error_rate: float):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(items, error_rate)
        for batch in batches:
            rows = [(n, *m) for n, t in enumerate(batch.column(text)) for m in matcher.matches(normalised(t.as_py()))]
            if rows:
                at, ids, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(at)), pa.array(ids), *(pa.array(x, pa.int32()) for x in numbers)],
                    names=[key, item, "edits", "first_word", "last_word"],
                )

    return match


def without_benchmark(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs; keys must be unique."""
    hit = unused_name(docs, "_hit")
    hits = benchmark_matches(docs, benchmark, key, **options).select(F.col(key).alias(hit)).distinct()
    return docs.join(hits, docs[key].eqNullSafe(F.col(hit)), "left_anti")
