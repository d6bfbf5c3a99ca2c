"""Ranked lexical search that scans texts instead of an index.

The terms of all query items form one Aho-Corasick automaton. Each term stands between guards, so it
matches whole words only, and one pass over a text counts every term at once. A first scan counts the
documents, their lengths and the documents that hold each term; a second one scores the documents.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import in_small_batches, stored

# Letters and digits of ASCII and every byte of other characters belong to words; A-Z count as lower case.
_WORDS = (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
_GUARDED = bytes(ord(chr(b).lower()) if b < 0x80 and b in _WORDS else b if b in _WORDS else 0x20 for b in range(256))


def guarded(text: str | None) -> bytes:
    """The UTF-8 text with a blank for each character outside words, and one at either end."""
    return b" " + (text or "").encode().translate(_GUARDED) + b" "


def word_count(text: bytes) -> int:
    """The words of a guarded text."""
    blank = np.frombuffer(text, np.uint8) == 0x20
    return int((blank[:-1] & ~blank[1:]).sum())


class TermScanner:
    """Counts the terms of query items in texts. Terms are numbered; ``items`` lists those of each item."""

    #: Matches of a text that are held at a time.
    held = 1 << 18

    def __init__(self, texts: list[str | None]):
        items = [Counter(guarded(t).split(b" ")) for t in texts]
        for words in items:
            del words[b""]
        self.terms = sorted(set().union(*items))
        number = {t: i for i, t in enumerate(self.terms)}
        # The items of term t, with its repeats there, are places first[t] to first[t + 1].
        uses = sorted((number[t], i, n) for i, words in enumerate(items) for t, n in words.items())
        self.of_term, self.item, self.repeats = np.array(uses, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(self.of_term, np.arange(len(self.terms) + 1))
        self.automaton = ahocorasick.Automaton()
        for term, i in number.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The terms in a guarded text and how often each occurs."""
        total = np.zeros(len(self.terms), np.int64)
        matches = (term for _, term in self.automaton.iter(text.decode("latin-1"))) if self.terms else iter(())
        while len(part := np.fromiter(islice(matches, self.held), np.int64)):
            total += np.bincount(part, minlength=len(total))
        found = np.flatnonzero(total)
        return found, total[found]


def best_rows(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best columns of each item: highest score first, then smallest key. Rows: item, key, score."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    start = np.flatnonzero(np.diff(found[0], prepend=-1))
    place = np.arange(found.shape[1]) - np.repeat(start, np.diff(start, append=found.shape[1]))
    return found[:, place < k]


def search_items(docs: DataFrame, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """The ``k`` best of ``docs`` (``key``, ``text``) for each of ``items``, numbered texts: ``item``, ``rank``, ``key``, ``score``."""
    numbers = np.array([i for i, _ in items], np.int64)
    scanner = docs.sparkSession.sparkContext.broadcast(TermScanner([t for _, t in items]))

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = scanner.value
        holding, texts, words = np.zeros(len(own.terms), np.int64), 0, 0
        for part in parts:
            for t in map(guarded, part["text"]):
                n = word_count(t)
                texts, words = texts + (n > 0), words + n
                holding[own.count(t)[0]] += 1
        seen = np.flatnonzero(holding)
        yield pd.DataFrame({"term": [-2, -1, *seen], "n": [texts, words, *holding[seen]]})

    totals = dict(map(tuple, docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()))
    texts, words = totals.get(-2, 0), max(1, totals.get(-1, 0))
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * totals.get(t, 0) + 1)))
                        for t in range(len(scanner.value.terms))], np.int64)

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, best = scanner.value, np.zeros((3, 0), np.int64)
        least = np.ones(len(numbers), np.int64)
        for part in parts:
            found = [best]
            for doc, t in zip(part["key"], map(guarded, part["text"])):
                terms, times = own.count(t)
                length = 75 + 25 * word_count(t) * texts // words
                gain = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))
                uses = own.first[terms + 1] - own.first[terms]
                place = np.repeat(own.first[terms] - np.cumsum(uses) + uses, uses) + np.arange(uses.sum())
                scores = np.zeros(len(numbers), np.int64)
                np.add.at(scores, own.item[place], np.repeat(gain, uses) * own.repeats[place])
                hit = np.flatnonzero(scores >= least)
                found.append(np.stack([hit, np.full(len(hit), doc), scores[hit]]))
            best = best_rows(np.concatenate(found, axis=1), k)
            # Later documents have to reach the last place of an item whose places are taken.
            full = np.flatnonzero(np.bincount(best[0], minlength=len(numbers)) == k)
            least[full] = best[2, np.searchsorted(best[0], full, "right") - 1]
        yield pd.DataFrame({"item": numbers[best[0]], "key": best[1], "score": best[2]})

    order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    found = docs.where("key IS NOT NULL").mapInPandas(score, "item long, key long, score long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item", "rank", "key", "score")


def lexical_search(docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, k: int = 20,
                   block_bytes: int = 64 << 20) -> DataFrame:
    """The ``k`` highest-scoring documents for each query item: ``item_key``, ``rank`` from 1, ``key``, ``score``.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII. A word weighs more
    the fewer documents hold it, and counts for less each time it recurs in a document or if the document is
    long (BM25 in whole numbers). Documents with score 0 are left out, and equal scores go to the smaller
    key. Every scan serves items of about ``block_bytes`` of text, so a larger set of items takes more scans.
    Null texts have no words; documents without a key count in the statistics but can't be returned. Repeated
    documents and repeated items are ranked each for itself.
    """
    texts = in_small_batches(docs).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    numbered = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_key).alias("id"), F.col(item_text).alias("text")), "query-items")
    size = numbered.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = [search_items(texts, [tuple(r) for r in numbered.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).select("item", "text").collect()], k)
             for b in range(blocks)]
    return (reduce(DataFrame.unionByName, found).join(numbered.select("item", "id"), "item")
            .select(F.col("id").alias(item_key), "rank", F.col("key").alias(key), "score"))
