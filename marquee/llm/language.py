"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A text goes to the language whose
profile ranks the text's own most frequent n-grams most alike: the sum over them of how far each one
is out of place, where an n-gram that the profile lacks counts as far as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.bpe import LETTER, character_classes
from marquee.llm.common import in_small_batches

LENGTHS = (1, 2, 3)
PROFILE_SIZE = 300
UNKNOWN = "und"

_BLANK = 0x20
_BITS = 21  # of a character in a packed n-gram


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's runs of letters, each run between blanks, and how often each occurs.

    N-grams are packed into longs, a character in each 21 bits, in ascending order of the longs.
    """
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    chars = np.where(character_classes()[chars] == LETTER, chars, _BLANK)
    chars = chars[np.append(True, (chars[1:] != _BLANK) | (chars[:-1] != _BLANK))]
    # Characters are numbered among those of the text, so that short tables can count n-grams.
    alphabet = np.flatnonzero(np.bincount(chars))
    places = np.zeros(alphabet[-1] + 1, np.int64)
    places[alphabet] = np.arange(len(alphabet))
    places, letters = places[chars], chars != _BLANK
    grams, counts = [], []
    for n in LENGTHS:
        if len(chars) < n:
            continue
        keys, base = places[:len(places) - n + 1], len(alphabet)
        for i in range(1, n):
            keys = keys * base + places[i:len(places) - n + 1 + i]
        # Words are counted apart: no n-gram is a blank alone or has one inside.
        within = letters if n == 1 else np.ones(len(keys), bool)
        for i in range(1, n - 1):
            within &= letters[i:len(letters) - n + 1 + i]
        keys = keys[within]
        if base**n <= 4 * len(keys) + (1 << 16):
            table = np.bincount(keys)
            found = np.flatnonzero(table)
            times = table[found]
        else:
            found, times = np.unique(keys, return_counts=True)
        packed = np.zeros(len(found), np.int64)
        for i in range(n):
            packed |= alphabet[found // base**i % base] << _BITS * i
        grams.append(packed)
        counts.append(times)
    packed, times = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(packed)
    return packed[order], times[order]


@dataclass(frozen=True)
class Profiles:
    """The n-grams of all profiles in ascending order, and their rank in each language's profile.

    The rank is ``PROFILE_SIZE`` where a profile lacks the n-gram, as in the additional last row.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The best language and a score from 0 (nothing in common) to 1 (the same order)."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = self.ranks[np.where(self.grams[at] == top, at, -1)]
        moved = np.abs(ranks - np.arange(len(top))[:, None])
        away = np.where(ranks == PROFILE_SIZE, PROFILE_SIZE, moved).sum(0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (PROFILE_SIZE * len(top)))


def learn_profiles(docs: DataFrame, text: str, lang: str) -> Profiles:
    """Profiles of all languages in ``lang``, from every row whose text and language are not null.

    Equal counts are ranked by the n-gram itself. Only the profiles reach the driver.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for own, texts in part.groupby("lang")["text"]:
                grams, counts = gram_counts("\n".join(texts))
                yield pd.DataFrame({"lang": own, "gram": grams, "n": counts})

    counted = (in_small_batches(docs).select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
               .mapInPandas(count, "lang string, gram long, n long"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE_SIZE).collect())
    languages = sorted({r["lang"] for r in ranked})
    grams = np.unique(np.array([r["gram"] for r in ranked], np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), PROFILE_SIZE)
    for r in ranked:
        ranks[np.searchsorted(grams, r["gram"]), languages.index(r["lang"])] = r["rank"] - 1
    return Profiles(languages, grams, ranks)


def identify_language(text: Column, profiles: Profiles) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything if no
    profile was learned. Ties between languages go to the first by name.
    """
    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang", "score"])

    # Declared non-deterministic so that a filter on the language doesn't make Spark identify each text twice.
    return identified.asNondeterministic()(text)
