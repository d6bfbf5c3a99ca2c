"""Benchmark decontamination with a positional inverted index.

The index stores where each word of the test items stands in the training texts. A phrase is looked for
from its rarest words: their lists of places, each moved back by the word's place in the phrase, are
intersected, and only what is left is compared word by word. Everything is built from SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import stored

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """A-Z as lower case. Most words have no capitals at all, which the faster function tells."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """Every ``window`` words in a row of the test items: ``item`` (a number for each row), ``id``, ``start``, ``phrase``.

    An item of fewer words is one phrase.
    """
    rows = items.select(F.monotonically_increasing_id().alias("item"), F.col(key).alias("id"), F.transform(words(F.col(text)), lower_ascii).alias("words"))
    size = F.least(F.lit(window), F.size("words"))
    phrases = F.transform(F.sequence(F.lit(0), F.size("words") - size), lambda s: F.slice("words", s + 1, size))
    return stored(rows.where(F.size("words") > 0).select("item", "id", F.posexplode(phrases).alias("start", "phrase")), "item-windows")


def positional_index(docs: DataFrame, key: str, text: str, vocabulary: DataFrame) -> DataFrame:
    """Where the words of ``vocabulary`` (``word``, ``term``) stand in the texts: ``row``, ``at``, ``term``.

    Every document also has an entry at place -1 with its ``id`` and number of ``words``. Other words
    get no entry, as no phrase needs them.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), words(F.col(text)).alias("words"))
    places = rows.select("row", "id", F.size("words").alias("words"), F.posexplode(
        F.concat(F.array(F.lit(None).cast("string")), "words")).alias("at", "word"))
    head = F.col("at") == 0
    found = places.withColumn("word", lower_ascii(F.col("word"))).join(vocabulary, "word", "left").where(head | F.col("term").isNotNull())
    return stored(found.select("row", (F.col("at") - 1).alias("at"), "term", F.when(head, F.col("id")).alias("id"),
                               F.when(head, F.col("words")).alias("words")), "positional-index")


def rarest_words(places: DataFrame, counts: DataFrame, rarest: int) -> DataFrame:
    """The ``rarest`` words of each phrase: ``item``, ``start``, ``size``, ``at``, ``term``, ``needed``.

    Phrases with a word that no training text has are left out.
    """
    phrase = Window.partitionBy("item", "start")
    placed = places.join(counts, "term").withColumn("rank", F.row_number().over(phrase.orderBy("n", "at"))).withColumn("known", F.count("*").over(phrase))
    return (placed.where((F.col("known") == F.col("size")) & (F.col("rank") <= rarest))
            .select("item", "start", "size", "at", "term", F.least("size", F.lit(rarest)).alias("needed")))


def intersected(index: DataFrame, rare: DataFrame, slop: int = 0) -> DataFrame:
    """Where the rarest words of a phrase stand in its order: ``row``, ``item``, ``start``, ``size``, ``shift``.

    Each word's place less its place in the item is the ``shift`` between text and item. All have to agree
    or, with ``slop``, lie at most so many words apart; then ``shift`` is the smallest.
    """
    keys = ["row", "item", "start", "size", "needed"]
    lists = index.join(rare, "term").select(*keys, rare["at"].alias("word"), (index["at"] - rare["at"]).alias("shift"))
    if not slop:
        # A word adds one place to a shift, so a count tells whether all words are there.
        return lists.groupBy(*keys, "shift").agg(F.count("*").alias("n")).where("n = needed").drop("n", "needed")
    near = Window.partitionBy("row", "item", "start").orderBy("shift").rangeBetween(0, slop)
    return (lists.withColumn("n", F.size(F.collect_set("word").over(near))).where("n = needed")
            .select("row", "item", "start", "size", "shift").distinct())


def exact_runs(index: DataFrame, places: DataFrame, found: DataFrame) -> DataFrame:
    """Unbroken runs of words that text and item share: ``row``, ``item``, ``shift``, ``first`` and ``last`` place in the text.

    ``found`` has the phrases whose rarest words fit. All their words are looked up at their places, those
    of overlapping phrases once, and runs as long as a phrase are returned.
    """
    spread = found.select("row", "item", "shift", "size", F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("at")).distinct()
    asked = stored(spread.join(places.select("item", "at", "term").distinct(), ["item", "at"]).select(
        "row", (F.col("at") + F.col("shift")).alias("at"), "term", "item", "shift", "size"), "asked-places")
    rows = stored(asked.select("row").distinct(), "asked-rows")
    fitting = index.join(rows, "row", "left_semi").join(asked, ["row", "at", "term"])
    run = F.col("at") - F.row_number().over(Window.partitionBy("row", "item", "shift").orderBy("at"))
    return (fitting.withColumn("run", run).groupBy("row", "item", "shift", "size", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .where("last - first + 1 >= size").select("row", "item", "shift", "first", "last"))


class PhraseIndex:
    """Training texts indexed for the phrases of test items: ``window`` words in a row, or a whole shorter item.

    A phrase that recurs in the items is looked for once, at its first place. Null texts have no words. Repeated
    rows are rows of their own, and items without an id count but aren't named.
    """

    def __init__(self, docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, window: int = 10):
        windows = item_windows(items, item_key, item_text, window)
        first = stored(windows.groupBy("phrase").agg(F.min(F.struct("item", "start")).alias("place")).select("phrase", "place.*"), "phrases")
        #: Which items have a phrase.
        self.owners = stored(windows.select("phrase", "id").distinct().join(first, "phrase").select("item", "start", "id"), "phrase-owners")
        spelt = first.select("item", "start", F.size("phrase").alias("size"), F.posexplode("phrase").alias("at", "word"))
        vocabulary = stored(spelt.select("word").distinct().select("word", F.monotonically_increasing_id().alias("term")), "vocabulary")
        #: The words of each phrase with their places in the item.
        self.phrases = stored(spelt.join(vocabulary, "word").select("item", "start", "size", (F.col("start") + F.col("at")).alias("at"), "term"), "phrase-words")
        index = positional_index(docs, key, text, vocabulary)
        self.documents = index.where("at = -1").select("row", "id", "words")
        self.places = index.where("at >= 0").select("row", "at", "term")
        self.counts = stored(self.places.groupBy("term").agg(F.count("*").alias("n")), "term-counts")

    def _found(self, rarest: int, slop: int) -> DataFrame:
        return intersected(self.places, stored(rarest_words(self.phrases, self.counts, rarest), "rarest-words"), slop)

    def near(self, slop: int, rarest: int = 3) -> DataFrame:
        """Phrases that stand in a text in nearly their order: document ``id``, ``item_id``, ``start`` in the item, ``at`` in the text.

        The ``rarest`` words of a phrase have to be there, moved by up to ``slop`` places against each other, as
        after small edits.
        """
        owners = self.owners.withColumnRenamed("id", "item_id")
        return (self._found(rarest, slop).join(self.documents, "row").join(owners, ["item", "start"])
                .select("id", "item_id", "start", (F.col("start") + F.col("shift")).alias("at")))

    def contamination(self, rarest: int = 3) -> DataFrame:
        """Every document with its exact overlap: ``id``, ``n_words``, ``n_hit`` (words inside a phrase), ``items``.

        ``items`` is the sorted array of the ids, as strings, of the items with a phrase in the document.
        """
        found = stored(self._found(rarest, 0), "found-phrases")
        runs = stored(exact_runs(self.places, self.phrases, found), "phrase-runs")
        at = F.col("start") + F.col("shift")
        whole = found.join(runs, ["row", "item", "shift"]).where((at >= F.col("first")) & (at + F.col("size") - 1 <= F.col("last")))
        items = (whole.select("row", "item", "start").distinct().join(self.owners, ["item", "start"])
                 .groupBy("row").agg(F.array_sort(F.collect_set(F.col("id").cast("string"))).alias("items")))
        count = runs.select("row", F.explode(F.sequence("first", "last"))).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
        return (self.documents.join(count.join(items, "row"), "row", "left")
                .select("id", F.col("words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items")))
