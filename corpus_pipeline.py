"""Prepares raw documents for training: language, near-duplicates, personal data, packing.

Each stage takes the session, its predecessor's documents and the table folder, and returns a table;
all but the last return the columns of its documents. ``run`` stores the result of each stage on
shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import stored, table
from marquee.llm.language import UNKNOWN, Profiles, identify_language, learn_profiles
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import masked, personal_data
from marquee.llm.queries import vocabulary
from marquee.llm.simhash import simhash_groups


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts, those without any letter, and unlabelled ones unlike every profile.

    Profiles are learned from all labelled documents. A trial tells how well a text in a known language fits: a third
    of the labelled documents, by a hash of their texts, is identified with profiles of the others. The limit lies a
    fifth below the score that all but one in a thousand of them reach, and above zero in any case. Labelled documents
    stay whatever their score, and the others get the language found.
    """
    third = F.coalesce(F.col("lang").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(3)) == 1), F.lit(False))
    profiles, trial = learn_profiles(docs, "text", "lang"), learn_profiles(docs.where(~third), "text", "lang")
    tested = third if trial.languages else F.lit(False)

    def identified(rows: DataFrame, known: Profiles, in_trial: bool) -> DataFrame:
        return rows.select(F.struct("*").alias("doc"), identify_language(F.col("text"), known).alias("found"), F.lit(in_trial).alias("tested"))

    found = stored(identified(docs.where(~tested), profiles, False).unionByName(identified(docs.where(tested), trial, True)), "languages")
    right = found.where(F.col("tested") & (F.col("found.lang") == F.col("doc.lang")))
    reached = right.agg(F.percentile_approx("found.score", 0.001, 10_000)).first()[0] or 0.0
    fits = (F.col("found.score") > 0) & (F.col("found.score") >= 0.8 * reached)
    known = (F.col("found.lang") != UNKNOWN) & (F.col("doc.lang").isNotNull() | fits)
    kept = found.where(known) if profiles.languages else found.where(F.col("doc.text").rlike(r"\p{L}"))
    lang = F.coalesce("doc.lang", "found.lang").alias("lang")
    return kept.select(*[lang if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the smallest id, or any row if none has an id.

    Every row has a stored number of its own, so rows with the same id or none are told apart.
    """
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
                     F.monotonically_increasing_id().alias("row"))
    numbered = stored(docs.select(place.alias("place"), F.struct("*").alias("doc")), "numbered-documents")
    groups = simhash_groups(numbered, "place", "doc.text")
    others = groups.where("place <> component_id").select("place.row")
    return numbered.select("place.row", "doc").join(others, "row", "left_anti").select("doc.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets, and count the characters again where that is done."""
    rows = docs.select(F.struct("*").alias("doc"), personal_data(F.col("text")).alias("found"))
    rows = rows.select("doc", F.size("found").alias("n"), masked(F.col("doc.text"), F.col("found")).alias("masked"))
    changed = {"text": F.col("masked").alias("text"),
               "n_chars": F.when(F.col("n") > 0, F.length("masked").cast("long")).otherwise(F.col("doc.n_chars")).alias("n_chars")}\
        if "n_chars" in docs.columns else {"text": F.col("masked").alias("text")}
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences of at most 1,024 tokens: a row for each piece."""
    return pack_documents(docs, "doc_id", "text", vocabulary("byte_bpe_50k.json"))


STAGES = [("language", keep_known_languages), ("near_duplicates", keep_one_of_each_group),
          ("personal_data", mask_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
