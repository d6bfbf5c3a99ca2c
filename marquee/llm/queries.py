"""The corpus jobs: each applies one operator to its whole table in a folder of Parquet tables.

Every function takes the session and the folder, and returns one row per document, page, vector, piece
or neighbour. Vocabulary files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.bpe import decode_ids, encode_text
from marquee.llm.common import table
from marquee.llm.embedding_dedup import embedding_groups
from marquee.llm.hilbert import hilbert_shards
from marquee.llm.language import identify_language, learn_profiles
from marquee.llm.lexical_search import lexical_search
from marquee.llm.main_text import extract_main_text
from marquee.llm.one_bit_search import nearest_neighbours
from marquee.llm.packing import pack_documents
from marquee.llm.personal_data import KINDS, listed, personal_data
from marquee.llm.phrase_index import PhraseIndex
from marquee.llm.simhash import simhash_groups
from marquee.llm.vector_codes import compress_vectors


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards along a Hilbert curve through source, language and size.

    Shards hold equally many rows, give or take one (law ``rows``).
    """
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
        "source", "lang")
    return hilbert_shards(docs, ["source", "lang", "size"], "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source", "lang")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to each hundredth vector, among all others."""
    return nearest_neighbours(table(spark, root, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them by a hash of their ids."""
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "utf-8")) % 3 == 1, F.lit(False))
    profiles = learn_profiles(docs.where(~held_out), "text", "lang")
    return (docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, root, "pages"), "page_id", "url", "html").withColumn(
        "n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both."""
    file = vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = table(spark, root, "documents").select("doc_id", encode_text(F.col("text"), file).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode_ids(F.col("ids"), file), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of at most 1,024 tokens, with a checksum of each piece."""
    return pack_documents(table(spark, root, "documents"), "doc_id", "text", vocabulary("byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by SimHash fingerprints of three-word shingles."""
    return simhash_groups(table(spark, root, "documents"), "doc_id", "text").withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors of one label with a cosine of at least 0.98."""
    return embedding_groups(table(spark, root, "embeddings"), "vec_id", "embedding", "label")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = table(spark, root, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, k.name))).cast("long").alias(f"n_{k.name}") for k in KINDS[:4]]
    base = listed(F.filter("found", lambda s: s["rank"] < 4))
    return found.select("doc_id", *counts, F.sha2(F.encode(base, "utf-8"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """All vectors as four-byte codes, with the error of each vector and of each label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(table(spark, root, "embeddings"), "vec_id", "embedding", "label")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    hexed = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return lexical_search(table(spark, root, "documents"), "doc_id", "text", table(spark, root, "benchmark"), "item_id", "text", 20)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the words it shares with benchmark items, in phrases of ten words."""
    index = PhraseIndex(table(spark, root, "documents"), "doc_id", "text", table(spark, root, "benchmark"), "item_id", "text", 10)
    return index.contamination().select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "utf-8"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
