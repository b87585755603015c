"""The operators applied to the tables of a folder, with production settings.

Every function takes ``(spark, tables_dir)`` and returns one row for each row of its table,
or for each result of the search.  Texts are returned as digests, which are easy to compare.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import (
    byte_bpe,
    embedding_dedup,
    html_extract,
    language_id,
    manifest,
    nearest,
    packing,
    relevance,
    simhash,
    substring_dedup,
    vector_codes,
    vector_packing,
)

#: So many ids, at most, go to every executor at once: some 100 MB.
BROADCAST_IDS = 1 << 22


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly the same SimHash."""
    return simhash.near_duplicate_texts(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A place in a training sequence for every document."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def high_quality_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled as high quality."""
    docs = _table(spark, tables_dir, "documents")
    good = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    if good.count() <= BROADCAST_IDS:  # else the texts are shuffled to the ids
        good = F.broadcast(good)
    return relevance.relevance(docs.join(good, "doc_id", "left"), F.col("good"))


def held_out() -> Column:
    """A quarter of the documents, fixed by their ids, that no language model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(~held_out()))
    texts = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return language_id.text_languages(texts, model).drop("text")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids, and the text they decode to, as digests."""
    path = _tokenizer("byte_bpe_50k.tiktoken")
    ids = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode("text", path).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode("ids", path).alias("decoded"))
    n = (F.octet_length("ids") / 4).cast("long")
    return both.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_extract.main_text(_table(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the passages that repeat in the corpus."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, as an example without a prompt, in sequences that need no padding."""
    return vector_packing.pack_examples(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code with its error, that of its label, and a digest of the codebooks."""
    found = vector_codes.compress(_table(spark, tables_dir, "embeddings"), carry=("label",))
    codes = found.codes.checkpoint()
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    books = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    both = codes.join(of_label, F.col("label").eqNullSafe(F.col("of")))
    return both.select("vec_id", "code", "error", "label_error", F.lit(books).alias("codebooks_sha256"))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest of the documents, checked against a copy in which every seventh one's length is off by one.

    The copy stands for a dataset that was changed after its manifest was made.
    """
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = manifest.row_digest(["doc_id", "source", "lang", F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars")), "text"])
    found = manifest.manifest(_table(spark, tables_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], claimed=claimed)
    siblings = F.regexp_replace("proof", "[LR-]", "")
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")
