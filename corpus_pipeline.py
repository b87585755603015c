"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them with the same
columns; the last one returns their places in training sequences.  Between stages the
documents are written as Parquet under the session's shared checkpoint folder and read again,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import language_id, packing, simhash, substring_dedup
from usagelens.llm.queries import held_out
from usagelens.session import new_work_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without words; correct the language of the others, which for a mixed text is its largest part's."""
    model = language_id.fit(docs.where(~held_out()))
    found = language_id.text_languages(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id if any has one.

    Ids may repeat or be null, so rows get numbers of their own, which are saved with them: a
    number worked out again could fall to another row.
    """
    folder = new_work_dir(spark, "rows")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicate_texts(rows, id_col="_row").join(rows.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
    return rows.join(first.select("first._row"), "_row", "left_semi").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat across documents; drop documents of which nothing is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = substring_dedup.remove_repeated_passages(docs, carry=others, keep_spaces=True).where("text <> ''")
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("near-duplicate texts", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
