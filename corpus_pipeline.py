"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage reads what the one before it wrote. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from agroclimate.llm import jaccard, lines, packing, passages, rules
from agroclimate.llm.common import WHITESPACE, shared_table, with_row
from agroclimate.llm.queries import table, tokenizer_file


def with_text(found: DataFrame, text: str, columns: list[str]) -> DataFrame:
    """The given ``columns`` of ``row`` with its text replaced, and ``n_chars``, if there, counted anew."""
    new = {"text": F.col(text), "n_chars": F.char_length(text).cast("long")}
    return found.select(*(new.get(name, F.col("row")[name]).alias(name) for name in columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base filter and the rules learned from ``labels``."""
    good = rules.judge_documents(docs, table(spark, sf_dir, "labels")).where("kept").select("text_key").distinct()
    return with_row(docs, "doc_id", "text").join(good, "text_key", "left_semi").select("row.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share; the first occurrence of each stays."""
    return with_text(lines.drop_common_lines(docs, keep_first=True), "kept_text", docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by 80 % of equal five-word shingles.

    Copies that lost all their lines to the first one are left out.
    """
    with_words = docs.where(F.btrim("text", F.lit(WHITESPACE)) != "")
    return jaccard.one_per_component(with_words, width=5, percent=80)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 400 bytes that occur elsewhere, but for one occurrence of each.

    Characters cut in two become U+FFFD.
    """
    found = passages.drop_repeated_passages(docs, keep_first=True)
    return with_text(found.withColumn("left", F.make_valid_utf8(F.col("kept").cast("string"))), "left", docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_common_lines),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
