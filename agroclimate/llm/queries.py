"""Named corpus queries over a folder of Parquet tables: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from agroclimate.llm import classifier, jaccard, language, licenses, lines, packing, passages, phrases, pieces, rules, topk


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file of ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the base filter and the learned rules keep it."""
    judged = rules.judge_documents(table(spark, root, "documents"), table(spark, root, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "rule", "n_distinct_words", "n_upper", "n_marks")


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more documents share: line counts and a digest of the rest."""
    found = lines.drop_common_lines(table(spark, root, "documents"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256)
    return found.select("row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document in training sequences of 2048 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    return packing.pack_documents(table(spark, root, "documents"), tokenizer)


def sentence_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, with checks against SentencePiece and of decoding."""
    return pieces.encode_documents(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model").read_bytes())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    return classifier.classify_documents(table(spark, root, "documents"), table(spark, root, "labels"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding."""
    return topk.top_inner_products(table(spark, root, "embeddings"), is_query=F.col("vec_id") % 50 == 0)


def domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to those labelled good than to the whole corpus."""
    good = table(spark, root, "labels").where("quality = 1")
    return language.score_by_domain(table(spark, root, "documents"), good)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the documents, with their coverage and place."""
    return licenses.find_licenses(table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    found = jaccard.similar_components(table(spark, root, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 400-byte passages found more than once: byte counts and a digest of the rest."""
    found = passages.drop_repeated_passages(table(spark, root, "documents"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return phrases.collocations(table(spark, root, "documents"))
