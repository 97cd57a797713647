"""The corpus operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.collocations import mine_collocations
from shoppulse.llm.common import documents
from shoppulse.llm.contamination import find_benchmark_items
from shoppulse.llm.language_id import language_report
from shoppulse.llm.language_model import score_report
from shoppulse.llm.license_scan import scan_licenses
from shoppulse.llm.near_duplicates import near_duplicate_report
from shoppulse.llm.neighbour_graph import nearest_neighbours
from shoppulse.llm.piece_tokenizer import decode_pieces, encode_pieces, fit_probabilities, load_vocabulary
from shoppulse.llm.repeated_lines import line_report
from shoppulse.llm.repeated_passages import passage_report
from shoppulse.llm.vector_duplicates import vector_duplicates
from shoppulse.sources.tables import read_table


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs."""
    return near_duplicate_report(documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines left in each document after dropping those that many documents share."""
    return line_report(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document after removing passages of earlier documents."""
    return passage_report(documents(spark, data_dir))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of two to five words that hold together most."""
    return mine_collocations(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    return language_report(documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licenses(documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_benchmark_items(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with nearly the same direction."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth id."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of each document with its three best segmentations, and the digest of the text they decode to.

    ``model_file`` defaults to the vocabulary in the folder that TOKENIZER_DIR names.
    """
    docs = documents(spark, data_dir)
    vocabulary = fit_probabilities(docs, load_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    encoded = encode_pieces(docs, vocabulary)
    decoded = decode_pieces(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return score_report(documents(spark, data_dir))
