"""The corpus operations applied to a folder of Parquet exports.

Each function takes ``(spark, root)``, works on every row of its table and
returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewfunnel.llm import fingerprints, lines, mixing, neardup, packing, passages, quality, resampling, sharding, tokenfiles, urls, vectorcodes
from viewfunnel.session import work_path
from viewfunnel.sources.tables import table_path

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality.judge_quality(table(spark, root, "documents").select("doc_id", "text"))
    return judged.drop("text")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    return urls.judge_urls(table(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def tokenizer_json(name: str) -> str:
    """The tokenizer file ``name`` of the folder in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in 4096-token sequences."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer_json("word_bpe_49k.json"), end_id=1)
    return packing.pack(pieces)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place, length and checksum, read from token files."""
    folder = work_path(spark, "tokens")
    files, dictionary = tokenfiles.write_token_files(
        table(spark, root, "documents"), folder, tokenizer_json("byte_bpe_50k.json"), end_id=0
    )
    return tokenfiles.read_token_files(spark, folder, files, dictionary)


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint beside that of a half-replaced text."""
    return fingerprints.compare_with_edits(table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 equal shards, copies kept together."""
    return sharding.shard_documents(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by two-word shingles."""
    return neardup.near_duplicates(table(spark, root, "documents"), size=2)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2, 1 takes of each document."""
    return mixing.mixed_words(table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that repeat earlier ones."""
    return lines.drop_repeated_lines(table(spark, root, "documents").select("doc_id", "text"))


def importance_draw(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of those drawn."""
    docs, target = table(spark, root, "documents"), table(spark, root, "benchmark")
    drawn = resampling.draw(resampling.importance_scores(docs, target, keep=["doc_id"]))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every whole embedding's 16-byte code, with a digest of the codebooks."""
    vectors = table(spark, root, "embeddings")
    books = vectorcodes.train_codebooks(vectors)
    coded = vectorcodes.with_label_error(vectorcodes.encode_vectors(vectors, books, keep=["vec_id", "label"]))
    numbers = ",".join(map(str, books.ravel().tolist())) if books is not None else ""
    digest = hashlib.sha256(numbers.encode()).hexdigest()
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that
    stand elsewhere."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
