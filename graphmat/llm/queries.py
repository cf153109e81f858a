"""One function (spark, base) per corpus query, over the tables below ``base``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmat.llm import (
    bpe, importance, lexical_search, mixture, near_duplicates, quality_rules, secret_scan, token_files, token_lengths, token_links, warc,
)
from graphmat.session import scratch_path
from graphmat.sources.tables import table_path


def read_corpus(spark: SparkSession, base: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document to token ids and back: their number and a digest of each result."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = F.col("ids")
    return (
        read_corpus(spark, base)
        .select("doc_id", bpe.encode(F.col("text"), ranks).alias("ids"))
        .select(
            "doc_id",
            F.size(ids).cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
            F.sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
        )
    )


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """The rule ledger of every document, with the verdicts of the base and the full policy."""
    ledger = quality_rules.rule_ledger(read_corpus(spark, base))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("prose-1").alias("kept"), "failed",
    )


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Draw documents that read like those labelled good."""
    return importance.resample(read_corpus(spark, base), read_corpus(spark, base, "labels"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.secret_report(read_corpus(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and the one to keep of each."""
    return near_duplicates.near_duplicate_groups(read_corpus(spark, base))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix of all sources in target shares takes of every document."""
    return mixture.words_taken(read_corpus(spark, base))


def context_limits(spark: SparkSession, base: str) -> DataFrame:
    """How many documents and tokens fit, or are cut, at every context limit."""
    tokens = token_lengths.count_tokens(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    lengths = read_corpus(spark, base).select(tokens.alias("n_tokens"))
    histogram = token_lengths.length_histogram(lengths).write
    histogram.parquet(path := scratch_path(spark, "token-lengths"))
    return token_lengths.context_table(spark.read.parquet(path))


def packed_token_files(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to bit-packed files and read them back."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    return token_files.round_trip(read_corpus(spark, base), tokenizer, scratch_path(spark, "token-files"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_documents(read_corpus(spark, base), read_corpus(spark, base, "benchmark"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every web page to WARC archives, equal ones once, and read the records back."""
    warc.write_archives(read_corpus(spark, base, "pages"), folder := scratch_path(spark, "archives"))
    return warc.page_records(warc.read_archives(spark, folder))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How the ids of two tokenizers line up in every document, with a digest of the groups."""
    both = token_links.TokenPair(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))
    found = token_links.align_documents(read_corpus(spark, base), both)
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
