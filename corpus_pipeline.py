"""From raw documents to token ids, in five stages.

Each stage takes all documents that the stage before it kept.  ``run`` stores the
result of every stage as Parquet below the shared checkpoint folder, so a failure
later on never repeats it.

A row is a document of its own, whether or not its doc_id is null or stands in other
rows too.  The first stage numbers the rows, and later ones tell them apart by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphmat.llm import bpe, mixture, near_duplicates, quality_rules, secret_scan
from graphmat.llm.queries import read_corpus, tokenizer_file
from graphmat.session import scratch_path


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a distinct ``_row`` each, stored so that it never changes."""
    if "_row" in docs.columns:
        return docs
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path := scratch_path(spark, "numbered"))
    return spark.read.parquet(path)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule, and number them in ``_row``."""
    measured = docs.withColumn("_measures", quality_rules.measure(F.col("text")))
    ledger = quality_rules.failures(measured.select(*docs.columns, "_measures.*"))
    return ledger.filter(quality_rules.passes("prose-1")).select(*docs.columns).withColumn("_row", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id, null last."""
    rows = _numbered(spark, docs)
    groups = near_duplicates.near_duplicate_groups(rows, key="_row").select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    masked = docs.withColumn("text", secret_scan.mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares with whole documents, in the order of the mix.

    A document appears once for each pass of the mix that takes at least half of
    it: never, once or twice.  It stands where the pass first fills a slot, so any
    stretch of the output holds the sources in nearly their shares.  A document
    without words adds to no share and is left out."""
    rows = _numbered(spark, docs)
    # The shuffle must not depend on how rows were numbered, and rows without an id need one of their own.
    named = rows.withColumn("_name", F.coalesce("doc_id", F.xxhash64("text")))
    mix, sizes = mixture.mix_sources(named, key="_row", shuffle_by="_name")
    passes = mix.groupBy("_row", F.col("pass").alias("_pass")).agg(F.min("slot").alias("_slot"), F.sum("n_words").alias("_taken"))
    whole = passes.join(sizes.select("_row", F.col("size").alias("_size")), "_row").filter("2 * _taken >= _size")
    return rows.join(whole, "_row").orderBy("_slot", "_row", "_pass").select(*docs.columns).drop("_row")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, n_tokens, ids): the token ids of every document."""
    ids = bpe.encode(F.col("text"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "source", ids.alias("ids")).select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_to_weights),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents below ``sf_dir``."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
