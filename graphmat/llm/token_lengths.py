"""Exact token counts of a corpus from one histogram of encoded lengths.

Documents are encoded once and counted per length.  Running sums over the
histogram then answer, for every context limit at once, how many documents fit,
how many tokens they hold and how many remain if longer ones are cut.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphmat.llm.bpe import SPLIT_PATTERN, read_ranks
from graphmat.llm.running import running_sums


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes, pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def count_tokens(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """long: the number of tokens of a text; a null text has none."""

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        encode = _encoding(rank_file, pattern).encode_ordinary
        return pa.array([len(encode(text.as_py() or "")) for text in texts], pa.int64())

    return n_tokens(text)


def length_histogram(lengths: DataFrame, column: str = "n_tokens") -> DataFrame:
    """(n_tokens, n_docs): documents per encoded length."""
    return lengths.groupBy(F.col(column).alias("n_tokens")).agg(F.count("*").alias("n_docs"))


def context_table(histogram: DataFrame) -> DataFrame:
    """What every context limit costs, one row per distinct document length.

    context_limit, n_docs (of exactly that length), docs_within, share_within (the
    quantile of the limit), tokens_within (held by documents that fit),
    docs_longer, tokens_truncated (left if longer documents are cut at the limit)
    and total_tokens (of the corpus).  Limits between two lengths follow from the
    row below: the counts are the same, and each longer document adds one token
    per step.  The histogram is read several times; pass a stored one."""
    held = histogram.select("n_tokens", "n_docs", (F.col("n_tokens") * F.col("n_docs")).alias("tokens"))
    # Neighbouring lengths are summed together, so no task gets the whole histogram.
    summed = running_sums(held, [], F.shiftright("n_tokens", 10), ["n_tokens"], {"docs_below": "n_docs", "tokens_below": "tokens"})
    all_docs, total_tokens = (held.agg(F.sum(column)).scalar() for column in ("n_docs", "tokens"))
    within, tokens = F.col("docs_below") + F.col("n_docs"), F.col("tokens_below") + F.col("tokens")
    return summed.select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        within.alias("docs_within"),
        (within / all_docs).alias("share_within"),
        tokens.alias("tokens_within"),
        (all_docs - within).alias("docs_longer"),
        (tokens + F.col("n_tokens") * (all_docs - within)).alias("tokens_truncated"),
        total_tokens.alias("total_tokens"),
    )
