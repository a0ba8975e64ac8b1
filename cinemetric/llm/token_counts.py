"""Token counts of documents, by merging whole batches of words at once.

Words are held as ragged arrays of symbols. In each round every word merges its
own lowest-ranked pair, all words together; what is left in the end is counted
(see :mod:`cinemetric.llm.tokens`). No token ids are made.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.common import short_batches, text_or_empty
from cinemetric.llm.tokens import WordTokenCounter
from cinemetric.session import table


@lru_cache(maxsize=1)
def _counter(definition: str) -> WordTokenCounter:
    """One counter for all tasks of a Python worker."""
    return WordTokenCounter(definition)


def with_token_counts(docs: DataFrame, tokenizer_file: str, column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` (null: 0); a column of that name is replaced.

    ``tokenizer_file`` is read on the driver. It defines a BPE tokenizer with
    word ends that lower-cases texts and drops white space.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(_counter(definition.value).count(texts))

    return short_batches(docs).withColumn(column, F.pandas_udf(count, "long")(text_or_empty()))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
