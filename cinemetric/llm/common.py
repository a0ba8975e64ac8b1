"""Helpers shared by the corpus operators: words, null rules, written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemetric.session import scratch_dir

#: A word is a run of anything but space and the ASCII controls 9 to 13. On
#: UTF-8 bytes, ``bytes.split()`` splits at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, A-Z in lower case; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def short_batches(docs: DataFrame, rows: int = 1000) -> DataFrame:
    """``docs``, with Python functions of its session given at most ``rows`` rows at a time.

    Spark's default of 10,000 suits numbers; as many texts take hundreds of
    megabytes in every worker. A smaller setting is left as it is.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))
    return docs


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the table instead of repeating the work, and a lost
    executor costs no more than the step that was running.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(column: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text (null: the empty string)."""
    return F.pmod(F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")),
                  F.lit(folds))
