"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric.llm.common import stored
from cinemetric.llm.golay import keep_one_of_each_group
from cinemetric.llm.mixing import take_mix
from cinemetric.llm.packing import pack_documents
from cinemetric.llm.suffix_dedup import drop_repeated_strings
from cinemetric.llm.toxicity import drop_toxic
from cinemetric.session import table

#: Each function takes (spark, docs, tables_dir). All but the last return the
#: columns of ``documents``.
STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("repeated strings", drop_repeated_strings),
    ("source mix", take_mix),
    ("packing", pack_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
