"""Genre names for the ids in the genre dimension (``genre_names``).

The dimension is a fixed list of a few genres. It becomes a constant map in the
query, so ids are resolved while rows are read, in tables and streams alike,
without a join or a shuffle.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def genre_map(genre_names: DataFrame) -> Column:
    """Constant ``map<int,string>`` of the dimension; of an id's several names the first by order."""
    rows = genre_names.filter("genre_id is not null").groupBy("genre_id").agg(F.min("name").alias("name")).collect()
    ids, names = F.lit(json.dumps([r["genre_id"] for r in rows])), F.lit(json.dumps([r["name"] for r in rows]))
    return F.map_from_arrays(F.from_json(ids, "array<int>"), F.from_json(names, "array<string>"))


def resolve_with_map(ids: Column, lookup: Column) -> Column:
    """Names of ``ids`` in order, repeats kept, unknown ids dropped; [] for null."""
    names = F.transform(F.coalesce(ids, F.array().cast("array<int>")),
                        lambda i: F.try_element_at(lookup, i))
    return F.filter(names, lambda n: n.isNotNull())


def primary_with_map(ids: Column, lookup: Column) -> Column:
    """Name of the first id; 'Unknown' for an unknown first id, [] or null."""
    first = F.try_element_at(ids, F.lit(1))
    return F.coalesce(F.try_element_at(lookup, first), F.lit(UNKNOWN))


def with_resolved_genres(df: DataFrame, ids_col: str, out_col: str, genre_names: DataFrame) -> DataFrame:
    """Add ``out_col`` = resolved names of ``ids_col``."""
    return df.withColumn(out_col, resolve_with_map(F.col(ids_col), genre_map(genre_names)))


def with_primary_genre(df: DataFrame, ids_col: str, out_col: str, genre_names: DataFrame) -> DataFrame:
    """Add ``out_col`` = name of the first genre id, or 'Unknown'."""
    return df.withColumn(out_col, primary_with_map(F.col(ids_col), genre_map(genre_names)))
