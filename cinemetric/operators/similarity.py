"""The most similar rows by the sets of items they hold.

Comparing all pairs is out of the question, and so is comparing all rows that
share an item: some items are on a third of the rows. What is done instead:

* Rows with equal sets become one set, so copies cost nothing.
* Small sets meet in every choice of items that two of them can have in common.
  Of all sets that hold such a choice, only the smallest and first ones can be among
  anyone's best: the others share no more with a set whose common items these are.
  So each choice keeps a few sets, however many hold it, and the work grows with
  the number of sets, not with the number of similar pairs.
* Larger sets have too many choices. Two sets of given sizes need a certain overlap
  to be similar enough. Items are put in one order, rare ones first. Two such sets
  must then share two of their first items (one, if they are long), and how many count
  as first follows from the two sizes. Sets meet on these and both sizes only, so very
  frequent items, last in the order, rarely bring any together. Pairs that met are
  compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinemetric.session import written

_SLACK = 1e-9  # against rounding of whole results, such as 0.5 / 1.5 * 6
_FIRST = 12  # items among which sets look for two in common
_SMALL = 8  # items of a small set; it has up to 2^8 choices of them


def _rare_first(rows: DataFrame) -> DataFrame:
    """(id, items): each row's distinct items, those on the fewest rows first."""
    items = rows.select("id", F.explode(F.array_distinct("items")).alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("rows"))
    return (items.join(counts, "item").groupBy("id")
            .agg(F.array_sort(F.collect_list(F.struct("rows", "item"))).alias("items"))
            .select("id", F.col("items.item").alias("items")))


def _choices() -> Column:
    """Every choice of a row's ``items``: its number of items and 128 bits that stand for them."""
    none = F.struct(F.lit(0).alias("shared"), *(F.lit(0).cast("long").alias(c) for c in "xy"))

    def with_and_without(found: Column, item: Column) -> Column:
        x, y = F.xxhash64(item), F.xxhash64(F.lit("second"), item)
        return F.concat(found, F.transform(found, lambda c: F.struct(
            (c["shared"] + 1).alias("shared"), c["x"].bitwiseXOR(x).alias("x"), c["y"].bitwiseXOR(y).alias("y"))))

    return F.aggregate("items", F.array(none), with_and_without)


def nearest_small_sets(sets: DataFrame, k: int, min_similarity: float) -> DataFrame:
    """(set_id, other_id, shared, similarity): the ``k`` other sets most similar to each, smaller ids first.

    ``sets`` is as for ``similar_sets``, with few items in each set.
    """
    least = F.greatest(F.ceil(F.col("size") * min_similarity - _SLACK), F.lit(1))
    choices = (sets.select("set_id", "size", F.explode(F.filter(_choices(), lambda c: c["shared"] >= least)).alias("c"))
               .select("set_id", "size", "c.*"))
    holders = (Window.partitionBy("x", "y").orderBy("size", "set_id")
               .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    first = [F.nth_value(F.struct("size", "set_id"), n).over(holders) for n in range(1, k + 2)]

    def similarity(other_size: Column) -> Column:
        return F.col("shared") / (F.col("size") + other_size - F.col("shared"))

    # Sets with more in common than this choice meet again in a larger one.
    near = F.filter("first", lambda o: (o["set_id"] != F.col("set_id")) & (similarity(o["size"]) >= min_similarity))
    pairs = (choices.withColumn("first", F.array(*first)).select("set_id", "size", "shared", F.explode(near).alias("o"))
             .groupBy("set_id", F.col("o.set_id").alias("other_id"))
             .agg(F.max("shared").cast("long").alias("shared"), F.max(similarity(F.col("o.size"))).alias("similarity")))
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("similarity"), "other_id"))
    return pairs.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def _twos(items: Column) -> Column:
    return F.flatten(F.transform(items, lambda x, at: F.transform(
        F.slice(items, at + 2, F.size(items)), lambda y: F.xxhash64(x, y))))


def _meeting_points(sets: DataFrame, min_similarity: float, above: int) -> DataFrame:
    """(set_id, size, point, low, high): where a set meets those of every size that can be similar."""
    size = F.col("size")
    share = min_similarity / (1 + min_similarity)
    sizes = F.sequence(F.ceil(size * min_similarity - _SLACK), F.floor(size / min_similarity + _SLACK))
    other = (sets.select("set_id", "size", "items", F.explode(sizes).alias("other"))
             .select("*", F.least("size", "other").alias("low"), F.greatest("size", "other").alias("high"),
                     F.ceil((size + F.col("other")) * share - _SLACK).alias("needed"))
             .filter(F.col("high") > above))
    # Two common items bring far fewer together than one, but long sets have too many twos.
    by_two = (F.col("needed") >= 2) & (F.col("high") - F.col("needed") + 2 <= _FIRST)
    n_first = F.greatest(size - F.col("needed") + F.when(by_two, 2).otherwise(1), F.lit(0))
    first = F.slice("items", 1, n_first.cast("int"))
    points = F.when(by_two, _twos(first)).otherwise(F.transform(first, lambda x: F.xxhash64(x)))
    return other.select("set_id", "size", F.explode(points).alias("point"), "low", "high")


def similar_sets(sets: DataFrame, min_similarity: float, above: int = 0) -> DataFrame:
    """(set_id, other_id, shared, similarity): all pairs of different sets, both ways round.

    ``sets`` has a ``set_id``, distinct ``items`` in an order that all sets follow, and
    their number ``size``. Similarity is the share of common items among all items of two sets.
    Pairs in which neither set has more than ``above`` items are left out.
    """
    points = _meeting_points(sets, min_similarity, above)
    smaller = points.filter("size = low").select("point", "low", "high", F.col("set_id").alias("a"))
    larger = points.filter("size = high").select("point", "low", "high", F.col("set_id").alias("b"))
    met = (smaller.join(larger, ["point", "low", "high"])
           .filter("low < high or a < b").select("a", "b").distinct())
    one = sets.select(F.col("set_id").alias("a"), F.col("items").alias("a_items"))
    two = sets.select(F.col("set_id").alias("b"), F.col("items").alias("b_items"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    pairs = (met.join(one, "a").join(two, "b")
             .select("a", "b", shared.cast("long").alias("shared"),
                     (F.size("a_items") + F.size("b_items")).alias("both"))
             .withColumn("similarity", F.col("shared") / (F.col("both") - F.col("shared")))
             .filter(F.col("similarity") >= min_similarity))
    ways = F.array(F.struct(F.col("a").alias("set_id"), F.col("b").alias("other_id")),
                   F.struct(F.col("b").alias("set_id"), F.col("a").alias("other_id")))
    return pairs.select(F.inline(ways), "shared", "similarity")


def most_similar(rows: DataFrame, k: int = 10, min_similarity: float = 0.5) -> DataFrame:
    """(id, rank, similar_id, shared, similarity): up to ``k`` other rows for each row.

    ``rows`` has a unique ``id`` and an array of ``items``; rows without items take no part.
    More similar rows come first, then smaller ids. Of the rows with equal sets only the
    first k + 1 can be among anyone's best.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    ordered = written(_rare_first(rows), "item-sets")
    sets = written(ordered.groupBy("items").agg(F.min("id").alias("set_id"))
                   .select("set_id", "items", F.size("items").alias("size")), "distinct-sets")
    owners = ordered.join(sets.select("set_id", "items"), "items").select("id", "set_id")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("id"))
    members = (owners.withColumn("place", place).filter(F.col("place") <= k + 1)
               .select(F.col("set_id").alias("other_id"), F.col("id").alias("similar_id")))
    itself = sets.select("set_id", F.col("set_id").alias("other_id"), F.col("size").cast("long").alias("shared"),
                         F.lit(1.0).alias("similarity"))
    small = nearest_small_sets(sets.filter(F.col("size") <= _SMALL), k, min_similarity)
    candidates = (similar_sets(sets, min_similarity, above=_SMALL).unionByName(small).unionByName(itself)
                  .join(members, "other_id"))
    best = (candidates.withColumn("rank", _rank("set_id")).filter(F.col("rank") <= k + 1)
            .groupBy("set_id").agg(F.collect_list(F.struct("similar_id", "shared", "similarity")).alias("best")))
    # A row is itself among the best of its set; without it, k are left.
    others = F.filter("best", lambda b: b["similar_id"] != F.col("id"))
    ranked = F.slice(F.array_sort(F.transform(others, lambda b: F.struct(
        (-b["similarity"]).alias("order"), b["similar_id"].alias("similar_id"), b["shared"].alias("shared"),
        b["similarity"].alias("similarity")))), 1, k)
    return (owners.join(best, "set_id").select("id", F.posexplode(ranked).alias("place", "b"))
            .select("id", (F.col("place") + 1).alias("rank"), "b.similar_id", "b.shared", "b.similarity"))


def _rank(group: str) -> Column:
    return F.row_number().over(Window.partitionBy(group).orderBy(F.desc("similarity"), "similar_id"))
