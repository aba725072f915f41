"""Find guaranteed matches in large groups of near-duplicate shingle sets without pairwise comparisons.

A group's *centroid* contains the shingles present in more than half of its sets. A set that lacks ``m`` of them and
has ``e`` extra shingles has a *distance* of ``m + t * e`` from it, where ``t`` is the Jaccard similarity threshold.
Two sets have an intersection of at least ``|centroid| - m1 - m2`` shingles and a union of at most
``|centroid| + e1 + e2``, so they are guaranteed to match if their distances sum to at most ``(1 - t) * |centroid|``.
The sets that satisfy this bound form the group's *core*.

Each set is compared once, with its centroid. Poor groups or centroids shrink the cores but never cause false matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.frames import store


def find_cores(
    sets: DataFrame,
    postings: DataFrame,
    threshold_pct: int,
    long_list: int,
    all_linked: bool,
) -> DataFrame:
    """Return ``set_id`` and ``core`` for the ``sets`` (``set_id``, ``n_shingles``, ``shingles``) that belong to a core.

    Groups are built from the posting lists in ``postings`` (``key``, ``set_id``) with more than ``long_list`` entries,
    and each core is identified by one of their keys. If ``all_linked`` is set, every pair of sets in a core matches.
    Otherwise, each set matches the most central one, which still connects the core and allows up to twice the distance.
    """
    hot_keys = store(
        postings.groupBy("key").count().filter(F.col("count") > long_list), "long-lists"
    )
    if hot_keys.isEmpty():
        return postings.select("set_id", F.col("key").alias("core")).limit(0)
    grouped = sets.select("set_id", "n_shingles", "shingles").join(
        _assign_groups(postings.join(hot_keys, "key")), "set_id"
    )
    grouped = store(grouped, "crowded-sets")

    centroid_size = F.size("centre").cast("long")
    overlap = F.size(F.array_intersect("shingles", "centre"))
    distance = 100 * (centroid_size - overlap) + threshold_pct * (
        F.col("n_shingles") - overlap
    )
    # Two sets in the same group are guaranteed to match if their margins (the "leeway" column) sum to zero or more.
    margin = (100 - threshold_pct) * centroid_size - 2 * distance
    margins = grouped.join(_compute_centroids(grouped), "core").select(
        "set_id", "core", margin.alias("leeway")
    )
    margins = store(margins, "leeways")
    if all_linked:
        return margins.filter("leeway >= 0").select("set_id", "core")
    max_margins = store(
        margins.groupBy("core").agg(F.max("leeway").alias("greatest")),
        "greatest-leeways",
    )
    return store(
        margins.join(max_margins, "core")
        .filter("leeway + greatest >= 0")
        .select("set_id", "core"),
        "cores",
    )


def _assign_groups(postings: DataFrame) -> DataFrame:
    """Assign each set to a group, returned in the ``core`` column.

    Each set votes for the key of its longest posting list. A near-duplicate that lost that key to an edit votes for
    a different one, so each chosen key is then remapped to the most common vote among the sets in its posting list.
    """
    longest_list_key = F.max(F.struct("count", "key"))["key"].alias("choice")
    choices = store(
        postings.groupBy("set_id").agg(
            longest_list_key, F.collect_list("key").alias("keys")
        ),
        "choices",
    )
    votes = (
        choices.select(F.explode("keys").alias("key"), "choice")
        .groupBy("key", "choice")
        .count()
    )
    key_to_group = store(
        votes.groupBy("key").agg(
            F.max(F.struct("count", "choice"))["choice"].alias("core")
        ),
        "groups",
    )
    return choices.join(key_to_group.toDF("choice", "core"), "choice").select(
        "set_id", "core"
    )


def _compute_centroids(grouped: DataFrame) -> DataFrame:
    """Return the shingles present in over half of each group's sets. A centroid is under twice the mean set size."""
    group_sizes = store(
        grouped.groupBy("core").agg(F.count("*").alias("n_sets")), "group-sizes"
    )
    shingle_counts = (
        grouped.select("core", F.explode("shingles").alias("shingle"))
        .groupBy("core", "shingle")
        .count()
    )
    majority_shingles = shingle_counts.join(group_sizes, "core").filter(
        2 * F.col("count") > F.col("n_sets")
    )
    return store(
        majority_shingles.groupBy("core").agg(
            F.collect_list("shingle").alias("centre")
        ),
        "centres",
    )
