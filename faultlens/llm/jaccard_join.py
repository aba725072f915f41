"""An exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (2018).

1. Deduplicate identical sets, so duplicates add no further cost.
2. Prune sets with too many unique shingles to reach the similarity threshold. This removes most of a corpus.
3. Sort each remaining set's shingles by ascending frequency for prefix filtering. Linked sets share at least one
   shingle in their prefixes, and at least two if the prefixes are extended by one. Sets of equal size that differ
   only in unique shingles, such as pages generated from one template, are collapsed into a single *outline*.
   Sets near the centre of a large group form a *core*, whose internal links are proved without a search (``cores``).
4. A *light* set (below the size boundary) enumerates the two-element subsets of its extended prefix and uses them as
   join keys against other light sets. A *heavy* set scans the inverted lists of its prefix shingles. The boundary is
   the size that minimises the sum of both costs over all sets.
5. Candidate pairs are never materialised. Each set is a *resident* of one bounded block of its longest inverted list,
   and probes the other blocks that share one of its keys. Each task computes exact intersections between one block
   and a bounded split of its probe sets, and returns one row per set: its link count and a set it is connected to.

The cost of a core is linear in its size. All other comparisons are distributed over as many tasks as needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.fingerprint import fingerprint
from faultlens.llm.cores import find_cores
from faultlens.llm.frames import evaluate_once, get_unused_column_name, store
from faultlens.llm.shingles import (
    compute_intersection_sizes,
    shingle_set,
    shingle_summary,
)
from faultlens.operators.graph import connected_components
from faultlens.operators.lookup import lookup_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BLOCK_SETS = 1024

# Number of shingles per block slot. Larger sets occupy multiple slots.
_SHINGLES_PER_PLACE = 1024
# Extra percentage of each set that the prefilter reads, beyond the maximum difference between two linked sets.
_SCREEN_MARGIN = 10
_HASH_BITS = 57
# The cost histogram has one row per size up to this limit. Larger sets would generate millions of subsets.
_MAX_BOUNDARY = 4096
# Relative cost: a key is a row that is shuffled several times, whereas a list entry is scanned as an array element.
_LIST_ENTRIES_PER_KEY = 1000
_OUTLINE = ["n_shingles", "shared_digest"]
_BLOCK = ["core", "heavy", "anchor", "slice"]
# This sentinel sorts last, so the few non-core sets probe a core's full blocks rather than the reverse.
_NO_CORE = (1 << 63) - 1


def jaccard_join(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    boundary: int | None = None,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    Each text becomes a set of ``width``-word shingles, split on ASCII whitespace with A to Z lowercased; a shorter
    text is a single shingle. Two rows are linked if their Jaccard similarity is at least ``percent`` percent.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``n_links`` counts the other directly
    linked rows, including exact duplicates. Shingles are compared by hash. ``boundary`` and ``block_sets`` affect
    performance only.

    A null text or a text without words has no links and forms its own component. Duplicate rows are linked, rows that
    share only an id are not, and a null id is never chosen as a component id. Texts are not truncated, other columns
    are ignored, and empty input returns an empty result.
    """
    return _assign_row_components(
        docs, width, percent, boundary, block_sets, count_links=True
    ).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` component, preserving all columns of ``docs``.

    Ties are broken by text hash, and identical rows are deduplicated. Rows without words are always kept.
    Link counts are not needed here, so large groups are cheaper than in ``jaccard_join``.
    """
    linked = _assign_row_components(
        docs, width, percent, None, block_sets, count_links=False
    ).filter(F.col("n_links") > 0)
    row_counts = linked.groupBy("row", "leader").count()
    is_leader = F.col("row") == F.col("leader")
    # The lookup only needs non-leader rows and leaders that occur more than once.
    temp_cols = [
        get_unused_column_name(docs, name)
        for name in ("no_id", "owner", "text_hash", "leads")
    ]
    *join_keys, is_leader_col = temp_cols
    duplicates = row_counts.filter(~is_leader | (F.col("count") > 1)).select(
        "row.no_id", "row.owner", "row.text_hash", is_leader
    )
    duplicates = store(duplicates.toDF(*temp_cols), "duplicates")

    keyed = docs.withColumns(
        dict(zip(join_keys, (F.isnull("doc_id"), _owner_id(), F.xxhash64("text"))))
    )
    flagged = lookup_join(keyed, duplicates, join_keys)
    deduplicated = flagged.filter(F.isnull(is_leader_col))
    if not duplicates.filter(is_leader_col).isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.filter(is_leader_col).dropDuplicates(join_keys)
        )
    return deduplicated.drop(*temp_cols)


def choose_boundary(sets: DataFrame) -> int:
    """Return the heavy-set size threshold that minimises the total cost of subset enumeration and list scans."""
    prefix_length = F.col("slack") + 1
    list_sizes = F.transform(
        _prefix_shingles(1),
        lambda shingle: F.pow(2.0, F.shiftright(shingle, _HASH_BITS)),
    )
    n_entries = F.aggregate(list_sizes, F.lit(0.0), lambda acc, size: acc + size)
    costs = sets.groupBy(F.least("n_shingles", F.lit(_MAX_BOUNDARY))).agg(
        F.sum(prefix_length * (prefix_length + 1) / 2),
        F.sum(prefix_length + n_entries / _LIST_ENTRIES_PER_KEY),
    )
    best_boundary = 0
    min_cost_delta = 0.0
    cost_delta = 0.0
    for size, enumeration_cost, scan_cost in sorted(costs.collect()):
        cost_delta += enumeration_cost - scan_cost
        if cost_delta < min_cost_delta and size < _MAX_BOUNDARY:
            best_boundary = size + 1
            min_cost_delta = cost_delta
    return best_boundary


def _owner_id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))


def _prefix_shingles(min_overlap: int) -> Column:
    """Return the prefix within which two linked sets must share at least ``min_overlap`` shingles."""
    return F.slice("shingles", 1, (F.col("slack") + min_overlap).cast("int"))


def _assign_row_components(
    docs: DataFrame,
    width: int,
    percent: int,
    boundary: int | None,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return each row's ``n_shingles``, ``n_links``, key (``row``) and the key of its component's ``leader``.

    If ``count_links`` is false, ``n_links`` only indicates whether the row has any links.
    """
    if width < 1 or not 50 < percent <= 100:
        raise ValueError(
            "shingles need a word, and the similarity must be above 50 and at most 100 percent"
        )
    texts = docs.select(
        "doc_id",
        _owner_id().alias("owner"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    row_key = F.struct(
        F.isnull("doc_id").alias("no_id"), "owner", "text_hash", "doc_id"
    )
    summary = shingle_summary("text", width, 100 - percent + _SCREEN_MARGIN)
    doc_sets = store(
        texts.select(row_key.alias("row"), summary.alias("set")).select("row", "set.*"),
        "shingle-sets",
    )
    distinct_sets = doc_sets.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles"
    )
    distinct_sets = distinct_sets.agg(
        F.min("row").alias("first"), F.count("*").alias("copies")
    )
    distinct_sets = store(
        distinct_sets.withColumn("set_id", F.monotonically_increasing_id()),
        "distinct-sets",
    )

    candidates = distinct_sets.select("first.owner", "first.text_hash", "set_id")
    candidates = store(
        candidates.join(_find_candidate_owners(doc_sets), "owner"), "screened-sets"
    )
    postings = lookup_join(texts, candidates, ["owner", "text_hash"], "inner")
    postings = store(
        postings.select("set_id", shingle_set("text", width).alias("shingles")),
        "shingles",
    )
    sets = store(
        _sort_shingles_by_frequency(postings, distinct_sets, percent), "ordered-sets"
    )

    linked = _assign_set_components(sets, percent, boundary, block_sets, count_links)
    distinct_sets = distinct_sets.join(linked, "set_id", "left").filter(
        F.col("n_links").isNotNull() | (F.col("copies") > 1)
    )
    distinct_sets = store(
        distinct_sets.withColumn("component", F.coalesce("component", "set_id")),
        "components",
    )
    leaders = store(
        distinct_sets.groupBy("component").agg(F.min("first").alias("leader")),
        "leaders",
    )
    return doc_sets.join(
        distinct_sets.drop("n_shingles").join(leaders, "component"), "digest", "left"
    ).select(
        "row.doc_id",
        "row",
        "n_shingles",
        F.coalesce("leader", "row").alias("leader"),
        (
            F.coalesce("n_links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
    )


def _assign_set_components(
    sets: DataFrame,
    percent: int,
    boundary: int | None,
    block_sets: int,
    count_links: bool,
) -> DataFrame:
    """Return the ``component`` of each set linked to other sets, and the row count of those sets as ``n_links``."""
    outline_aggs = (
        F.any_value(name).alias(name) for name in ("shingles", "slack", "n_shared")
    )
    outlines = sets.groupBy(_OUTLINE).agg(
        F.min("set_id").alias("set_id"), F.sum("copies").alias("copies"), *outline_aggs
    )
    outlines = store(outlines, "outlines")

    postings = outlines.select("set_id", F.explode(_prefix_shingles(1)).alias("key"))
    cores = find_cores(
        outlines, postings, percent, long_list=block_sets, all_linked=count_links
    )
    with_cores = outlines.join(cores, "set_id", "left").withColumn(
        "core", F.coalesce("core", F.lit(_NO_CORE))
    )
    with_cores = store(with_cores, "placed-sets")
    links = store(
        _find_non_core_links(with_cores, percent, boundary, block_sets).union(
            _get_core_links(with_cores)
        ),
        "links",
    )
    components = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("joined_to").alias("b"))
    )
    external_links = links.groupBy("set_id").agg(F.sum("n_links").alias("outward"))
    external_links = external_links.join(
        components.toDF("set_id", "component"), "set_id"
    )

    # Sets in an outline overlap in exactly its shared shingles, so either every pair is linked or none is.
    n_shared = F.col("n_shared")
    internal_links = F.when(
        100 * n_shared >= percent * (2 * F.col("n_shingles") - n_shared),
        F.col("copies"),
    ).alias("inward")
    component = F.coalesce("component", "set_id").alias("component")
    outline_links = outlines.join(external_links, "set_id", "left").select(
        *_OUTLINE, component, "outward", internal_links
    )
    n_links = F.zeroifnull("outward") + F.zeroifnull(F.col("inward") - F.col("copies"))
    return (
        sets.join(outline_links, _OUTLINE)
        .select("set_id", "component", n_links.alias("n_links"))
        .filter("n_links > 0")
    )


def _find_non_core_links(
    sets: DataFrame, percent: int, boundary: int | None, block_sets: int
) -> DataFrame:
    """Return all links except those within a core, as ``set_id``, ``joined_to`` (a connected set) and ``n_links``."""
    if boundary is None:
        boundary = choose_boundary(sets.filter(F.col("core") == _NO_CORE))
    set_data = sets.select("set_id", "n_shingles", "copies", "shingles")
    tiles = (
        _tiles(_generate_join_keys(sets, boundary, percent), block_sets)
        .join(set_data, "set_id")
        .groupBy(*_BLOCK, "part")
    )
    return tiles.applyInArrow(
        _make_tile_comparator(percent), "set_id long, joined_to long, n_links long"
    )


def _get_core_links(sets: DataFrame) -> DataFrame:
    """Return the links within cores, with the same schema as ``_find_non_core_links``."""
    core_sets = sets.filter(F.col("core") != _NO_CORE)
    totals = core_sets.groupBy("core").agg(
        F.min("set_id").alias("joined_to"), F.sum("copies").alias("total")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return core_sets.join(store(totals, "core-sizes"), "core").select(
        "set_id", "joined_to", n_links
    )


def _find_candidate_owners(doc_sets: DataFrame) -> DataFrame:
    """Return the owners whose sets may have a link, using about a third of the shingles with no false negatives.

    Linked sets share at least ``percent`` percent of the larger set. After each drops its highest ``percent - margin``
    percent of hashes, the remaining hashes still overlap by ``margin`` percent of either set.
    """
    shingles = doc_sets.select("row.owner", F.explode("lowest").alias("shingle"))
    shingles = shingles.groupBy("shingle").agg(
        F.min("owner").alias("owner"), F.count("*").alias("holders")
    )
    unique_shingles = shingles.filter(F.col("holders") == 1).select(
        "owner", F.lit(-1).alias("shared")
    )
    sizes = doc_sets.select(
        "row.owner", F.col("n_lowest").alias("shared"), "n_shingles"
    )
    totals = sizes.unionByName(unique_shingles, allowMissingColumns=True).groupBy(
        "owner"
    )
    totals = totals.agg(
        (100 * F.sum("shared") >= _SCREEN_MARGIN * F.min("n_shingles")).alias(
            "can_link"
        )
    )
    return totals.filter("can_link").select("owner")


def _sort_shingles_by_frequency(
    sets: DataFrame, distinct_sets: DataFrame, percent: int
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and its ``slack``: their count minus the required overlap.

    Each shingle's log frequency is encoded in the top bits of its hash, so a numeric sort orders by frequency.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    # Materialise first: Spark only splits a skewed join key if no aggregation shares the join's shuffle.
    frequencies = store(
        postings.groupBy("shingle").count().filter(F.col("count") > 1), "frequencies"
    )
    sort_key = F.shiftleft(F.floor(F.log2("count")), _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    shared = postings.join(frequencies, "shingle").groupBy("set_id")
    shared = shared.agg(F.sort_array(F.collect_set(sort_key)).alias("shingles"))
    with_sizes = shared.join(
        distinct_sets.select("set_id", "n_shingles", "copies"), "set_id"
    )
    min_overlap = F.ceil(F.col("n_shingles") * percent / 100)
    with_sizes = with_sizes.withColumn("n_shared", F.size("shingles")).withColumn(
        "slack", F.col("n_shared") - min_overlap
    )
    return with_sizes.filter("slack >= 0").withColumn(
        "shared_digest", F.struct(*fingerprint("shingles").values())
    )


def _generate_join_keys(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Return one row per set and join ``key`` (a shingle or shingle pair). Core sets are heavy regardless of size.

    ``probes`` is false for a light set's single-shingle keys, which match heavy sets but not other light sets.
    """

    def hash_pairs(shingles: Column) -> Column:
        def pair_with_preceding(shingle: Column, index: Column) -> Column:
            return F.transform(
                F.slice(shingles, 1, index),
                lambda preceding: F.xxhash64(preceding, shingle),
            )

        return F.flatten(F.transform(shingles, pair_with_preceding))

    in_core = F.col("core") != _NO_CORE
    is_heavy = in_core | (F.col("n_shingles") >= boundary)
    min_heavy_size = (
        sets.filter(in_core)
        .agg(F.least(F.min("n_shingles"), F.lit(boundary)))
        .first()[0]
    )
    n_slots = F.ceil(F.col("n_shared") / _SHINGLES_PER_PLACE)

    def explode_keys(keys: Column, probes: Column) -> DataFrame:
        metadata_cols = [
            is_heavy.alias("heavy"),
            n_slots.alias("places"),
            probes.alias("probes"),
        ]
        return sets.select(
            "set_id", "core", *metadata_cols, F.explode(keys).alias("key")
        )

    # Keep the conditions inside the expressions. As filters, Spark may apply them only after enumerating a heavy set.
    pair_keys = explode_keys(
        evaluate_once(F.when(~is_heavy, _prefix_shingles(2)), hash_pairs),
        probes=F.lit(True),
    )
    can_match_heavy = 100 * F.col("n_shingles") >= percent * min_heavy_size
    return pair_keys.union(
        explode_keys(F.when(can_match_heavy, _prefix_shingles(1)), probes=is_heavy)
    )


def _tiles(keys: DataFrame, block_sets: int) -> DataFrame:
    """Assign sets to comparison tiles, each holding a block's ``resident`` sets and one ``part`` of its probe sets.

    Sets only probe blocks that sort before their own, so each pair of sets sharing a key is compared exactly once.
    Sets in the same core are not compared: a core has dedicated blocks, which only sets outside it probe.
    """
    key_counts = store(
        keys.groupBy("key").count().filter(F.col("count") > 1), "list-lengths"
    )
    keys = store(keys.join(key_counts, "key"), "lists")
    is_non_core = F.col("core") == _NO_CORE
    anchor = F.when(is_non_core, F.max(F.struct("count", "key"))["key"]).otherwise(
        F.col("core")
    )
    anchored = store(
        keys.groupBy("set_id", "core", "heavy", "places").agg(anchor.alias("anchor")),
        "anchors",
    )
    slice_counts = _compute_split_counts(anchored, _BLOCK[:-1], block_sets)
    set_blocks = store(
        anchored.join(slice_counts, _BLOCK[:-1]).select(
            "*", _split_id().alias("slice")
        ),
        "blocks",
    )

    postings = keys.select("key", "set_id", "probes").join(set_blocks, "set_id")
    postings = postings.select(
        "key", "set_id", "probes", "places", F.struct(*_BLOCK).alias("home")
    )
    key_blocks = store(
        postings.select("key", "home.core", F.col("home").alias("block")).distinct(),
        "reached-blocks",
    )
    # Join to cores before their blocks, so a set never fans out to the many blocks of its own core.
    key_cores = store(key_blocks.select("key", "core").distinct(), "reached-cores")
    can_probe = F.when(is_non_core, F.col("probes") & (F.col("home.core") == _NO_CORE))
    probes = postings.join(key_cores, "key").filter(
        can_probe.otherwise(F.col("core") < F.col("home.core"))
    )
    probes = probes.join(key_blocks, ["key", "core"]).filter(
        F.col("block") < F.col("home")
    )
    probes = store(probes.select("block.*", "set_id", "places").distinct(), "visits")

    part_counts = _compute_split_counts(probes, _BLOCK, block_sets)
    probe_sets = probes.join(part_counts, _BLOCK).select(
        *_BLOCK, "set_id", _split_id().alias("part")
    )
    part_ids = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    residents = (
        set_blocks.drop("shares")
        .join(part_counts, _BLOCK, "left")
        .filter(is_non_core | F.isnotnull("shares"))
    )
    residents = residents.select(*_BLOCK, "set_id", part_ids.alias("part"))
    return residents.withColumn("resident", F.lit(True)).unionByName(
        probe_sets.withColumn("resident", F.lit(False))
    )


def _compute_split_counts(
    sets: DataFrame, group: list[str], block_sets: int
) -> DataFrame:
    """Return the number of splits each group needs, as ``shares``."""
    return store(
        sets.groupBy(*group).agg(F.ceil(F.sum("places") / block_sets).alias("shares")),
        "shares",
    )


def _split_id() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("shares"))


def _make_tile_comparator(percent: int):
    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("resident", "descending"), ("set_id", "ascending")])
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
        )
        shingles = tile["shingles"].combine_chunks()
        n_residents = int(tile["resident"].to_numpy().sum())
        overlaps = compute_intersection_sizes(
            shingles.values.to_numpy(), shingles.offsets.to_numpy(), n_residents
        )
        links = 100 * overlaps >= percent * (
            sizes[:, None] + sizes[:n_residents] - overlaps
        )
        # Residents are replicated to every part, so links between them are counted only in part 0 or by their core.
        count_resident_links = (
            tile["part"][0].as_py() == 0 and tile["core"][0].as_py() == _NO_CORE
        )
        links[:n_residents] &= (
            np.tri(n_residents, k=-1, dtype=bool) & count_resident_links
        )

        left, right = np.nonzero(links)
        counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = ids[_find_connected_components(left, right, len(ids))]
        return pa.table(
            {"set_id": ids, "joined_to": roots, "n_links": counts.astype(np.int64)}
        ).filter(counts > 0)

    return compare_tile


def _find_connected_components(
    left: np.ndarray, right: np.ndarray, nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, within a single tile."""
    root = np.arange(nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root
