"""Near-duplicate clustering by edit distance: fingerprinting, LSH banding and candidate verification."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    length,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chalkline.llm.alignment import compute_edit_distances
from chalkline.llm.fingerprints import bands, with_fingerprint
from chalkline.llm.frames import join_narrow_table, narrow_table, sanitize_text
from chalkline.llm.gram_bands import gram_bands
from chalkline.operators.combine import skew_join
from chalkline.operators.components import connected_components
from chalkline.operators.ranks import top_k_per_group
from chalkline.session import scratch_table

CHARS_PER_TILE_SIDE = 12_000_000
PAIRS_PER_TILE = 500_000

# The first pass compares each text with its highest-weight leaders only. The second pass finds any missed links.
MAX_INITIAL_LEADERS = 6


def edit_distance(one: str, other: str, limit: int) -> int | None:
    """Return the Levenshtein distance, or None if it exceeds ``limit``."""
    (distance,) = compute_edit_distances(
        [one, other], np.array([0]), np.array([1]), np.array([limit])
    ).tolist()
    return distance if distance >= 0 else None


def _find_links_in_tile(tile: pa.Table) -> pa.Table:
    candidate_lists = tile["partners"].combine_chunks()
    nodes = tile["node"].combine_chunks()
    left_ids = pc.list_parent_indices(candidate_lists).to_numpy()
    candidates = candidate_lists.flatten()
    right_ids = pc.index_in(candidates.field("other"), nodes).to_numpy()
    is_match = (
        compute_edit_distances(
            tile["text"].to_pylist(),
            left_ids,
            right_ids,
            candidates.field("budget").to_numpy(),
        )
        >= 0
    )
    return pa.table(
        {
            "node": nodes.take(left_ids[is_match]),
            "other": nodes.take(right_ids[is_match]),
        }
    )


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose edit distance is at most the pair's ``budget``.

    Pairs are hash-partitioned into bounded tiles, so a text is shuffled once per tile that needs it, not once per pair.
    """
    pairs = scratch_table(
        pairs.groupBy("node", "other").agg(F.max("budget").alias("budget")),
        "candidates",
    )
    pair_nodes = narrow_table(
        pairs.select(explode(array("node", "other")).alias("node")).distinct(), "nodes"
    )
    texts = join_narrow_table(
        texts.select("node", "length", "text"), pair_nodes, ["node"], "semi"
    )
    (n_chars,) = texts.selectExpr("zeroifnull(sum(length))").first()
    n_tiles = max(
        2 * texts.sparkSession.sparkContext.defaultParallelism,
        pairs.count() / PAIRS_PER_TILE,
    )
    n_buckets = math.ceil(max(n_chars / CHARS_PER_TILE_SIDE, math.sqrt(2 * n_tiles)))
    buckets = [
        pmod(xxhash64(endpoint), lit(n_buckets)) for endpoint in ("node", "other")
    ]
    endpoints = pairs.select(
        (least(*buckets) * n_buckets + greatest(*buckets)).alias("tile"),
        expr("stack(2, node, struct(other, budget), other, NULL) AS (node, partner)"),
    )
    tile_nodes = endpoints.groupBy("tile", "node").agg(
        collect_list("partner").alias("partners")
    )
    # Alignment is CPU-heavy relative to its input size, so set the partition count to prevent AQE coalescing.
    tiles = skew_join(tile_nodes, texts.drop("length"), ["node"]).repartition(
        n_buckets**2 // 2, "tile"
    )
    return narrow_table(
        tiles.groupBy("tile").applyInArrow(
            _find_links_in_tile, "node bigint, other bigint"
        ),
        "links",
    )


def _explode_bands(
    texts: DataFrame, max_edits: int, percent: int, band_width: int
) -> DataFrame:
    """Return one row per text and ``band``, with the text's edit ``budget`` for that band."""
    relative_budget = expr(f"bigint(length) * {percent} div 100")

    def explode_with_budget(band_hashes: Column, budget: Column) -> DataFrame:
        return texts.select(
            "node", "length", budget.alias("budget"), explode(band_hashes).alias("band")
        )

    members = explode_with_budget(
        bands("fingerprint", band_width), greatest(relative_budget, lit(max_edits))
    )
    return (
        members.union(explode_with_budget(col("gram_bands"), relative_budget))
        if percent
        else members
    )


def _length_bucket(max_edits: int, percent: int) -> Column:
    """Bucket texts by length. Buckets widen with the budget, so linked texts are at most one bucket apart."""
    scaled_length = col("length") / (max_edits + 1)
    edit_rate = percent / 100
    return floor(
        log1p(scaled_length * edit_rate) / -math.log1p(-edit_rate)
        if percent
        else scaled_length
    )


def _select_band_leaders(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """Select each band's ``leader``: the member with the largest total band size, a proxy for cluster centrality."""
    weights = (
        skew_join(members, sizes, ["band"])
        .groupBy("node")
        .agg(F.sum("count").alias("weight"))
    )
    weighted_members = skew_join(members, weights, ["node"])
    return weighted_members.groupBy("band").agg(
        F.max(struct("weight", "node", "length", "budget")).alias("leader")
    )


def _with_root(rows: DataFrame, links: DataFrame) -> DataFrame:
    roots = connected_components(links, "node", "other", narrow_table)
    return skew_join(rows, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = 8,
    band_width: int = 8,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of verified links.

    Two texts are linked if their fingerprints share a band and their edit distance is at most ``max_edits``.
    They are also linked if their edit distance is at most ``percent`` of the longer text's length and they share
    either a fingerprint band or a character n-gram band; the latter is very likely at any length.

    Exact duplicates are collapsed first, treating null as empty. The first pass compares a band's members with its
    leader, which resolves a group of near-duplicates in linear time. The second pass compares only the remaining
    members with the band's other clusters, and only where the lengths allow a link. Band sizes are not capped, and
    no link between members of a band is lost.

    Duplicate rows are preserved, null ids are skipped when choosing ``class_id``, and other columns are ignored.
    """
    if not 0 <= percent < 100:
        raise ValueError(f"percent must be at least 0 and below 100, not {percent}")
    rows = docs.select(col(key).alias("doc_id"), sanitize_text(text).alias("text"))
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    texts = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), first("text").alias("text")
    )
    texts = texts.withColumns(
        {"node": monotonically_increasing_id(), "length": length("text")}
    )
    if percent:
        texts = texts.withColumn(
            "gram_bands", gram_bands(docs.sparkSession, "text", percent)
        )
    texts = scratch_table(with_fingerprint(texts), "texts")

    members = _explode_bands(texts, max_edits, percent, band_width)
    shared_bands = narrow_table(
        members.groupBy("band").count().filter("count > 1"), "bands"
    )
    members = scratch_table(
        join_narrow_table(members, shared_bands, ["band"], "semi"), "bands"
    )
    leaders = _select_band_leaders(members, shared_bands)
    leader_pairs = skew_join(members, leaders, ["band"]).withColumn(
        "budget", greatest("budget", "leader.budget")
    )
    leader_pairs = leader_pairs.filter(
        "node != leader.node AND abs(length - leader.length) <= budget"
    )
    leader_pairs = leader_pairs.selectExpr(
        "node", "leader.node AS other", "leader.weight", "budget"
    )
    leader_pairs = leader_pairs.groupBy("node", "other", "weight").agg(
        F.max("budget").alias("budget")
    )
    links = _verified(
        top_k_per_group(
            leader_pairs, MAX_INITIAL_LEADERS, ["node"], desc("weight"), desc("other")
        ),
        texts,
    )

    members = scratch_table(
        _with_root(members, links).withColumn(
            "span", _length_bucket(max_edits, percent)
        ),
        "bands",
    )
    largest_clusters = (
        members.groupBy("band", "root")
        .count()
        .groupBy("band")
        .agg(F.max(struct("count", "root")).alias("top"))
    )
    remaining = skew_join(members, largest_clusters, ["band"]).filter(
        "root != top.root"
    )
    remaining = remaining.withColumn(
        "span", explode(sequence(col("span") - 1, col("span") + 1))
    )
    other_members = members.selectExpr(
        "band",
        "span",
        "node AS other",
        "root AS other_root",
        "length AS other_length",
        "budget AS other_budget",
    )
    budget = greatest("budget", "other_budget")
    is_candidate = expr("root != other_root") & (
        expr("abs(length - other_length)") <= budget
    )
    pairs = skew_join(
        remaining, other_members, ["band", "span"], where=is_candidate
    ).withColumn("budget", budget)
    pairs = pairs.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other", "budget"
    )
    links = links.union(_verified(pairs, texts))

    components = _with_root(texts.select("digest", "first_id", "node"), links)
    clusters = skew_join(
        components,
        components.groupBy("root").agg(F.min("first_id").alias("class_id")),
        ["root"],
    )
    return skew_join(rows.drop("text"), clusters, ["digest"]).select(
        "doc_id", "class_id"
    )
