"""Exact Jaccard similarity self-join on documents' word shingles, implemented as a T-occurrence search.

1. A prefilter removes documents that cannot match any other, and identical sets are deduplicated (see ``shingles``).
2. The remaining sets are partitioned into shards of bounded size, with related sets co-located. Matching sets share
   one of their rarest shingles (by exact frequency), so each set probes only the shards that contain one of those.
3. Each task indexes its shard and runs a bounded batch of queries using DivideSkip. It emits a spanning forest
   instead of the matching pairs, and the forests are merged into connected components.

A large near-duplicate cluster spans many shards, so probing all of them with every set would be quadratic. Finding
components takes far fewer probes: each set first probes its home shard and one hub shard. Only sets still outside the
cluster's largest component then probe the remaining shards, so no link that could merge two components is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from chalkline.llm.arrays import list_array, lengths_to_offsets
from chalkline.llm.divide_skip import InvertedIndex
from chalkline.llm.frames import join_narrow_table, narrow_table, sanitize_text
from chalkline.llm.shingles import (
    BATCH_BYTES,
    compute_digests,
    profile_shingles,
    shingle_sets,
)
from chalkline.llm.tiles import cogroup_tiles
from chalkline.llm.workers import map_texts
from chalkline.operators.combine import skew_join
from chalkline.operators.components import connected_components
from chalkline.session import scratch_table

# Minimum weight of a set, in shingles, so that the number of documents per shard is also bounded.
MIN_SET_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Sets of ``width``-word shingles are linked if their Jaccard similarity is at least ``percent``%.

    ``shard_weight``, measured in shingles, controls task size and does not affect the result.
    """

    width: int = 5
    percent: int = 80
    shard_weight: int = 2**18

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Expected a width of at least 1 and a percentage from 1 to 100"
            )


def _deduplicate_sets(
    docs: DataFrame, rule: SimilarityConfig, key: str, text: str
) -> tuple[DataFrame, DataFrame]:
    """Return every row's shingle profile and the distinct sets that pass the prefilter, each with a new ``id``."""
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    profile = narrow_table(profile_shingles(texts, rule.width), "profile")
    candidates = profile.where(
        f"id IS NOT NULL AND size > 0 AND 100 * (size - n_sole) >= {rule.percent} * size"
    )
    classes = candidates.groupBy("digest", "size").agg(
        F.min("id").alias("first_id"), count("*").alias("n_copies")
    )
    classes = narrow_table(classes, "classes")

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, rule.width)
        shingles = list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets([len(s) for s in sets]),
        )
        return pa.record_batch(
            {"digest": compute_digests(sets), "shingles": shingles}
        ).to_struct_array()

    canonical = join_narrow_table(
        texts.withColumnRenamed("id", "first_id"), classes, ["first_id"]
    )
    hashed = map_texts(
        docs.sparkSession,
        "text",
        shingle_batch,
        "struct<digest: binary, shingles: array<long>>",
        BATCH_BYTES,
    )
    # The join matches every row with a duplicate id, regardless of its text, so use the digest to pick the right one.
    canonical = canonical.withColumn(
        "shingles", when(hashed["digest"] == col("digest"), hashed["shingles"])
    )
    sets = canonical.groupBy(*classes.columns).agg(
        first("shingles", ignorenulls=True).alias("shingles")
    )
    return profile, scratch_table(
        sets.withColumn("id", monotonically_increasing_id()), "sets"
    )


def _compute_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return each candidate set's prefix routing keys (``routes``) and the minimum set id in them (``family``).

    Shingles are ordered by set frequency and minimum set id, and shingles that tie on both share a route. If a set
    needs an overlap of T, its prefix is all but its T - 1 most frequent shingles. Prefixes of linked sets intersect.
    """
    postings = sets.select("id", "size", explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n_sets"), F.min("id").alias("head")
    )
    shared_postings = skew_join(
        postings, shingle_stats.where("n_sets > 1"), ["shingle"]
    )
    routes = shared_postings.groupBy("id", "size", "n_sets", "head").count()
    running_count = F.sum("count").over(
        Window.partitionBy("id").orderBy(desc("n_sets"), desc("head"))
    )
    prefixes = routes.withColumn("so_far", running_count).where(
        f"100 * so_far >= {percent} * size"
    )
    route = xxhash64("n_sets", "head")
    return prefixes.groupBy("id", "size").agg(
        F.min("head").alias("family"), collect_list(route).alias("routes")
    )


def _set_weight() -> Column:
    return greatest("size", lit(MIN_SET_WEIGHT))


def _assign_home_shards(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign each prefix a ``home`` shard by hashing ``family``, salting families that exceed the shard size."""
    prefixes = narrow_table(_compute_prefixes(sets, rule.percent), "prefixes")
    n_shards = (
        1
        + 2 * (prefixes.agg(F.sum(_set_weight())).first()[0] or 0) // rule.shard_weight
    )
    families = prefixes.groupBy("family").agg(
        ceil(F.sum(_set_weight()) / rule.shard_weight).alias("n_parts")
    )
    oversized = narrow_table(families.where("n_parts > 1"), "families")
    home_shard = pmod(
        xxhash64("family", pmod(xxhash64("id"), "n_parts")), lit(n_shards)
    )
    return join_narrow_table(prefixes, oversized, ["family"], "left").withColumn(
        "home", home_shard
    )


def _find_cross_shard_routes(homes: DataFrame) -> DataFrame:
    """Return each set's routes that span multiple shards, with their shard count and minimum shard id (``hub``)."""
    set_routes = homes.select("id", "home", explode("routes").alias("route"))
    routes = set_routes.groupBy("route").agg(
        count_distinct("home").alias("n_shards"), F.min("home").alias("hub")
    )
    return join_narrow_table(
        set_routes, narrow_table(routes.where("n_shards > 1"), "routes"), ["route"]
    )


def _expand_routes_to_shards(
    queries: DataFrame, cross_shard_routes: DataFrame
) -> DataFrame:
    """Return ``id``, ``home`` and each ``shard`` on a query's routes, deduplicating shard lists before exploding."""
    route_shards = cross_shard_routes.groupBy("route", floor(col("home") / 1024))
    route_shards = route_shards.agg(
        sort_array(collect_set("home")).alias("shards")
    ).select("route", "shards")
    targets = (
        skew_join(queries, route_shards, ["route"])
        .select("id", "home", "shards")
        .distinct()
    )
    return targets.select("id", "home", explode("shards").alias("shard"))


def _plan_all_shard_probes(homes: DataFrame) -> DataFrame:
    """Return the shard probes that cover each candidate pair of sets exactly once."""
    cross_shard_routes = _find_cross_shard_routes(homes)
    remote_probes = _expand_routes_to_shards(
        cross_shard_routes, cross_shard_routes
    ).where("shard > home")
    return remote_probes.select("id", "shard").union(homes.select("id", "home"))


def _tiles(
    sets: DataFrame, homes: DataFrame, visits: DataFrame, rule: SimilarityConfig
) -> PandasCogroupedOps:
    """Cogroup each shard's sets with the query sets that ``visits`` routes to it."""
    shard_sets = join_narrow_table(
        sets.drop("digest"), homes.selectExpr("id", "family", "home AS shard"), ["id"]
    )
    queries = join_narrow_table(
        sets.drop("digest"),
        narrow_table(visits.select("id", "shard").distinct(), "visits"),
        ["id"],
    )
    return cogroup_tiles(shard_sets, queries, _set_weight(), 2 * rule.shard_weight)


def _extract_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [shingles.values.to_numpy().view(np.uint64) for shingles in rows["shingles"]]


def _find_links(
    shard_sets: pa.Table, queries: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the row index, matching ``shard_sets`` indices and similarities for each query with matches.

    A query that is itself in the shard is compared only with earlier rows, so that each link is found once.
    """
    index = InvertedIndex(_extract_shingle_sets(shard_sets))
    sizes = shard_sets["size"].to_numpy()
    row_by_id = {set_id: i for i, set_id in enumerate(shard_sets["id"].to_pylist())}
    for row, (query_id, shingles) in enumerate(
        zip(queries["id"].to_pylist(), _extract_shingle_sets(queries), strict=True)
    ):
        hits, overlaps = index.search(
            shingles,
            -(-percent * len(shingles) // 100),
            row_by_id.get(query_id, len(sizes)),
        )
        unions = len(shingles) + sizes[hits] - overlaps
        is_link = 100 * overlaps >= percent * unions
        if is_link.any():
            yield row, hits[is_link], overlaps[is_link] / unions[is_link]


def _sort_by_family(shard_sets: pa.Table) -> pa.Table:
    return shard_sets.sort_by(
        [("family", "ascending"), ("size", "ascending"), ("id", "ascending")]
    )


def _build_tile_forest(
    shard_sets: pa.Table, queries: pa.Table, percent: int
) -> pa.Table:
    """Return the local component root (``tree``) and linked document count for each linked set in a tile."""
    ids, n_copies = (
        np.concatenate([shard_sets[name], queries[name]]) for name in ("id", "n_copies")
    )
    roots = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row, matches, _ in _find_links(shard_sets, queries, percent):
        row += len(shard_sets)
        n_links[row] += n_copies[matches].sum()
        n_links[matches] += n_copies[row]
        roots_to_merge = np.unique(roots[np.append(matches, row)])
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"id": ids, "tree": roots, "n_links": n_links}).filter(n_links > 0)


def _build_forests(
    sets: DataFrame, homes: DataFrame, visits: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    def search(shard_sets: pa.Table, queries: pa.Table) -> pa.Table:
        return _build_tile_forest(_sort_by_family(shard_sets), queries, rule.percent)

    forests = _tiles(sets, homes, visits, rule).applyInArrow(
        search, "id long, tree long, n_links long"
    )
    return narrow_table(forests, "forests")


def _find_component_roots(sets: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return ``id`` and ``root`` for each set that is not the root of its component."""
    homes = _assign_home_shards(sets, rule)
    cross_shard_routes = _find_cross_shard_routes(homes)
    probes = cross_shard_routes.selectExpr("id", "hub AS shard").union(
        homes.select("id", "home")
    )
    roots = connected_components(
        _build_forests(sets, homes, probes, rule), "id", "tree", narrow_table
    ).toDF("id", "root")

    pending = skew_join(
        cross_shard_routes.where("n_shards > 2 AND home != hub"), roots, ["id"], "left"
    )
    pending = pending.withColumn("root", coalesce("root", "id"))
    largest = (
        pending.groupBy("route", "root")
        .count()
        .groupBy("route")
        .agg(F.max(struct("count", "root")).alias("main"))
    )
    unmerged = narrow_table(
        skew_join(pending, largest, ["route"]).where("root != main.root"), "outsiders"
    )
    if unmerged.isEmpty():
        return roots
    probes = _expand_routes_to_shards(
        unmerged, cross_shard_routes.where("home != hub")
    ).where("shard != home")
    links = roots.union(_build_forests(sets, homes, probes, rule).select("id", "tree"))
    return connected_components(links, "id", "root", narrow_table).toDF("id", "root")


def _join_classes_to_rows(profile: DataFrame, classes: DataFrame) -> DataFrame:
    rows = profile.selectExpr(
        "id AS doc_id", "size AS n_shingles", "if(id IS NULL, NULL, digest) AS digest"
    )
    return skew_join(rows, classes, ["digest"], "left")


def find_jaccard_components(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` (in rows) for each input row.

    ``component_id`` is the minimum id in the row's connected component. The similarity threshold is inclusive. Texts
    that are null or contain no words have no shingles or links. Rows with a null id have no links and a null
    component. Duplicate rows count as copies of each other. Other columns are ignored.
    """
    profile, sets = _deduplicate_sets(docs, rule, key, text)
    classes = (
        sets.drop("shingles")
        .join(_find_component_roots(sets, rule), "id", "left")
        .withColumn("root", coalesce("root", "id"))
    )
    components = classes.groupBy("root").agg(
        F.min("first_id").alias("least"), F.sum("n_copies").alias("n_rows")
    )
    return _join_classes_to_rows(
        profile, skew_join(classes, components, ["root"])
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "coalesce(n_rows, 1) AS component_size",
    )


def count_jaccard_links(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the number of linked rows (``n_links``) for each input row.

    Edge cases are handled as in ``find_jaccard_components``. Counting requires finding every link, so the work (but
    not the output) is quadratic in the size of a cluster of distinct near-duplicates.
    """
    profile, sets = _deduplicate_sets(docs, rule, key, text)
    homes = _assign_home_shards(sets, rule)
    counts = (
        _build_forests(sets, homes, _plan_all_shard_probes(homes), rule)
        .groupBy("id")
        .agg(F.sum("n_links").alias("n_others"))
    )
    rows = _join_classes_to_rows(
        profile, sets.drop("shingles").join(counts, "id", "left")
    )
    return rows.selectExpr(
        "doc_id", "zeroifnull(n_copies - 1) + zeroifnull(n_others) AS n_links"
    )


def find_jaccard_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``other_id`` and ``similarity`` for each linked pair of distinct shingle sets.

    Each set is identified by its minimum document id. Edge cases are handled as in ``find_jaccard_components``, but
    here the output is quadratic in the size of a near-duplicate cluster.
    """

    def search(shard_sets: pa.Table, queries: pa.Table) -> pa.Table:
        shard_sets = _sort_by_family(shard_sets)
        query_ids = queries["first_id"].to_numpy()
        doc_ids = shard_sets["first_id"].to_numpy()
        pairs = [
            pa.table(
                {
                    "one": np.full(len(matches), query_ids[row]),
                    "other": doc_ids[matches],
                    "similarity": scores,
                }
            )
            for row, matches, scores in _find_links(shard_sets, queries, rule.percent)
        ]
        return pa.concat_tables(pairs) if pairs else pa.table({})

    _, sets = _deduplicate_sets(docs, rule, key, text)
    homes = _assign_home_shards(sets, rule)
    tiles = _tiles(sets, homes, _plan_all_shard_probes(homes), rule)
    pairs = tiles.applyInArrow(search, "one long, other long, similarity double")
    return pairs.selectExpr(
        "least(one, other) AS doc_id", "greatest(one, other) AS other_id", "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping all unlinked rows and one row with the minimum id from each cluster.

    Retained rows are unchanged. Rows are identified by id, so if several share a linked id, at most one is kept.
    """
    clustered = (
        find_jaccard_components(docs, rule, key, text)
        .where("component_size > 1")
        .groupBy(col("doc_id").alias(key))
    )
    clustered = clustered.agg(
        expr("bool_or(doc_id = component_id) AS _is_least"), count("*").alias("_n_rows")
    )
    duplicates = narrow_table(
        clustered.where("NOT _is_least OR _n_rows > 1"), "duplicates"
    )
    deduped = join_narrow_table(docs, duplicates.select(key), [key], "anti")
    repeated_ids = duplicates.where("_is_least").select(key)
    return (
        deduped
        if repeated_ids.isEmpty()
        else deduped.union(
            join_narrow_table(docs, repeated_ids, [key], "semi").dropDuplicates([key])
        )
    )
