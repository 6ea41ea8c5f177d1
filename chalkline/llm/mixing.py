"""Mix sources to target weights using pivotal sampling (Deville and Tille, 1998), with built-in functions only.

A source upsampled to 2.3 times its size gets two copies of each document, plus a third with probability 0.3. Sampling
those extra copies independently would only hit the target in expectation. Instead, each step randomly transfers
inclusion probability between two undecided documents, preserving their expected word count, until one reaches 0 or 1.
The other is paired with the next document. Each leaf of a few hundred documents reduces to one undecided residual, and
the residuals are merged by tree aggregation. The root's residual is rounded to the nearer of 0 and 1, so a source
misses its target by at most half a document. Larger sources increase the tree depth, not the task size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from chalkline.llm.frames import join_narrow_table, let, narrow_table, uniform
from chalkline.operators.combine import skew_join, union_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
RESIDUAL_SCHEMA = "struct<unit: long, size: long, mass: double>"


@dataclass(frozen=True)
class Mixture:
    """Configuration for allocating a word budget, equal to the corpus size, across sources.

    ``weights`` is either a mapping by source (unlisted sources get 0) or a sequence assigned round-robin to the sources
    in code point order, nulls last. Each source is capped at ``max_epochs`` repetitions, and its excess budget is
    redistributed to the others by weight. ``fan_in`` is the mean number of documents or residuals per tree node.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: int = 3
    seed: int = 0
    fan_in: int = 256


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Add each source's zero-based sort index as ``place``. Only the per-partition counts go through a single task."""
    sorted_sources = sources.orderBy(asc_nulls_last("source")).withColumn(
        "part", spark_partition_id()
    )
    sorted_sources = narrow_table(sorted_sources, "sources")
    partition_offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets = (
        sorted_sources.groupBy("part")
        .count()
        .select("part", partition_offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("part").orderBy(asc_nulls_last("source"))
    )
    return sorted_sources.join(offsets, "part").withColumn(
        "place", col("earlier") + row_number - 1
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    weight_col = get(
        lit([float(weight) for weight in weights]),
        (col("place") % len(weights)).cast("int"),
    )
    return _with_source_index(sources).select(
        *sources.columns, weight_col.alias("weight")
    )


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    sources = narrow_table(_with_weights(sources, mixture.weights), "sources")
    size = col("source_size")
    weight = col("weight")
    capacity, level = mixture.max_epochs * size, 0.0
    while True:
        is_capped = weight * level >= capacity
        remaining_budget = F.sum(size) - F.sum(when(is_capped, capacity).otherwise(0))
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-12):
            return sources.withColumn("target", least(weight * level, capacity))
        level = next_level


def _pivotal_step(state: Column, newcomer: Column) -> Column:
    """Apply one pivotal step. Mass is measured in words; the chosen unit takes the combined mass, up to its size."""
    current = state["residual"]
    mass = current["mass"] + newcomer["mass"]
    max_mass = least(current["size"], mass)
    min_mass = mass - least(newcomer["size"], mass)
    current_gains = (
        uniform(current["unit"], newcomer["unit"]) * (max_mass - min_mass)
        < current["mass"] - min_mass
    )

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        if_saturated = struct(
            donor.withField("mass", mass - recipient["size"]).alias("residual"),
            concat(state["winners"], array(recipient["unit"])).alias("winners"),
        )
        if_unsaturated = struct(
            recipient.withField("mass", mass).alias("residual"),
            state["winners"].alias("winners"),
        )
        return when(mass >= recipient["size"], if_saturated).otherwise(if_unsaturated)

    return let(
        when(current_gains, array(current, newcomer)).otherwise(
            array(newcomer, current)
        ),
        transfer_mass,
    )


def _run_pivotal_sampling(
    residuals: DataFrame, n_leaves: int, fan_in: int
) -> DataFrame:
    """Return the ``unit`` of each selected row. Input rows have a ``source``, a leaf ``node`` and a ``residual``."""

    def reduce_node(candidates: Column) -> Column:
        initial_state = struct(
            candidates[0].alias("residual"),
            array().cast("array<long>").alias("winners"),
        )
        return aggregate(
            F.slice(candidates, 2, F.size(candidates)), initial_state, _pivotal_step
        )

    levels, width = [], n_leaves
    while True:
        nodes = residuals.groupBy("source", "node").agg(
            sort_array(collect_list("residual")).alias("entrants")
        )
        reduced = nodes.select(
            "source", "node", inline(array(reduce_node(col("entrants"))))
        )
        levels.append(narrow_table(reduced, "level"))
        if width <= 1:
            break
        residuals = levels[-1].withColumn("node", floor(col("node") / fan_in))
        width = -(-width // fan_in)
    selected_roots = (
        levels[-1].filter("2 * residual.mass >= residual.size").select("residual.unit")
    )
    return union_all(
        [
            selected_roots,
            *(level.select(explode("winners").alias("unit")) for level in levels),
        ]
    )


def _sampling_unit(mixture: Mixture, key: str, source: str, text: str) -> Column:
    """Return the sampling unit id, a seeded hash shared by a row and its exact duplicates."""
    return xxhash64(lit(mixture.seed), isnull(source), source, key, isnull(text), text)


def _compute_copy_counts(
    docs: DataFrame, mixture: Mixture, key: str, source: str, text: str
) -> DataFrame:
    doc_sizes = docs.select(
        col(key).alias("doc_id"),
        col(source).alias("source"),
        zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long").alias("size"),
        _sampling_unit(mixture, key, source, text).alias("unit"),
    )
    doc_sizes = narrow_table(doc_sizes, "sizes")
    n_leaves = ceil(count("*") / mixture.fan_in).alias("n_leaves")
    sources = _with_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"), n_leaves),
        mixture,
    )
    sources = sources.withColumn(
        "epochs", zeroifnull(try_divide("target", "source_size"))
    )
    doc_sizes = skew_join(doc_sizes, sources, ["source"], nulls_match=True)

    fractional = doc_sizes.filter("size > 0 AND epochs % 1 > 0")
    units = fractional.groupBy("source", "unit", "epochs", "n_leaves").agg(
        F.sum("size").alias("size")
    )
    residual = struct("unit", "size", col("epochs") % 1 * col("size")).cast(
        RESIDUAL_SCHEMA
    )
    residuals = units.select(
        "source", pmod("unit", "n_leaves").alias("node"), residual.alias("residual")
    )
    selected_units = _run_pivotal_sampling(
        residuals, sources.agg(F.max("n_leaves")).first()[0] or 1, mixture.fan_in
    )
    # Selected units grow with the corpus, but Spark would broadcast them based on its pre-explode size estimate.
    joined = skew_join(
        doc_sizes,
        selected_units.withColumn("extra", lit(1)).hint("merge"),
        ["unit"],
        "left",
    )
    return joined.withColumn(
        "n_copies", (floor("epochs") + zeroifnull("extra")).cast("int")
    )


def build_mixing_plan(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``n_copies``.

    Sizes are in words. Null is treated as a separate source. Null or empty text has size 0 and is never sampled for an
    extra copy. Exact duplicates share one sampling decision. The result depends on the rows and the seed, not on row
    order or partitioning. Other columns are ignored.
    """
    plan = _compute_copy_counts(docs, mixture, key, source, text)
    return plan.select("doc_id", "source", "size", "source_size", "target", "n_copies")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, according to its ``n_copies`` in ``build_mixing_plan``."""
    unit_col, n_copies_col = (
        name + "_" * max(map(len, docs.columns)) for name in ("unit", "n_copies")
    )
    copy_counts = (
        _compute_copy_counts(docs, mixture, key, source, text)
        .filter("n_copies > 0")
        .select("unit", "n_copies")
        .distinct()
    )
    copy_counts = narrow_table(copy_counts.toDF(unit_col, n_copies_col), "copies")
    sampled = join_narrow_table(
        docs.withColumn(unit_col, _sampling_unit(mixture, key, source, text)),
        copy_counts,
        [unit_col],
    )
    return sampled.withColumn(
        unit_col, explode(array_repeat(unit_col, col(n_copies_col)))
    ).drop(unit_col, n_copies_col)
