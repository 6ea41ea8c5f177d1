"""Data quality check definitions and batch evaluation with a single scan of each table."""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, isnotnull, lit, when, zeroifnull

from chalkline.operators.combine import create_literal_df, union_all
from chalkline.sources.files import FileSystem

# Optional columns of a DataFrame that backs logical tables: the row weight and the subset flag (see ``ColumnSource``).
N_ROWS, IN_SUBSET = "_n_rows", "_is_in_subset"

# Aggregation sizing: Arrow batches per chunk before the shuffle, and input file bytes per task after it.
BATCHES_AT_ONCE, BYTES_PER_TASK = 50, 8 * 2**20


class Tables(Protocol):
    def __getitem__(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class Check:
    """A data quality rule for a table column. Create one with the factory functions below."""

    kind: str
    table: str
    column: str
    allowed: tuple = ()
    parent: str | None = None
    parent_column: str | None = None

    def __str__(self) -> str:
        return f"{self.kind}({self.table}.{self.column})"

    @property
    def compares_rows(self) -> bool:
        return self.kind in ("unique", "relationships")

    def offends(self, nulls_fail: bool = False) -> Column:
        """Return a predicate matching rows that violate this check. Supports row-level checks only."""
        value = col(self.column)
        if self.kind == "not_null":
            return value.isNull()
        is_valid = {"accepted_values": value.isin, "accepted_range": value.between}[
            self.kind
        ](*self.allowed)
        return value.isNull() | ~is_valid if nulls_fail else ~is_valid


def unique(table: str, column: str) -> Check:
    return Check("unique", table, column)


def not_null(table: str, column: str) -> Check:
    return Check("not_null", table, column)


def accepted_values(table: str, column: str, values: Iterable) -> Check:
    return Check("accepted_values", table, column, tuple(values))


def accepted_range(table: str, column: str, bounds: tuple[float, float]) -> Check:
    """Create a range check with inclusive bounds."""
    return Check("accepted_range", table, column, bounds)


def relationships(
    table: str, column: str, parent: str, parent_column: str | None = None
) -> Check:
    """Create a referential integrity check against ``parent``. ``parent_column`` defaults to ``column``."""
    return Check(
        "relationships",
        table,
        column,
        parent=parent,
        parent_column=parent_column or column,
    )


class ChecksFailedError(RuntimeError):
    def __init__(self, outcome: "Outcome"):
        failures = (
            f"{check}: {outcome.violations[check]}" for check in outcome.failed()
        )
        super().__init__(
            "Data checks failed, with these numbers of violations: "
            + "; ".join(failures)
        )
        self.outcome = outcome


class Outcome(NamedTuple):
    """Violation counts per check (duplicated values for ``unique``, rows otherwise) and row counts per table."""

    violations: dict[Check, int]
    n_rows: dict[str, int]

    def failed(self, allowed_pct: float = 0) -> list[Check]:
        """Return the checks whose violation count exceeds ``allowed_pct`` percent of their table's row count."""
        return [
            check
            for check, count in self.violations.items()
            if 100 * count > allowed_pct * self.n_rows[check.table]
        ]

    def require_passed(self) -> None:
        if self.failed():
            raise ChecksFailedError(self)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(
            spark,
            [
                (check.kind, check.table, check.column, n, n == 0)
                for check, n in self.violations.items()
            ],
            "check_name string, table_name string, column_name string, n_violations bigint, passed boolean",
        )


class ColumnSource(NamedTuple):
    """The DataFrame that provides a table's column, restricted to rows flagged ``IN_SUBSET`` if ``is_subset``."""

    frame: str
    is_subset: bool = False


def _partial_counts(
    rows: DataFrame, specs: Sequence[tuple[int, Column, str | None, bool]]
) -> DataFrame:
    """Pre-aggregate row counts by counter and key, one chunk at a time. Parent rows mark their key as present.

    Spark's built-in partial aggregation would buffer every id a task reads, with no benefit when ids are unique.
    """
    weight = (col(N_ROWS) if N_ROWS in rows.columns else lit(1)).cast("bigint")
    in_subset = col(IN_SUBSET) if IN_SUBSET in rows.columns else lit(False)
    columns = {"n": weight, "n_in_subset": when(in_subset, weight)}
    columns |= {f"key_{key}": col(key).cast("string") for _, _, key, _ in specs if key}
    columns |= {
        f"applies_{i}": condition for i, (_, condition, _, _) in enumerate(specs)
    }
    targets = [(counter_id, key, is_parent) for counter_id, _, key, is_parent in specs]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, BATCHES_AT_ONCE)):
            for i, (counter_id, key, is_parent) in enumerate(targets):
                keys = chunk[f"key_{key}"] if key else pa.nulls(len(chunk), pa.string())
                matched = (
                    chunk.select(["n", "n_in_subset"])
                    .append_column("key", keys)
                    .filter(chunk[f"applies_{i}"])
                )
                sums = matched.group_by("key", use_threads=False).aggregate(
                    [("n", "sum"), ("n_in_subset", "sum")]
                )
                counts = {
                    "key": sums["key"],
                    "n": sums["n_sum"],
                    "n_in_subset": sums["n_in_subset_sum"],
                }
                labels = {
                    "counter": pa.repeat(counter_id, len(sums)),
                    "vouches": pa.repeat(is_parent, len(sums)),
                }
                yield from pa.table(counts | labels).to_batches(10_000)

    df = rows.select(*(column.alias(name) for name, column in columns.items()))
    return df.mapInArrow(
        aggregate_batches,
        "key string, n bigint, n_in_subset bigint, counter bigint, vouches boolean",
    )


def _estimate_num_partitions(dfs: Sequence[DataFrame]) -> int:
    """Estimate the shuffle partition count from the size of the input files.

    Keys compress so well that a shuffle partition of the usual size would hold millions of them.
    """
    spark = dfs[0].sparkSession
    n_bytes = sum(
        map(FileSystem(spark).estimated_size, (df.inputFiles() for df in dfs))
    )
    n_tasks = math.ceil(n_bytes / BYTES_PER_TASK) or int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def evaluate_checks(
    tables: Tables,
    checks: Sequence[Check],
    nulls_fail: bool = False,
    also_count: Collection[str] = (),
    origin: Callable[
        [str, str | None], ColumnSource
    ] = lambda table, column: ColumnSource(table),
) -> Outcome:
    """Evaluate all ``checks`` in one job, also counting the rows of the checked tables and those in ``also_count``.

    By default, nulls violate only ``not_null``. With ``nulls_fail``, they also violate the accepted value, range
    and relationship checks, and ``unique`` treats null as a regular value.

    Each row emits entries for the checks that apply to it, which are then aggregated by check and key.
    Foreign keys are therefore matched by aggregation instead of a join: no parent table is broadcast, and
    hot keys are pre-aggregated within each task before the shuffle. Only two totals per check and table are
    collected to the driver. Checks on columns with the same ``origin`` share one scan and one entry.
    """
    counter_ids, specs = {}, defaultdict(list)

    def register_counter(table: str, check: Check | None = None) -> tuple[int, bool]:
        source, is_subset = origin(table, check.column if check else None)
        counter_key = replace(check, table=source) if check else source
        if counter_key not in counter_ids:
            counter_id = counter_ids[counter_key] = len(counter_ids)
            if check is None or not check.compares_rows:
                specs[source].append(
                    (
                        counter_id,
                        check.offends(nulls_fail) if check else lit(True),
                        None,
                        False,
                    )
                )
            else:
                specs[source].append(
                    (
                        counter_id,
                        isnotnull(check.column) | lit(nulls_fail),
                        check.column,
                        False,
                    )
                )
                if check.parent:
                    parent = origin(check.parent, check.parent_column).frame
                    specs[parent].append(
                        (
                            counter_id,
                            isnotnull(check.parent_column),
                            check.parent_column,
                            True,
                        )
                    )
        return counter_ids[counter_key], is_subset

    by_check = {check: register_counter(check.table, check) for check in checks}
    by_table = {
        name: register_counter(name)
        for name in [*(check.table for check in checks), *also_count]
    }
    is_unique_check = col("counter").isin(
        [i for check, (i, _) in by_check.items() if check.kind == "unique"]
    )

    def compute_total(n: Column) -> Column:
        return zeroifnull(
            F.sum(
                when(is_unique_check, (n > 1).cast("bigint")).when(
                    ~col("has_parent"), n
                )
            )
        )

    totals = defaultdict(lambda: (0, 0))
    totals |= (
        union_all(
            _partial_counts(tables[source], source_specs)
            for source, source_specs in specs.items()
        )
        .repartition(
            _estimate_num_partitions([tables[source] for source in specs]),
            "counter",
            "key",
        )
        .groupBy("counter", "key")
        .agg(
            F.sum("n").alias("n"),
            F.sum("n_in_subset").alias("n_in_subset"),
            bool_or("vouches").alias("has_parent"),
        )
        .groupBy("counter")
        .agg(array(compute_total(col("n")), compute_total(col("n_in_subset"))))
        .collect()
    )
    return Outcome(
        *(
            {key: totals[i][subset] for key, (i, subset) in refs.items()}
            for refs in (by_check, by_table)
        )
    )
