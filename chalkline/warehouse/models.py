"""The eleven warehouse models and their dependencies."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chalkline import rules
from chalkline.operators.buckets import Buckets, plan_buckets
from chalkline.session import map_in_parallel, scratch_table
from chalkline.sources.tables import ParquetSources
from chalkline.warehouse import marts, reports, staging, summaries

FACT = "fct_assessment_results"


class Model(NamedTuple):
    """A model whose ``derive`` takes ``parents`` in order and ``settings`` (``Warehouse`` attributes) as keywords."""

    derive: Callable[..., DataFrame]
    parents: tuple[str, ...]
    settings: tuple[str, ...] = ()


_STAR_TABLES = (FACT, "dim_student", "dim_school")

MODELS = {
    "stg_students": Model(staging.stage_students, ("students",)),
    "stg_schools": Model(staging.stage_schools, ("schools",)),
    "stg_assessments": Model(
        staging.stage_assessments,
        ("assessment_results", "benchmark_windows", "subjects"),
        ("school_year",),
    ),
    "dim_student": Model(marts.student_dimension, ("stg_students",)),
    "dim_school": Model(marts.school_dimension, ("stg_schools",)),
    "dim_subject": Model(marts.subject_dimension, ("stg_assessments",)),
    "dim_window": Model(marts.window_dimension, ("stg_assessments",)),
    FACT: Model(marts.result_fact, ("stg_assessments", "dim_student")),
    "rpt_proficiency_trends": Model(
        reports.proficiency_trends,
        (*_STAR_TABLES, "dim_window"),
        ("half_even", "buckets", "tallies"),
    ),
    "rpt_student_growth": Model(
        reports.student_growth, _STAR_TABLES, ("cuts", "period", "buckets")
    ),
    "rpt_at_risk_cohorts": Model(
        reports.at_risk_roster, _STAR_TABLES, ("cuts", "points", "period", "buckets")
    ),
}

VIEWS = ("stg_students", "stg_schools", "stg_assessments")

# Materialized tables in build order. Tables in the same layer don't depend on each other.
MART_LAYERS = (("dim_student", "dim_school", "dim_subject", "dim_window"), (FACT,))
REPORT_LAYERS = (
    ("rpt_proficiency_trends", "rpt_student_growth", "rpt_at_risk_cohorts"),
)
LAYERS = MART_LAYERS + REPORT_LAYERS
TABLES = tuple(name for layer in LAYERS for name in layer)
PARTITION_COLUMNS = {FACT: ("school_year", "window_id")}
STUDENT_BUCKETED_TABLES = ("dim_student", FACT)


class Warehouse:
    """One school year's sources and models, accessible by name.

    Models are derived lazily from their parents. After materializing a model, a job assigns the stored table to
    the model's name so that downstream models read from it.
    """

    def __init__(
        self,
        sources: Mapping[str, DataFrame],
        school_year: str = rules.SCHOOL_YEAR,
        cuts: rules.GrowthCutoffs = rules.GrowthCutoffs(),
        points: rules.PriorityPoints = rules.PriorityPoints(),
        half_even: bool = False,
        period: rules.GrowthPeriod = rules.GrowthPeriod(),
    ):
        self.school_year = school_year
        self.period = period
        self.cuts = cuts
        self.points = points
        self.half_even = half_even
        self._sources = sources
        self._stored: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._bucketed: dict[str, DataFrame] = {}
        self._buckets: Buckets | None = None
        self._tallied_by: tuple[str, ...] | None = None
        self.tallies: DataFrame | None = None

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, data_dir: str, school_year: str = rules.SCHOOL_YEAR
    ) -> "Warehouse":
        return cls(ParquetSources(spark, data_dir), school_year)

    @property
    def settings(self) -> tuple:
        """All model inputs other than the sources, in constructor argument order."""
        return self.school_year, self.cuts, self.points, self.half_even, self.period

    def with_sources(self, **overrides: DataFrame) -> "Warehouse":
        """Return a new warehouse with the same settings and the given sources replaced."""
        return Warehouse({**self._sources, **overrides}, *self.settings)

    @property
    def spark(self) -> SparkSession:
        return self["assessment_results"].sparkSession

    @property
    def buckets(self) -> Buckets | None:
        """The bucketing shared by the student dimension and the fact table, or ``None`` until both are bucketed."""
        return self._buckets if FACT in self._bucketed else None

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        self._stored[name] = rows
        self._derived = {
            view: df for view, df in self._derived.items() if view in VIEWS
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in MODELS:
            return self._sources[name]
        if name in self._stored:
            return self._stored[name]
        if name not in self._derived:
            derive, parents, settings = MODELS[name]
            kwargs = {setting: getattr(self, setting) for setting in settings}
            self._derived[name] = derive(*map(self._cheapest, parents), **kwargs)
        return self._derived[name]

    def keep_by_student(self, *names: str) -> None:
        """Bucket the named models listed in ``STUDENT_BUCKETED_TABLES`` so reports can join them without a shuffle.

        The fact table reuses the dimension's bucketing. If the sources are skewed on one student ID, bucketing is
        skipped and the reports handle the skew.
        """
        for name in STUDENT_BUCKETED_TABLES:
            if name not in names or name in self._stored:
                continue
            if name != FACT:
                self._buckets = plan_buckets(
                    "student_id", self["students"], self["assessment_results"]
                )
            if buckets := self._buckets:
                staged, *dims = map(self._cheapest, MODELS[name].parents)
                df = MODELS[name].derive(
                    buckets.deal(staged),
                    *dims,
                    **({"buckets": buckets} if dims else {}),
                )
                self[name] = self._bucketed[name] = buckets.keep(df, name)

    def compute_once(self, *names: str) -> None:
        """Materialize mutually independent models as scratch tables for a run that reads them repeatedly."""
        unbucketed = [name for name in names if name not in self._bucketed]
        tables = map_in_parallel(
            self.spark,
            lambda name: scratch_table(self[name], name, dense=True),
            unbucketed,
        )
        for name, df in tables.items():
            self[name] = df

    def tally_once(self, *by: str) -> None:
        """Materialize ``result_tallies`` so the proficiency report can reuse the aggregates.

        ``by`` must include the report's key and ``window_id``.
        """
        self.tallies, self._tallied_by = (
            scratch_table(self.result_tallies(*by), "tallies", dense=True),
            by,
        )

    def _cheapest(self, name: str) -> DataFrame:
        """Return the cheapest input for ``name``, preferring its bucketed table.

        Reports only need raw columns from the fact table and window dimension, so the raw tables are used until
        those models are materialized.
        """
        if name in self._bucketed:
            return self._bucketed[name]
        if name == FACT and name not in self._stored:
            return staging.filter_school_year(
                self["assessment_results"], self.school_year
            )
        if name == "dim_window" and name not in self._stored:
            return self["benchmark_windows"]
        return self[name]

    def star(self) -> list[DataFrame]:
        """Return the year's results (raw or from the fact table) and the student and school dimensions."""
        return [self._cheapest(name) for name in _STAR_TABLES]

    def wide_fact(self) -> DataFrame:
        return marts.wide_fact(*self.star(), self._cheapest("dim_window"))

    def school_tallies(self, *by: str) -> DataFrame:
        return marts.school_tallies(
            *self.star(), self._cheapest("dim_window"), by, self.buckets
        )

    def result_tallies(self, *by: str) -> DataFrame:
        if by == self._tallied_by:
            return self.tallies
        results, dim_student, _ = self.star()
        return marts.result_tallies(
            results, dim_student, self._cheapest("dim_window"), by, self.buckets
        )

    def growth_tallies(self) -> DataFrame:
        if "rpt_student_growth" in self._stored:
            return summaries.aggregate_growth_report(self["rpt_student_growth"])
        return summaries.growth_tallies(*self.star(), self.cuts, self.period)

    def urgent_rows(
        self, k: int = rules.TOP_AT_RISK, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return candidate rows from the at-risk roster that include the top ``k`` of each ``by`` group."""
        if "rpt_at_risk_cohorts" in self._stored:
            return self["rpt_at_risk_cohorts"]
        return summaries.urgent_rows(
            *self.star(), k, by, self.cuts, self.points, self.period
        )

    def most_urgent(self, k: int = rules.TOP_AT_RISK) -> DataFrame:
        return summaries.get_top_at_risk(self.urgent_rows(k), k)
