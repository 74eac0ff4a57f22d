"""Compact summaries that marts are derived from and that can be updated incrementally.

Each summary receives a change as the ``before`` and ``after`` images of the affected rows in the people table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lorehouse.functions.measures import with_measures
from lorehouse.functions.numbers import (
    EXACT_MEASURE,
    EXACT_SUM,
    exact_divide,
    round_to_two_places,
)
from lorehouse.functions.text import is_known
from lorehouse.operators.ranking import top_k, top_k_per_group, with_share_of_total
from lorehouse.plans.marts.core import (
    CHARACTER_RANKINGS,
    LIST_LENGTH,
    as_listed,
    contenders,
)
from lorehouse.schema import TableSpec, fields
from lorehouse.sources.scratch import materialize_measured


class MartSummary(ABC):
    """Interface for building a summary, updating it incrementally and deriving a mart from it."""

    spec: TableSpec

    @abstractmethod
    def build(self, people: DataFrame) -> DataFrame:
        """Build the summary from the full ``people`` table."""

    @abstractmethod
    def update(
        self, summary: DataFrame, before: DataFrame, after: DataFrame, people: DataFrame
    ) -> DataFrame:
        """Return the updated summary. ``people`` is the full table after the change; scan it only as a fallback."""

    @abstractmethod
    def mart(self, summary: DataFrame) -> DataFrame:
        """Derive the mart rows from ``summary``. The result must match a full rebuild."""


class AdditiveSummary(MartSummary):
    """A summary of additive aggregates, updated by subtracting the old rows and adding the new ones."""

    @abstractmethod
    def amounts(self, people: DataFrame) -> DataFrame:
        """Return each person's contribution to their ``spec.key`` group. The ``people`` column is the row count."""

    def build(self, people: DataFrame) -> DataFrame:
        return self._add_up(self.amounts(people))

    def update(
        self, summary: DataFrame, before: DataFrame, after: DataFrame, people: DataFrame
    ) -> DataFrame:
        retractions = self.amounts(before).withColumns(
            {name: F.negative(name) for name in self._sums}
        )
        return self._add_up(
            summary.unionByName(retractions).unionByName(self.amounts(after))
        )

    @property
    def _sums(self) -> list[str]:
        return [name for name in self.spec.columns if name not in self.spec.key]

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self._sums]
        return contributions.groupBy(*self.spec.key).agg(*sum_exprs).where("people > 0")


class GenderSummary(AdditiveSummary):
    """Aggregates by gender and height. Grouping by height lets the min and max be recomputed after a retraction."""

    spec = TableSpec(
        "state/gender_tally",
        fields(
            gender="string",
            height=EXACT_MEASURE,
            people="bigint",
            masses="bigint",
            mass_sum=EXACT_SUM,
        ),
        key=("gender", "height"),
    )

    def amounts(self, people: DataFrame) -> DataFrame:
        return with_measures(people.where("gender IS NOT NULL")).selectExpr(
            "gender",
            "height",
            "1L AS people",
            "nvl2(mass, 1L, 0L) AS masses",
            f"CAST(mass AS {EXACT_SUM}) AS mass_sum",
        )

    def mart(self, summary: DataFrame) -> DataFrame:
        height_count = F.expr("sum(people) FILTER (WHERE height IS NOT NULL)")
        return summary.groupBy("gender").agg(
            F.sum("people").alias("total_count"),
            exact_divide(F.expr("sum(height * people)"), height_count).alias(
                "avg_height"
            ),
            exact_divide(F.sum("mass_sum"), F.sum("masses")).alias("avg_mass"),
            round_to_two_places(F.min("height")).alias("min_height"),
            round_to_two_places(F.max("height")).alias("max_height"),
        )


class EyeColorSummary(AdditiveSummary):
    """Counts of people per known eye colour."""

    spec = TableSpec(
        "state/eye_color_tally",
        fields(eye_color="string", people="bigint"),
        key=("eye_color",),
    )

    def amounts(self, people: DataFrame) -> DataFrame:
        return people.where(is_known("eye_color")).selectExpr(
            "eye_color", "1L AS people"
        )

    def mart(self, summary: DataFrame) -> DataFrame:
        return with_share_of_total(
            summary.withColumnRenamed("people", "total_count"), "total_count"
        )


class TopKSummary(MartSummary):
    """The top entries of each character ranking, with extra rows buffered to replace any that drop out of the mart.

    Each stored list is an exact prefix of its ranking: every other person ranks below its last entry. The summary is
    rebuilt from the full people table only when changes leave a list too short for the mart.
    """

    spec = TableSpec(
        "state/shortlists",
        fields(
            category="string",
            rank="int",
            api_id="bigint",
            name="string",
            gender="string",
        )
        + fields(value=EXACT_MEASURE, sort_key=EXACT_MEASURE),
    )

    def __init__(self, depth: int = 100) -> None:
        self.depth = max(depth, LIST_LENGTH)

    def build(self, people: DataFrame) -> DataFrame:
        return top_k(contenders(people), CHARACTER_RANKINGS, self.depth, "api_id")

    def update(
        self, summary: DataFrame, before: DataFrame, after: DataFrame, people: DataFrame
    ) -> DataFrame:
        # The summary has at most ``depth`` rows per ranking, which bounds the size of every broadcast below.
        updated_ids = after.join(F.broadcast(summary), "api_id", "left_semi").select(
            "api_id"
        )
        candidates = (
            summary.join(F.broadcast(updated_ids), "api_id", "left_anti")
            .unionByName(self.build(after))
            .drop("rank")
        )
        cutoffs = summary.groupBy("category").agg(
            F.expr("max(struct(sort_key, api_id)) AS last_entry")
        )
        within_cutoff = candidates.join(F.broadcast(cutoffs), "category").where(
            "struct(sort_key, api_id) <= last_entry"
        )
        ranked = top_k_per_group(
            within_cutoff.drop("last_entry"), [], self.depth, "api_id"
        )
        updated_summary, metrics = materialize_measured(
            ranked, long_enough=F.count_if(F.col("rank") == LIST_LENGTH)
        )
        return (
            updated_summary
            if metrics["long_enough"] == len(CHARACTER_RANKINGS)
            else self.build(people)
        )

    def mart(self, summary: DataFrame) -> DataFrame:
        return as_listed(summary.where(F.col("rank") <= LIST_LENGTH))
