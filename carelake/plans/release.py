"""Member data for release, coarsened until nobody stands out in a small group.

Attributes are dropped step by step, and only for members whose group is still
too small. All steps are decided on the counts of attribute combinations; members
are read twice and meet only the step of their combination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.plans.marts import member_dimension
from carelake.schemas import FLAG_COLUMNS
from carelake.session import cut_lineage, output_path, write_table
from carelake.sources.raw import data_key

ATTRIBUTES = ("birth_decade", "sex", "race_cd", "state_cd")
#: How many of the attributes each step keeps.
STEPS = (4, 3, 2, 0)


def release_steps(members: DataFrame, k: int) -> DataFrame:
    """Each combination of ``ATTRIBUTES`` with the step that releases its members; NULL if none does."""
    cells = (members.groupBy(*ATTRIBUTES).agg(F.count(F.lit(1)).alias("members"))
             .withColumn("release_step", F.lit(None).cast("int")))
    for step, kept in enumerate(STEPS, 1):
        waiting = F.when(F.col("release_step").isNull(), F.col("members"))
        group = Window.partitionBy(*(ATTRIBUTES[:kept] or [F.lit(0)]))
        cells = cells.withColumn("release_step", F.coalesce("release_step", F.when(
            F.sum(waiting).over(group) >= k, step)))
    return cells


def release_members(members: DataFrame, k: int = 11) -> tuple[DataFrame, DataFrame]:
    """The released rows, and one row with the number of members ``withheld``.

    Every combination of the four attributes occurs at least ``k`` times. Rows
    are sorted by their own values, so their order tells nothing about ids.
    """
    people = members.withColumn("birth_decade", (F.floor(F.year("birth_date") / 10) * 10).cast("int"))
    steps = cut_lineage(release_steps(people, k))
    withheld = steps.agg(F.coalesce(F.sum(F.when(F.col("release_step").isNull(), F.col("members"))), F.lit(0))
                         .alias("withheld"))
    same = [people[c].eqNullSafe(steps[c]) for c in ATTRIBUTES]
    kept = F.element_at(F.array(*map(F.lit, STEPS)), F.col("release_step"))
    released = people.join(steps.where(F.col("release_step").isNotNull()), same).select(
        "release_step", *(F.when(kept > i, people[c]).alias(c) for i, c in enumerate(ATTRIBUTES)), *FLAG_COLUMNS)
    return released.sortWithinPartitions(*released.columns), withheld


def deidentified_member_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the release and, beside it, the number of members withheld."""
    released, withheld = release_members(member_dimension(spark, data_dir))
    folder = output_path(spark, "member_release", data_key(data_dir))
    write_table(withheld, f"{folder}/withheld")
    return write_table(released, f"{folder}/members")
