"""What a lender's decisions lead to: losses by risk grade, and outcomes by group of applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.bands import TILES, band_boundaries
from riskframe.operators.rollups import LABEL

CENTS = "decimal(28,2)"


def grade_losses(scored: DataFrame, grades: int = TILES) -> DataFrame:
    """Observed defaults and lost credit per risk grade, and for lending down to each grade.

    ``scored`` has target, probability and amt_credit. Grades hold about equally many applicants; equal probabilities
    share one, so there may be fewer grades, or unequal ones. Credit is added up in exact cents.
    """
    ends = band_boundaries(scored, ["probability"], grades)["probability"]
    grade = sum(((F.col("probability") > end).cast("int") for end in ends), F.lit(1))
    credit, default = F.col("amt_credit").cast(CENTS), F.col(LABEL) == 1
    totals = scored.groupBy(grade.alias("grade")).agg(
        F.count("*").alias("n_applicants"), F.count_if(default).alias("n_defaults"), F.avg("probability").alias("mean_probability"),
        F.sum(credit).alias("credit"), F.coalesce(F.sum(F.when(default, credit)), F.lit(0).cast(CENTS)).alias("credit_defaulted"))
    every = Window.partitionBy(F.lit(0))  # one row per grade
    safer = every.orderBy("grade").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def approved(part: str, whole: str) -> Column:
        return F.try_divide(F.sum(part).over(safer).cast("double"), F.sum(whole).over(safer).cast("double"))

    return totals.select(
        "grade", "n_applicants", "n_defaults", "mean_probability", (F.col("n_defaults") / F.col("n_applicants")).alias("default_rate"),
        F.col("credit").cast("double").alias("credit"), F.col("credit_defaulted").cast("double").alias("credit_defaulted"),
        (F.sum("n_applicants").over(safer) / F.sum("n_applicants").over(every)).alias("approved_share"),
        approved("n_defaults", "n_applicants").alias("approved_default_rate"), approved("credit_defaulted", "credit").alias("approved_loss_rate"))


def outcomes_by_group(decided: DataFrame, attributes: dict[str, Column]) -> DataFrame:
    """How often each group of applicants is declined, wrongly declined, and caught when it defaults.

    ``decided`` has target and decision (1: declined); ``attributes`` gives every applicant's level of each attribute.
    ``approval_ratio`` compares a group's approvals with those of the attribute's most approved group. A rate without
    applicants to take it from is NULL.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), level.cast("string").alias("level")) for name, level in attributes.items()]))
    declined, default = F.col("decision") == 1, F.col(LABEL) == 1
    counts = decided.select(levels.alias("g"), declined.alias("declined"), default.alias("default")).groupBy("g.attribute", "g.level").agg(
        F.count("*").alias("n_applicants"), F.count_if("default").alias("n_defaults"),
        F.count_if("declined").alias("declined"), F.count_if(F.col("declined") & F.col("default")).alias("caught"))
    approved = 1 - F.col("declined") / F.col("n_applicants")
    return counts.select(
        "attribute", "level", "n_applicants", "n_defaults", (F.col("n_defaults") / F.col("n_applicants")).alias("default_rate"),
        (F.col("declined") / F.col("n_applicants")).alias("declined_rate"),
        F.try_divide(F.col("declined") - F.col("caught"), F.col("n_applicants") - F.col("n_defaults")).alias("good_declined_rate"),
        F.try_divide("caught", "n_defaults").alias("defaults_caught_rate"),
        F.try_divide(approved, F.max(approved).over(Window.partitionBy("attribute"))).alias("approval_ratio"))
