"""Data-quality checks: not-null and uniqueness assertions reported as rows.

Each relation's not-null checks run as one aggregation pass; a uniqueness check groups
the column once. The report has one row per check: (relation, column, check, failures,
passed).
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.schemas import QUALITY_REPORT

# The project's checks: relation -> (not-null columns, unique columns).
CHECKS = {
    "flight_searches": (["search_id", "origin", "destination", "departure_date", "run_date",
                         "raw_payload"], ["search_id"]),
    "stg_flights": (["search_id", "origin", "destination", "departure_date", "airline",
                     "price_usd"], []),
    "cheapest_routes": (["origin", "destination", "departure_date", "price_usd",
                         "price_rank"], []),
    "price_trends": (["origin", "destination", "departure_date", "run_date",
                      "avg_price_usd"], []),
}


def check_not_null(df: DataFrame, relation: str, columns) -> DataFrame:
    """Rows with a NULL, per column, in a single pass over the relation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column", "failures").select(
        F.lit(relation).alias("relation"), "column", F.lit("not_null").alias("check"),
        "failures")


def check_unique(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                .where(F.col("count") > 1))
    return repeated.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(relation).alias("relation"), F.lit(column).alias("column"),
        F.lit("unique").alias("check"), "failures")


def quality_report(relations: dict, checks: dict = None) -> DataFrame:
    """Run every check over the given relations (name -> DataFrame)."""
    checks = CHECKS if checks is None else checks
    parts = []
    for name, (not_null, unique) in checks.items():
        df = relations[name]
        if not_null:
            parts.append(check_not_null(df, name, not_null))
        parts.extend(check_unique(df, name, c) for c in unique)
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0).select(
        *[f.name for f in QUALITY_REPORT.fields])


class QualityCheckFailed(RuntimeError):
    """Raised after the report is written when any check failed."""

    def __init__(self, failed):
        super().__init__(f"{len(failed)} data-quality checks failed: "
                         + ", ".join(f"{r}.{c} {k}" for r, c, k in failed))
        self.failed = failed


def raise_on_failures(report: DataFrame) -> None:
    """Raise :class:`QualityCheckFailed` listing the failed checks (a small collect:
    one row per check)."""
    failed = [(r["relation"], r["column"], r["check"])
              for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise QualityCheckFailed(failed)
