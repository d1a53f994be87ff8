"""Build the enriched customer table and validate a stored one against the same rules."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tidemark.config import DEFAULT_SOURCE_SYSTEM
from tidemark.functions.enrichment import (
    REVENUE_TIERS,
    revenue_per_employee,
    region_code,
    revenue_tier,
    uppercase_name,
)

ENRICHMENT_RULES = (
    "company_name_upper",
    "region_code",
    "revenue_tier",
    "revenue_per_employee",
    "source_system",
    "ingested_at",
)


def enrich_customers(
    customers_df: DataFrame, tiers: Mapping[str, int] = REVENUE_TIERS
) -> DataFrame:
    """Enrich typed customer rows with an uppercase name, region code, revenue tier and revenue per employee."""
    return customers_df.selectExpr(
        "customer_id",
        "company_name",
        f"{uppercase_name('company_name')} AS company_name_upper",
        "industry",
        "annual_revenue",
        "employee_count",
        "region",
        f"{region_code('region')} AS region_code",
        f"{revenue_tier('annual_revenue', tiers)} AS revenue_tier",
        f"{revenue_per_employee('CAST(annual_revenue AS DOUBLE)', 'employee_count')} AS revenue_per_employee",
        "source_system",
        "ingested_at",
    )


def _evaluate_rules(source_system: str, tiers: Mapping[str, int]) -> Column:
    """Build an array of rule results: null on success, else the rule name and expected and actual values as strings."""
    ratio_expr = revenue_per_employee("annual_revenue", "employee_count")
    expected = {
        "company_name_upper": expr(uppercase_name("company_name")),
        "region_code": expr(region_code("region")),
        "revenue_tier": expr(revenue_tier("annual_revenue", tiers)),
        "revenue_per_employee": expr(f"CAST({ratio_expr} AS DECIMAL(38, 2))"),
        "source_system": lit(source_system),
        "ingested_at": lit(None),
    }
    pass_conditions = {
        rule: col(rule).eqNullSafe(value) for rule, value in expected.items()
    } | {
        "revenue_per_employee": expr(
            f"abs(coalesce(revenue_per_employee, 0) - {ratio_expr}) <= 0.01"
        ),
        "ingested_at": col("ingested_at").isNotNull(),
    }

    def evaluate_rule(rule: str) -> Column:
        values = expected[rule].cast("string").alias("expected"), col(rule).cast(
            "string"
        ).alias("actual")
        return when(pass_conditions[rule], None).otherwise(
            struct(lit(rule).alias("rule_name"), *values)
        )

    return array(*map(evaluate_rule, ENRICHMENT_RULES))


def find_enrichment_violations(
    enriched_df: DataFrame,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    tiers: Mapping[str, int] = REVENUE_TIERS,
) -> DataFrame:
    """Return one row per input row and violated rule, with the ``expected`` and ``actual`` values as strings."""
    return enriched_df.select(
        "customer_id", inline(_evaluate_rules(source_system, tiers))
    ).where("rule_name IS NOT NULL")


def with_broken_rules(
    enriched_df: DataFrame,
    source_system: str = DEFAULT_SOURCE_SYSTEM,
    tiers: Mapping[str, int] = REVENUE_TIERS,
) -> DataFrame:
    """Add ``broken_rules``: the sorted, comma-separated names of the rules that each row violates."""
    rule_names = array_sort(_evaluate_rules(source_system, tiers)["rule_name"])
    return enriched_df.withColumn("broken_rules", array_join(rule_names, ","))
