"""Test enrichment rule edge cases and the audit that detects rule violations."""

from decimal import Decimal

from tests.support import day, collect_sorted_rows
from tidemark.operators.enrich import enrich_customers, find_enrichment_violations
from tidemark.operators.schema import with_derived_columns
from tidemark.runtime import create_local_df

CUSTOMERS_SCHEMA = """customer_id INT, company_name STRING, region STRING, annual_revenue DECIMAL(15, 2), employee_count INT,
    industry STRING, source_system STRING, ingested_at TIMESTAMP_NTZ"""


def enriched(spark):
    rows = [
        (1, "Straße", "ßüd", Decimal("10000000.00"), 4),
        (2, " x", " west", Decimal("9999999.99"), 0),
        (3, "", "", Decimal("2000000.00"), -2),
        (4, None, None, None, 5),
    ]
    return enrich_customers(
        create_local_df(
            spark, [(*row, None, "SOURCE_DW", day(1)) for row in rows], CUSTOMERS_SCHEMA
        )
    )


def test_enrichment_rules_handle_edge_cases(spark):
    columns = (
        "customer_id",
        "company_name_upper",
        "region_code",
        "revenue_tier",
        "revenue_per_employee",
    )
    assert collect_sorted_rows(enriched(spark), *columns) == [
        (1, "STRASSE", "SS", "ENTERPRISE", 2_500_000.0),
        (2, " X", " ", "MID_MARKET", 0.0),
        (3, None, None, "COMMERCIAL", 0.0),
        (4, None, None, "STARTUP", 0.0),
    ]


def test_audit_reports_only_corrupted_values(spark):
    corrupted_df = with_derived_columns(
        enriched(spark),
        revenue_per_employee="CAST(revenue_per_employee + IF(customer_id = 1, 0.02, 0.01) AS DECIMAL(15, 2))",
        region_code="IF(customer_id = 3, '', region_code)",
    )
    assert collect_sorted_rows(find_enrichment_violations(corrupted_df)) == [
        (1, "revenue_per_employee", "2500000.00", "2500000.02"),
        (3, "region_code", None, ""),
    ]
