"""Business rules for the enriched customer table."""

from __future__ import annotations

from collections.abc import Mapping

# Minimum annual revenue for each tier.
REVENUE_TIERS = {
    "ENTERPRISE": 10_000_000,
    "MID_MARKET": 5_000_000,
    "COMMERCIAL": 2_000_000,
}
LOWEST_TIER = "STARTUP"


def uppercase_name(name: str) -> str:
    """Uppercase the name using full Unicode case mapping. Null or empty input returns null."""
    return f"upper(nullif({name}, ''))"


def region_code(region: str) -> str:
    """Return the region's first character in uppercase. Null or empty input returns null."""
    return uppercase_name(f"substr({region}, 1, 1)")


def revenue_tier(revenue: str, tiers: Mapping[str, int] = REVENUE_TIERS) -> str:
    """Return the highest tier whose threshold the revenue meets, treating null as 0."""
    sorted_tiers = sorted(tiers.items(), key=lambda tier: -tier[1])
    cases = " ".join(
        f"WHEN coalesce({revenue}, 0) >= {threshold} THEN '{name}'"
        for name, threshold in sorted_tiers
    )
    return f"CASE {cases} ELSE '{LOWEST_TIER}' END"


def revenue_per_employee(revenue: str, employees: str) -> str:
    """Return revenue divided by employee count, or 0 if the count is not positive."""
    return f"IF({employees} > 0, try_divide(coalesce({revenue}, 0), {employees}), 0)"
