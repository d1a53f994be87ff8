"""Reconcile a source table with its replica. Keys may be duplicated in the source but are unique in the replica."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc_nulls_last,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, FractionalType, TimestampNTZType

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.functions.times import (
    MICROS_PER_MILLISECOND,
    floor_div,
    floor_time,
    instant,
)
from tidemark.model import TableSpec, source_columns
from tidemark.operators.skew import first_row_per_key, salt_hot_keys, salted_join
from tidemark.runtime import union_all
from tidemark.scratch import materialize, materialize_if_large

# Maximum absolute difference at which fractional values are still considered equal.
TOLERANCE = Decimal("0.01")


def differs(
    left: str, right: str, data_type: DataType, tolerance: Decimal = TOLERANCE
) -> str:
    """Build a null-safe mismatch predicate. Fractional values use ``tolerance``; timestamps compare by millisecond."""
    if isinstance(data_type, TimestampNTZType):
        left = floor_time(left, MICROS_PER_MILLISECOND)
        right = floor_time(right, MICROS_PER_MILLISECOND)
    if isinstance(data_type, FractionalType):
        return f"({left} IS DISTINCT FROM {right} AND coalesce(abs({left} - {right}) > {tolerance}, true))"
    return f"({left} IS DISTINCT FROM {right})"


def filter_active_rows(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the source rows expected in the replica: those whose delete flag is false, or all if there is no flag."""
    return (
        source.where(f"{quote_identifier(spec.delete_flag)} = false")
        if spec.delete_flag
        else source
    )


def _union_with_source_flag(
    source: DataFrame, target: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union the source and target rows, marking their origin with ``_in_source``."""
    quoted_columns = quote_identifiers(columns)
    return source.selectExpr(*quoted_columns, "true AS _in_source").unionByName(
        target.selectExpr(*quoted_columns, "false AS _in_source")
    )


def presence(source: DataFrame, target: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with ``in_source`` and ``in_target`` flags."""
    presence_aggs = expr("bool_or(_in_source) AS in_source"), expr(
        "bool_or(NOT _in_source) AS in_target"
    )
    return (
        _union_with_source_flag(source, target, columns)
        .groupBy(*quote_identifiers(columns))
        .agg(*presence_aggs)
    )


def row_count_parity(source: DataFrame, landing: DataFrame) -> DataFrame:
    """Return one row of row counts, with checks for mirror (landing = source) and append (landing >= source) loads."""

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*quote_identifiers(source_columns(df.schema).names)).agg(
            expr("count(*) AS _copies")
        )

    counts_df = _union_with_source_flag(
        count_occurrences(source), count_occurrences(landing), ["_copies"]
    ).selectExpr(
        "coalesce(sum(IF(_in_source, _copies, 0)), 0) AS source_rows",
        "coalesce(sum(IF(_in_source, 0, _copies)), 0) AS landing_rows",
        "count_if(_in_source) AS source_distinct",
        "count_if(NOT _in_source) AS landing_distinct",
    )
    return counts_df.selectExpr(
        "*",
        "landing_rows = source_rows AS mirror_ok",
        "landing_rows >= source_rows AS append_ok",
        "landing_distinct >= source_distinct AS distinct_ok",
    )


def find_key_differences(
    source: DataFrame, target: DataFrame, keys: Sequence[str], allowed: Sequence = ()
) -> DataFrame:
    """Return unmatched keys with a status: ``missing`` if source-only, ``extra`` or ``allowed`` if target-only.

    ``allowed`` lists the values of the first key column that may exist only in the target.
    """
    status = (
        when(col("in_source"), "missing")
        .when(col(quote_identifier(keys[0])).isin(*allowed), "allowed")
        .otherwise("extra")
    )
    unmatched_df = presence(source, target, keys).where("in_source != in_target")
    return unmatched_df.select(*quote_identifiers(keys), status.alias("status"))


def pair_source_and_target(
    source: DataFrame, target: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Inner join the distinct source rows to the target by key, with values in ``source`` and ``target`` structs."""
    values_struct = f"struct({listed(columns)})"
    distinct_source_df = source.selectExpr(
        *quote_identifiers(keys), f"{values_struct} AS source"
    ).distinct()
    return salted_join(
        distinct_source_df,
        target.selectExpr(*quote_identifiers(keys), f"{values_struct} AS target"),
        keys,
        like=source,
    )


def find_column_mismatches(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    tolerance: Decimal = TOLERANCE,
) -> DataFrame:
    """Return one row per key, column and source value that differs from the target, with both values as strings."""
    mismatch_exprs = []
    for name in columns:
        source_column = f"source.{quote_identifier(name)}"
        target_column = f"target.{quote_identifier(name)}"
        mismatch = struct(
            lit(name).alias("column_name"),
            expr(f"CAST({source_column} AS STRING) AS source_value"),
            expr(f"CAST({target_column} AS STRING) AS target_value"),
        )
        mismatch_exprs.append(
            when(
                expr(
                    differs(
                        source_column,
                        target_column,
                        source.schema[name].dataType,
                        tolerance,
                    )
                ),
                mismatch,
            )
        )
    mismatches_df = pair_source_and_target(source, target, keys, columns).select(
        *quote_identifiers(keys), inline(array(*mismatch_exprs))
    )
    return mismatches_df.where("column_name IS NOT NULL").distinct()


def reconcile_table(
    source: DataFrame, history: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return one summary row counting common, missing, extra and mismatched keys, and superseded versions.

    ``passed`` is true if no key is missing or mismatched and at least one version is superseded. Only the current
    versions of ``history`` are required.
    """
    keys = quote_identifiers(spec.keys)
    compared_columns = [
        name for name in spec.value_columns if name not in (*spec.keys, spec.watermark)
    ]
    mismatch_conditions = [
        differs(
            f"source.{quote_identifier(name)}",
            f"target.{quote_identifier(name)}",
            spec.columns[name].dataType,
        )
        for name in compared_columns
    ]
    values_struct = f"struct({listed(compared_columns)})"
    salted_source_df, salted_target_df, join_keys = salt_hot_keys(
        filter_active_rows(source, spec).selectExpr(
            *keys, f"{values_struct} AS source"
        ),
        history.where("is_current").selectExpr(
            *keys, f"IF(is_deleted, NULL, {values_struct}) AS target", "version"
        ),
        spec.keys,
    )
    # The join may emit a salted key several times; these aggregates are unaffected by duplicates.
    per_key_df = (
        salted_source_df.join(salted_target_df, join_keys, "full")
        .groupBy(*keys)
        .agg(
            expr("bool_or(source IS NOT NULL) AS in_source"),
            expr("bool_or(target IS NOT NULL) AS in_target"),
            expr(
                f"bool_or(source IS NOT NULL AND ({' OR '.join(mismatch_conditions) or 'false'})) AS mismatched"
            ),
            expr("coalesce(max(version) - 1, 0) AS superseded"),
        )
    )
    return per_key_df.selectExpr(
        "count_if(in_source AND in_target) AS common_keys",
        "count_if(in_source AND NOT in_target) AS missing_keys",
        "count_if(in_target AND NOT in_source) AS extra_keys",
        "count_if(in_target AND mismatched) AS mismatched_keys",
        "coalesce(sum(superseded), 0) AS historical_versions",
    ).selectExpr(
        "*",
        "missing_keys = 0 AND mismatched_keys = 0 AND historical_versions > 0 AS passed",
    )


def diagnose_drift(
    source: DataFrame,
    latest_versions: DataFrame,
    spec: TableSpec,
    columns: Sequence[str],
    watermark: datetime | None,
) -> DataFrame:
    """Classify the cause of drift for each out-of-sync key, given the loader's stored ``watermark``.

    ``pending`` changes are picked up by the next load. The other causes never resolve on their own: ``missed`` (at or
    before the watermark), ``hard_deleted``, ``no_watermark``, ``target_ahead`` (after a rollback), and ``silent_edit``
    (``columns`` changed without an update to the change time).
    """
    keys = quote_identifiers(spec.keys)
    state_expr = f"struct({listed(columns)}) AS state"
    source_state_df = source.selectExpr(
        *keys,
        state_expr,
        f"{floor_time(quote_identifier(spec.watermark), MICROS_PER_MILLISECOND)} AS changed_at",
    )
    target_state_df = latest_versions.selectExpr(
        *keys,
        state_expr,
        f"{floor_time('effective_from', MICROS_PER_MILLISECOND)} AS changed_at",
    )
    per_state_df = (
        _union_with_source_flag(
            source_state_df, target_state_df, source_state_df.columns
        )
        .groupBy(*keys, "state")
        .agg(
            expr("bool_or(_in_source) AS in_source"),
            expr("max(IF(_in_source, changed_at, NULL)) AS source_time"),
            expr("max(IF(_in_source, NULL, changed_at)) AS target_time"),
        )
    )
    per_key_df = per_state_df.groupBy(*keys).agg(
        expr("bool_or(in_source) AS in_source"),
        expr("bool_or(in_source AND target_time IS NOT NULL) AS same_state"),
        expr("max(source_time) AS source_time"),
        expr("max(target_time) AS target_time"),
    )
    cause_expr = f"""CASE
        WHEN NOT in_source THEN 'hard_deleted'
        WHEN source_time IS NULL THEN 'no_watermark'
        WHEN target_time IS NULL OR target_time < source_time
            THEN IF(source_time <= {instant(watermark)}, 'missed', 'pending')
        WHEN target_time > source_time THEN 'target_ahead'
        WHEN NOT same_state THEN 'silent_edit' END AS cause"""
    return per_key_df.selectExpr(*keys, cause_expr, "source_time", "target_time").where(
        "cause IS NOT NULL"
    )


def compare_range_checksums(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str], width: int
) -> DataFrame:
    """Compare checksums per range of an integer key, returning ``range_no``, ``target_rows`` and ``suspect``.

    A range is ``suspect`` if its row counts or hash sums differ. Both are partially aggregated before the shuffle.
    """
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in quote_identifiers([key, *columns])
    )
    signed_hash_expr = (
        f"IF(_in_source, 1, -1) * CAST(xxhash64({hash_inputs}) AS DECIMAL(19, 0))"
    )
    return (
        _union_with_source_flag(source, target, [key, *columns])
        .groupBy(expr(f"{floor_div(quote_identifier(key), f'{width}L')} AS range_no"))
        .agg(
            expr("count_if(NOT _in_source) AS target_rows"),
            expr(
                f"2 * count_if(_in_source) != count(*) OR sum({signed_hash_expr}) != 0 AS suspect"
            ),
        )
    )


def find_mismatched_ranges(
    source: DataFrame,
    target: DataFrame,
    key: str,
    columns: Sequence[str],
    widths: Sequence[int],
    digest_width: int,
) -> DataFrame:
    """For each width, return the integer key ranges whose distinct source and target rows differ, with row counts.

    Each width must divide the next larger one, so the result is a tree that drills down from the widest mismatched
    ranges to individual keys, skipping matching ranges. The target must not contain duplicate rows. Checksums are
    compared first at ``digest_width``, which must be in ``widths``, and only rows in mismatched ranges are shuffled.
    """
    compared_columns = [key, *columns]
    input_dfs = source.select(*quote_identifiers(compared_columns)), materialize(
        target.select(*quote_identifiers(compared_columns))
    )
    checksums_df = materialize(
        compare_range_checksums(*input_dfs, key, columns, digest_width)
    )
    suspect_ranges_df = checksums_df.where("suspect").select("range_no")
    range_expr = floor_div(quote_identifier(key), f"{digest_width}L")
    binned_dfs = [df.selectExpr("*", f"{range_expr} AS range_no") for df in input_dfs]
    suspect_dfs = [
        salted_join(df, suspect_ranges_df, ["range_no"], "left_semi")
        for df in binned_dfs
    ]
    level_df = presence(*suspect_dfs, compared_columns).selectExpr(
        f"{quote_identifier(key)} AS range_no",
        "CAST(in_source AS BIGINT) AS source_rows",
        "CAST(in_target AS BIGINT) AS target_rows",
        "in_source != in_target AS differs",
    )
    mismatch_dfs = []
    for previous_width, width in pairwise([1, *sorted(widths)]):
        level_df = level_df.groupBy(
            expr(f"{floor_div('range_no', f'{width // previous_width}L')} AS range_no")
        ).agg(
            expr("sum(source_rows) AS source_rows"),
            expr("sum(target_rows) AS target_rows"),
            expr("bool_or(differs) AS differs"),
        )
        level_df = (
            materialize_if_large(level_df) if mismatch_dfs else materialize(level_df)
        )
        mismatch_dfs.append(
            level_df.where("differs").selectExpr(
                f"{width}L AS range_width", "* EXCEPT (differs)"
            )
        )
        if width == digest_width:
            matching_ranges_df = checksums_df.where("NOT suspect")
            level_df = level_df.union(
                matching_ranges_df.select(
                    "range_no", "target_rows", "target_rows", "suspect"
                )
            )
    return union_all(reversed(mismatch_dfs))


def compute_merge_actions(
    source: DataFrame, target: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Return the merge ``_action`` and source values for each key active in the source or present in the target.

    The action is ``insert``, ``delete``, ``update`` (any of ``columns`` differs, with no tolerance) or ``keep``. The
    source is deduplicated to the latest row per key, with ties broken by the greatest column values.
    """
    keys = quote_identifiers(spec.keys)
    values_struct = f"struct({listed(columns)})"
    sort_columns = dict.fromkeys(
        [spec.watermark, *spec.columns.names] if spec.watermark else spec.columns.names
    )
    latest_df = first_row_per_key(
        source,
        spec.keys,
        [desc_nulls_last(name) for name in quote_identifiers(sort_columns)],
    )
    active_df = (
        latest_df.where(f"{quote_identifier(spec.delete_flag)} IS NOT TRUE")
        if spec.delete_flag
        else latest_df
    )
    action_expr = """CASE WHEN _held IS NULL THEN 'insert' WHEN _wanted IS NULL THEN 'delete'
        WHEN _held != _wanted THEN 'update' ELSE 'keep' END AS _action"""
    return (
        active_df.selectExpr("*", f"{values_struct} AS _wanted")
        .join(
            target.selectExpr(*keys, f"{values_struct} AS _held"),
            list(spec.keys),
            "full",
        )
        .selectExpr(*quote_identifiers(spec.value_columns), action_expr)
    )
