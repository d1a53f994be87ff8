"""SCD Type 2 history: build one version chain per key from landing rows.

A version is a distinct row for a key, identified by the hash of its raw source columns. Versions are ordered by
change time and then by that hash, so neither arrival order nor redelivery affects the chain. Each version is
valid from its change time until that of the next version; the latest is open-ended and marked as current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, expr, lit

from tidemark.functions.names import quote_identifiers, listed
from tidemark.functions.times import instant
from tidemark.model import (
    SCD2_COLUMNS,
    DELETE_FLAG,
    IDENTITY_COLUMNS,
    OPEN_END_TIMESTAMP,
    TableSpec,
)
from tidemark.operators.schema import (
    conform_to_schema,
    with_derived_columns,
    cast_columns,
)
from tidemark.operators.skew import first_row_per_key, salted_join
from tidemark.operators.timeline import (
    Measure,
    Timeline,
    lead_value,
    position,
    lag_value,
    running_sum,
)
from tidemark.operators.versions import (
    USABLE_ROW_CONDITION,
    dated_rows,
    identify_rows,
    deduplicate_rows,
    get_usable_rows,
    with_identity,
)
from tidemark.scratch import materialize, materialize_if_large

CHAIN_ORDER = ("effective_from", "row_hash")


def build_version_chain(
    timeline: Timeline, version_number: Measure | None = None
) -> Timeline:
    """Assign version numbers per key and close each validity interval at the start of the next version."""
    numbered = timeline.measure(
        _next_from=lead_value("effective_from"), version=version_number or position()
    )
    validity_exprs = {
        "effective_to": f"coalesce(_next_from, {instant(OPEN_END_TIMESTAMP)})",
        "is_current": "_next_from IS NULL",
    }
    return numbered.transform(
        lambda df: with_derived_columns(df, **validity_exprs).drop("_next_from")
    )


def _build_sorted_timeline(
    df: DataFrame, spec: TableSpec, *tiebreakers: str, like: DataFrame | None = None
) -> Timeline:
    """Build a timeline of the usable rows, sorted so that duplicates are adjacent.

    With a watermark, duplicates share a change time, so the sort that builds the chain also groups them. Without
    one, or with very many duplicates, rows are deduplicated first, keeping the lowest by shape, then ``tiebreakers``.
    """

    def deduplicate_usable_rows(input_df: DataFrame) -> DataFrame:
        return deduplicate_rows(
            input_df.where(USABLE_ROW_CONDITION),
            spec.keys,
            input_df.columns,
            preference=tiebreakers,
        )

    if spec.watermark is None:
        return Timeline.of(
            materialize(deduplicate_usable_rows(df)), spec.keys, CHAIN_ORDER
        )
    return Timeline.of(
        df, spec.keys, CHAIN_ORDER, merge_ties=deduplicate_usable_rows, like=like
    ).where(USABLE_ROW_CONDITION)


def build_version_timeline(
    landing: DataFrame, spec: TableSpec, in_key_ranges: bool = False
) -> Timeline:
    """Build an ordered timeline of typed, unnumbered versions per key. Measures over it need no extra shuffle."""
    if spec.watermark is None:
        sorted_timeline = _build_sorted_timeline(identify_rows(landing, spec), spec)
        timeline = sorted_timeline.in_key_ranges() if in_key_ranges else sorted_timeline
    else:
        hashed_df = with_identity(dated_rows(landing, spec), spec)
        sorted_timeline = _build_sorted_timeline(
            hashed_df, spec, like=conform_to_schema(landing, spec.key_columns)
        )
        partitioned_timeline = (
            sorted_timeline.in_key_ranges()
            if in_key_ranges
            else sorted_timeline.shuffled()
        )
        # Hashes do not compress. Recomputing the hash after the shuffle lets Spark prune it from the shuffled data.
        timeline = partitioned_timeline.transform(lambda df: with_identity(df, spec))
    return timeline.distinct_on("row_hash", "row_shape").transform(
        lambda df: cast_columns(df, spec.columns)
    )


def squash_versions(versions: Timeline, columns: Sequence[str]) -> Timeline:
    """Build a history that tracks only ``columns``, merging versions that change none of them into the previous one."""
    tracked_struct = f"struct({listed(columns)})"
    changed_versions = versions.measure(_before=lag_value(tracked_struct)).where(
        f"NOT (_before <=> {tracked_struct})"
    )
    return build_version_chain(
        changed_versions.transform(lambda df: df.drop("_before"))
    )


def history_columns(spec: TableSpec) -> list[str]:
    """Return the column names of a history table, in order."""
    return [*spec.value_columns, DELETE_FLAG, *SCD2_COLUMNS, *IDENTITY_COLUMNS]


def build_history(
    landing: DataFrame, spec: TableSpec, in_key_ranges: bool = False
) -> DataFrame:
    """Build the full typed history, excluding rows without a parseable change time or delete flag.

    With ``in_key_ranges``, the result is range-partitioned by key and can be written without another shuffle.
    """
    return build_version_chain(
        build_version_timeline(landing, spec, in_key_ranges)
    ).rows.select(*quote_identifiers(history_columns(spec)))


def get_latest_landed_rows(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the landing row for the latest version of each key, without casting its non-key values."""
    latest_first = desc("effective_from"), desc("row_hash"), asc("row_shape")
    return first_row_per_key(get_usable_rows(landing, spec), spec.keys, latest_first)


def get_latest_versions(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest version of each key, including deleted keys, without building the version chain."""
    return cast_columns(get_latest_landed_rows(landing, spec), spec.columns)


def get_latest_numbered_versions(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest version of each key with its ``version`` number, using two aggregations instead of a sort."""
    usable_df = get_usable_rows(landing, spec)
    value_columns_sql = listed(
        name for name in usable_df.columns if name not in spec.keys
    )
    latest_agg = expr(
        f"max_by(struct({value_columns_sql}), struct({listed(CHAIN_ORDER)})) AS _last"
    )
    versions_df = deduplicate_rows(usable_df, spec.keys, usable_df.columns)
    keys = quote_identifiers(spec.keys)
    latest_df = versions_df.groupBy(*keys).agg(latest_agg, expr("count(*) AS version"))
    return cast_columns(
        latest_df.selectExpr(*keys, "_last.*", "true AS is_current", "version"),
        spec.columns,
    )


def current_state(landing: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the current values of every key whose latest version is not deleted."""
    return (
        get_latest_versions(landing, spec)
        .where(f"NOT {DELETE_FLAG}")
        .select(*quote_identifiers(spec.value_columns))
    )


def current_state_from_history(history: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the same result as ``current_state``, computed from a history table."""
    return history.where(f"is_current AND NOT {DELETE_FLAG}").select(
        *quote_identifiers(spec.value_columns)
    )


def find_versions_missing_from_landing(
    history: DataFrame, landing: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the history versions that have no matching row in ``landing``."""
    join_keys = [*spec.keys, "row_hash"]
    return history.join(
        get_usable_rows(landing, spec).select(*quote_identifiers(join_keys)).distinct(),
        join_keys,
        "left_anti",
    )


def prepare_incoming_versions(
    batch: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Return the typed, usable rows of a batch and the earliest change time per key as ``_since``.

    ``_since`` is null for tables without a watermark, where an incoming row can match any earlier version.
    """
    incoming_df = cast_columns(get_usable_rows(batch, spec), spec.columns)
    since_agg = expr(
        f"min({'effective_from' if spec.watermark else instant(None)}) AS _since"
    )
    earliest_changes_df = incoming_df.groupBy(*quote_identifiers(spec.keys)).agg(
        since_agg, expr("count(*) AS _rows")
    )
    return incoming_df, materialize_if_large(
        earliest_changes_df.where("_rows > 0").drop("_rows")
    )


def get_affected_versions(
    history: DataFrame, earliest_changes: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the stored versions a batch can affect, with ``_since``: those of its keys not closed before that time."""
    if spec.keys:
        matched_df = salted_join(history, earliest_changes, spec.keys, null_safe=True)
    else:
        earliest_row = earliest_changes.first()
        matched_df = with_derived_columns(
            history, _since=instant(earliest_row and earliest_row[0])
        ).where(lit(earliest_row is not None))
    return matched_df.where("_since IS NULL OR is_current OR effective_to >= _since")


def rebuild_affected_versions(
    affected_versions: DataFrame, incoming: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge in ``incoming`` and return the new or changed versions, with any previous SCD2 values in ``_was``."""
    # The one version that starts before the incoming rows keeps its number, and numbering continues from it.
    stored_df = affected_versions.selectExpr(
        *quote_identifiers(incoming.columns),
        "false AS _new",
        "IF(effective_from < _since, version, 1) AS _step",
        "struct(effective_from, effective_to, is_current, version) AS _was",
    )
    combined_df = stored_df.unionByName(
        incoming.selectExpr("*", "true AS _new", "1L AS _step"),
        allowMissingColumns=True,
    )
    deduplicated = _build_sorted_timeline(
        materialize(combined_df), spec, "_new"
    ).distinct_on("row_hash", "row_shape", "_new")
    rebuilt_df = build_version_chain(deduplicated, running_sum("_step")).rows
    changed_df = rebuilt_df.where(
        "_new OR _was != struct(effective_from, effective_to, is_current, version)"
    )
    return changed_df.select(*quote_identifiers(history_columns(spec)), "_was")


def compute_history_upserts(
    history: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the history rows a batch adds or changes. Upserting them by key and version matches a full rebuild.

    For each key in the batch, only the versions from its earliest incoming row onwards are rebuilt. An in-order
    change therefore updates one stored version regardless of chain length, and a redelivery returns no rows.
    """
    incoming_df, earliest_changes_df = prepare_incoming_versions(batch, spec)
    return rebuild_affected_versions(
        get_affected_versions(history, earliest_changes_df, spec), incoming_df, spec
    ).drop("_was")
