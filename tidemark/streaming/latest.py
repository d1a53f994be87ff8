"""Streams that maintain current state: the latest row per key, totals per group, or the latest full snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.names import quote_identifiers, listed, quote_identifier
from tidemark.functions.times import instant
from tidemark.model import DELETE_FLAG, TableSpec
from tidemark.operators.schema import cast_columns
from tidemark.operators.skew import null_safe_join
from tidemark.operators.versions import get_usable_rows
from tidemark.runtime import union_all
from tidemark.scratch import materialize, materialize_if_large
from tidemark.sinks.layout import REMOVED_COLUMN, KeyRangeLayout, upsert
from tidemark.sinks.table import ProgressMarker, StoredTable
from tidemark.streaming.runner import start_foreach_batch


def _aggregate_latest_versions(
    landed_df: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Build a streaming aggregate of the latest version per key. In update mode, each batch emits its affected keys.

    The state holds one row per key, and partial aggregation leaves one row per key and task before the shuffle.
    """
    if spec.watermark is None:
        raise ValueError(
            "the last version of a key can only be followed by a watermark column"
        )
    non_key_columns = [
        *(name for name in columns if name not in spec.keys),
        DELETE_FLAG,
    ]
    ordering_sql = "effective_from, row_hash, transform(row_shape, length -> -length) AS _least_first"
    latest_df = (
        get_usable_rows(landed_df, spec)
        .groupBy(*quote_identifiers(spec.keys))
        .agg(expr(f"max(struct({ordering_sql}, {listed(non_key_columns)})) AS _last"))
    )
    typed_df = cast_columns(
        latest_df.select(
            *quote_identifiers(spec.keys),
            *[f"_last.{name}" for name in quote_identifiers(non_key_columns)],
        ),
        spec.columns,
    )
    return typed_df.withColumnRenamed(DELETE_FLAG, REMOVED_COLUMN)


def maintain_current_table(
    landed_df: DataFrame,
    spec: TableSpec,
    current_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of landed rows into a current table. An older change never overwrites a newer one.

    The streaming state determines the latest version of each key, so batch writes are idempotent.
    """
    latest_df = _aggregate_latest_versions(landed_df, spec, spec.value_columns).select(
        *quote_identifiers(spec.value_columns), REMOVED_COLUMN
    )

    def process_batch(batch_df: DataFrame, _: ProgressMarker) -> None:
        upsert(current_table, materialize(batch_df), spec.keys)

    return start_foreach_batch(latest_df, process_batch, checkpoint, interval, "update")


def _read_rows_by_key(
    table: StoredTable, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows of ``table`` that match the distinct keys in ``lookup_df``, scanning only their key ranges."""
    candidates_df = table.read(KeyRangeLayout(keys).holding(table, lookup_df))
    return null_safe_join(
        candidates_df, lookup_df.select(*quote_identifiers(keys)), keys, "left_semi"
    )


def maintain_totals(
    landed_df: DataFrame,
    spec: TableSpec,
    group_keys: Sequence[str],
    amount_column: str,
    totals_table: StoredTable,
    contributions_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each group's key count (``keys``) and total (``amount``) over the latest version of every key.

    ``contributions_table`` stores each key's contribution so that it can be retracted when the key changes. Only the
    key ranges affected by a batch are read and written, and a group is deleted when its key count reaches zero.
    """
    group_columns = quote_identifiers(group_keys)

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        signed_amount_expr = (
            f"{sign} * coalesce({quote_identifier(amount_column)}, 0) AS amount"
        )
        return df.selectExpr(*group_columns, f"{sign}L AS keys", signed_amount_expr)

    def sum_by_group(*dfs: DataFrame) -> DataFrame:
        sum_exprs = expr("sum(keys) AS keys"), expr(
            "CAST(sum(amount) AS DECIMAL(38, 2)) AS amount"
        )
        return union_all(dfs).groupBy(*group_columns).agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        latest_df = materialize(batch_df)
        additions_df = build_deltas(latest_df.where(f"NOT {REMOVED_COLUMN}"), 1)
        if contributions_table.exists:
            deltas_df = materialize_if_large(
                sum_by_group(
                    additions_df,
                    build_deltas(
                        _read_rows_by_key(contributions_table, latest_df, spec.keys), -1
                    ),
                )
            )
            updated_df = sum_by_group(
                _read_rows_by_key(totals_table, deltas_df, group_keys), deltas_df
            )
        else:
            updated_df = sum_by_group(additions_df)
        # Write totals first: until ``contributions_table`` is committed, a retried batch still reads the previous rows.
        upsert(
            totals_table,
            materialize(updated_df.selectExpr("*", f"keys = 0 AS {REMOVED_COLUMN}")),
            group_keys,
            marker,
        )
        upsert(contributions_table, latest_df, spec.keys, marker)

    return start_foreach_batch(
        _aggregate_latest_versions(landed_df, spec, [*group_keys, amount_column]),
        process_batch,
        checkpoint,
        interval,
        "update",
    )


def mirror_latest_snapshot(
    snapshots_df: DataFrame,
    mirror_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Sync ``mirror_table`` with the latest full snapshot. Rows with the same ``ingested_at`` form one snapshot.

    The first batch of a newer snapshot overwrites the table, its later batches are appended, and older snapshots
    are ignored.
    """
    mirror_table.create(snapshots_df.schema)

    def process_batch(batch_df: DataFrame, marker: ProgressMarker) -> None:
        max_ingested_at = batch_df.selectExpr("max(ingested_at)").first()[0]
        existing_row = mirror_table.read().select("ingested_at").first()
        latest_df = batch_df.where(f"ingested_at = {instant(max_ingested_at)}")
        if max_ingested_at and (
            existing_row is None or max_ingested_at > existing_row.ingested_at
        ):
            mirror_table.replace(latest_df, marker)
        elif max_ingested_at and max_ingested_at == existing_row.ingested_at:
            mirror_table.append(latest_df, marker)

    return start_foreach_batch(snapshots_df, process_batch, checkpoint, interval)
