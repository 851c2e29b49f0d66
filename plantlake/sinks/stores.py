"""Upserts into the clean stores and derived tables."""

from __future__ import annotations

import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, struct

from plantlake.lake import Table
from plantlake.operators.merge import (
    DELETE,
    INSERT,
    UPDATE,
    UpsertMode,
    plan_upsert,
    assign_surrogate_ids,
)


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


def apply_plan(
    table: Table, plan: DataFrame, bulk: DataFrame | None = None
) -> dict[str, int]:
    """Atomically apply the plan rows whose ``action`` is insert, update or delete.

    The large columns in ``bulk`` are joined last, on the columns it shares with the plan, so they
    are shuffled only once. Returns the ``inserted``, ``updated`` and ``deleted`` counts.
    """
    spec, action = table.spec, col("action")
    actions_by_metric = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
    changes = plan.filter(action.isin(*actions_by_metric.values()))
    if spec.id_column:
        changes = assign_surrogate_ids(
            changes, table.taken_ids(), spec.id_column, "external_id"
        )
    if spec.time_column:
        changes = changes.withColumn(spec.time_column, lit(now_ms()))
    if bulk is not None:
        changes = changes.join(
            bulk, [name for name in bulk.columns if name in changes.columns]
        )
    count_exprs = {
        name: count_if(action == value) for name, value in actions_by_metric.items()
    }
    metrics = table.merge(changes, **count_exprs)
    return {name: metrics[name] for name in actions_by_metric}


def delete_rows(table: Table, df: DataFrame) -> int:
    """Atomically delete the rows in ``df`` from the table by key and return their count."""
    return table.merge(df.select(*table.spec.key, lit(DELETE).alias("action")))["rows"]


def upsert(
    table: Table,
    incoming_df: DataFrame,
    mode: UpsertMode = UpsertMode.REPLACE,
    version_column: str | None = None,
    not_compared: Collection[str] = (),
    within: Column | None = None,
) -> dict[str, int]:
    """Upsert records, writing only new or changed rows; see ``plan_upsert``.

    The merge key is ``external_id`` for clean stores and the table key otherwise. ``within`` is a
    predicate that limits the target table scan; all incoming keys must satisfy it.
    """
    merge_key = ("external_id",) if table.spec.id_column else table.spec.key

    def write() -> dict[str, int]:
        existing_df = table.read() if within is None else table.read().filter(within)
        return apply_plan(
            table,
            plan_upsert(
                existing_df, incoming_df, merge_key, mode, version_column, not_compared
            ),
        )

    return table.retrying(write)


def replace_subset(
    table: Table, old_df: DataFrame, new_df: DataFrame
) -> dict[str, int]:
    """Replace the table subset ``old_df`` with ``new_df``, writing only the differences."""
    merge_key = list(table.spec.key)
    deletes = old_df.join(new_df.select(*merge_key), merge_key, "left_anti").withColumn(
        "action", lit(DELETE)
    )
    return apply_plan(
        table, plan_upsert(old_df, new_df, merge_key).unionByName(deletes)
    )


def append_new(table: Table, df: DataFrame, within: Column | None = None) -> int:
    """Deduplicate by key and append rows whose key is not in the table. Key columns may be null.

    ``within`` is a predicate that limits the target table scan; all incoming rows must satisfy it.
    """
    key_columns = list(table.spec.key)
    join_key = struct(*key_columns).alias("_key")
    existing_df = table.read() if within is None else table.read().filter(within)
    # As in an upsert, semi-join first so that a small batch does not shuffle the whole table.
    existing_keys = existing_df.select(join_key).join(
        df.select(*key_columns).distinct().select(join_key), "_key", "left_semi"
    )
    new_df = (
        df.dropDuplicates(key_columns)
        .select("*", join_key)
        .join(existing_keys, "_key", "left_anti")
    )
    return table.append(new_df.sortWithinPartitions(*key_columns))
