"""Merge, deduplication and repair queries for the order table."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from landfall.functions.times import epoch_ms, timestamp_literal, now_ms
from landfall.jobs import backfill, erasure, ingest, merge, repair, rewrite
from landfall.jobs.state import KeyedState
from landfall.jobs.totals import RunningTotals
from landfall.messages import PARTITION_OFFSET_COLUMNS
from landfall.operators.decode import decode_keyed_rows
from landfall.operators.dedup import keep_latest
from landfall.queries.dataset import (
    ACTIVITY_SPEC,
    ORDER_SPEC,
    PROFILE_SPEC,
    Dataset,
    get_landed_columns,
)
from landfall.queries.shared_sql import (
    ALL_TOPIC_CTES,
    DAMAGED_WEEK_CTE,
    EARLIEST_FIRST,
    LATEST_FIRST,
    OLD_ORDERS_CTE,
    ORDER_COLUMNS,
    ORDER_CTES,
    first_row_per_key,
    order_run_sql,
)
from landfall.reports import landed
from landfall.scratch import materialize
from landfall.session import concurrently
from landfall.spec import LINEAGE_COLUMNS

# Alternative formats that producers use for the order timestamp.
FALLBACK_PATTERNS = (
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
    "yyyy-MM-dd HH:mm:ss",
)


def merge_new_events(spark: SparkSession, folder: str) -> DataFrame:
    """Run an insert-only merge of the week's events into the order table and return all its rows."""
    dataset = Dataset(spark, folder)
    table = dataset.order_table()
    merged_at_ms = now_ms()
    merge.merge_new_events(
        dataset.order_messages(), ORDER_SPEC, table, processed_at=merged_at_ms
    )
    is_new = col("processed_at") == timestamp_literal(merged_at_ms)
    return table.read().select(*get_landed_columns(ORDER_SPEC), is_new.alias("is_new"))


MERGE_NEW_EVENTS_SQL = f"""
WITH {ORDER_CTES}, {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS}, false AS is_new FROM old_orders
UNION ALL
SELECT {ORDER_COLUMNS}, true FROM {order_run_sql()} n
ANTI JOIN old_orders o ON o.order_id = n.order_id AND o.event_type IS NOT DISTINCT FROM n.event_type
"""


def upsert_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest state of each order from the order table, then upsert the week's messages into it."""
    dataset = Dataset(spark, folder)
    state = KeyedState(dataset.new_table("order_state", partition_by=()), ["order_id"])
    latest_df = keep_latest(
        dataset.landed_orders(), state.keys, [*LINEAGE_COLUMNS, "processed_at"]
    )
    state.append(latest_df.withColumn("outcome", lit("kept")))
    state.merge(
        decode_keyed_rows(dataset.order_messages(), ORDER_SPEC), outcome_as="outcome"
    )
    return state.read().select(*get_landed_columns(ORDER_SPEC), "outcome")


UPSERT_ORDER_STATE_SQL = f"""
WITH {ORDER_CTES}, {OLD_ORDERS_CTE},
versions AS (
    SELECT {ORDER_COLUMNS}, processed_at FROM old_orders
    UNION ALL
    SELECT {ORDER_COLUMNS}, NULL FROM order_rows WHERE order_id IS NOT NULL
)
SELECT {ORDER_COLUMNS},
       CASE WHEN processed_at IS NOT NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM old_orders) THEN 'updated' ELSE 'inserted' END AS outcome
FROM versions {first_row_per_key("order_id", f"{LATEST_FIRST}, processed_at DESC NULLS LAST")}
"""


def dedup_landed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the order table across all dates and return each row with its count of removed duplicates."""
    dataset = Dataset(spark, folder)
    table = dataset.order_table()
    removed_counts_df = rewrite.dedup_table(table, ORDER_SPEC.dedup_keys).select(
        *PARTITION_OFFSET_COLUMNS, "processed_at", "n_removed"
    )
    joined_df = table.read().join(
        removed_counts_df, [*PARTITION_OFFSET_COLUMNS, "processed_at"], "left"
    )
    return joined_df.select(
        *ORDER_SPEC.columns, coalesce("n_removed", lit(0)).alias("n_removed")
    )


DEDUP_LANDED_TABLE_SQL = f"""
WITH {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS}, processed_at, count(*) OVER (PARTITION BY order_id, event_type) - 1 AS n_removed
FROM old_orders {first_row_per_key("order_id, event_type", f"{EARLIEST_FIRST}, processed_at")}
"""


def undo_repeated_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back runs that wrote only previously ingested messages and return the order table's remaining rows."""
    table = Dataset(spark, folder).order_table()
    rewrite.roll_back_runs(
        table, landed.summarize_runs(table.read()).filter("is_repeat")
    )
    return table.read().select(*ORDER_SPEC.columns)


UNDO_REPEATED_RUNS_SQL = f"""
WITH {OLD_ORDERS_CTE}
SELECT {ORDER_COLUMNS}, processed_at FROM old_orders
WHERE processed_at IN (SELECT min(processed_at) FROM old_orders GROUP BY kafka_partition, kafka_offset)
"""


def reload_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the orders by window, then reload the Friday and Saturday partitions in a single run."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("orders")
    backfill.backfill_windows(spark, dataset.log, ORDER_SPEC, table, None, None)
    backfill.reload_dates(
        dataset.order_messages(),
        ORDER_SPEC,
        table,
        [date(2024, 5, 17), date(2024, 5, 18)],
    )
    return dataset.read_back(table, ORDER_SPEC)


RELOAD_DATES_SQL = f"""
WITH {ORDER_CTES}
SELECT {ORDER_COLUMNS} FROM {order_run_sql(per="window_start")} WHERE event_date NOT IN ('2024-05-17', '2024-05-18')
UNION ALL
SELECT {ORDER_COLUMNS} FROM {order_run_sql("event_date IN ('2024-05-17', '2024-05-18')")}
"""


def repair_null_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the orders, then use the fallback formats to parse timestamps that the spec's format left null."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("orders")
    ingest.ingest_window(spark, dataset.log, ORDER_SPEC, None, None, table=table)
    if not table.exists():
        return dataset.read_back(table, ORDER_SPEC, repaired="boolean")
    repaired_df = rewrite.repair_null_timestamps(
        table, dataset.order_messages(), ORDER_SPEC, FALLBACK_PATTERNS
    )
    joined_df = table.read().join(
        repaired_df.withColumn("repaired", lit(True)),
        list(PARTITION_OFFSET_COLUMNS),
        "left",
    )
    return joined_df.select(*get_landed_columns(ORDER_SPEC), "repaired").fillna(False)


REPAIR_NULL_TIMESTAMPS_SQL = f"""
WITH {ORDER_CTES},
retried AS (
    SELECT {ORDER_COLUMNS},
           try_strptime(doc ->> 'ordered_at',
                        ['%Y-%m-%dT%H:%M:%S.%g', '%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%d %H:%M:%S']) AS fix
    FROM {order_run_sql()}
)
SELECT * EXCLUDE (fix) REPLACE (coalesce(ordered_at, fix) AS ordered_at),
       ordered_at IS NULL AND fix IS NOT NULL AS repaired
FROM retried
"""


def repartition_landed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Repartition the order table by order date instead of message date."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("orders_by_order_date")
    rewrite.repartition_table(
        dataset.landed_orders(), table, "ordered_at", old_date_as="old_event_date"
    )
    return table.read().select(*ORDER_SPEC.columns, "old_event_date")


REPARTITION_LANDED_TABLE_SQL = f"""
WITH {OLD_ORDERS_CTE}
SELECT * REPLACE (CAST(ordered_at AS DATE) AS event_date), event_date AS old_event_date
FROM (SELECT {ORDER_COLUMNS}, processed_at FROM old_orders)
"""


def repair_from_log(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the week's corrupted order table from the log and return each row with its repair outcome."""
    dataset = Dataset(spark, folder)
    join_keys = [*PARTITION_OFFSET_COLUMNS, "processed_at"]
    table = dataset.new_table("orders")
    journal = dataset.new_table("journal", partition_by=())
    table.append_evolving(dataset.landed_week())
    changes_df = repair.repair_from_log(
        dataset.order_messages(), ORDER_SPEC, table, journal
    ).changes
    joined_df = table.read().join(changes_df.distinct(), join_keys, "left")
    return joined_df.select(
        *get_landed_columns(ORDER_SPEC),
        coalesce("outcome", lit("kept")).alias("outcome"),
    )


REPAIR_FROM_LOG_SQL = f"""
WITH {ORDER_CTES}, {DAMAGED_WEEK_CTE},
landed AS (SELECT {ORDER_COLUMNS} FROM week), sent AS (SELECT {ORDER_COLUMNS} FROM order_rows)
SELECT landed.*, 'kept' AS outcome FROM landed ANTI JOIN sent USING (kafka_partition, kafka_offset)
UNION ALL
SELECT sent.*, if(sent IS DISTINCT FROM landed, 'corrected', 'kept')
FROM landed JOIN sent USING (kafka_partition, kafka_offset) WHERE sent.order_id IS NOT NULL
UNION ALL
SELECT {ORDER_COLUMNS}, 'inserted' FROM {order_run_sql()} missed
ANTI JOIN (FROM sent SEMI JOIN landed USING (kafka_partition, kafka_offset)) known
    ON known.order_id = missed.order_id AND known.event_type IS NOT DISTINCT FROM missed.event_type
"""


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted users from the order and activity tables and return erased and remaining counts per date."""
    dataset = Dataset(spark, folder)
    tables = {
        "orders": dataset.order_table(),
        "activity": dataset.new_table("activity"),
    }
    ingest.ingest_window(
        spark, dataset.log, ACTIVITY_SPEC, None, None, table=tables["activity"]
    )
    deleted_keys_df = materialize(
        erasure.find_deleted_keys(dataset.log.read(PROFILE_SPEC.topic))
    )

    def erase_from_table(table_name: str) -> DataFrame:
        erased_df = erasure.erase_users(tables[table_name], deleted_keys_df).erased
        rows_by_date = tables[table_name].read().groupBy("event_date")
        remaining_df = rows_by_date.agg(
            count("*").alias("n_rows"), count_distinct("user_id").alias("n_users")
        )
        return erased_df.unionByName(remaining_df, allowMissingColumns=True).select(
            lit(table_name).alias("table_name"), "*"
        )

    counts_df = reduce(
        DataFrame.union,
        concurrently(
            spark, erase_from_table, [name for name in tables if tables[name].exists()]
        ),
    )
    sum_exprs = (F.sum(name).alias(name) for name in counts_df.columns[2:])
    return counts_df.fillna(0).groupBy("table_name", "event_date").agg(*sum_exprs)


ERASE_DELETED_USERS_SQL = f"""
WITH {ALL_TOPIC_CTES},
deleted AS (
    SELECT msg_key FROM profile_rows WHERE msg_value IS NULL OR doc IS NOT NULL
    {first_row_per_key("msg_key", LATEST_FIRST)} AND msg_value IS NULL
),
landed AS (
    SELECT 'orders' AS table_name, event_date, user_id FROM landed_orders
    UNION ALL
    (SELECT 'activity', event_date, user_id FROM activity_rows WHERE event_id IS NOT NULL {first_row_per_key("event_id")})
)
SELECT table_name, event_date, count(msg_key) AS n_erased, count(DISTINCT msg_key) AS n_users_erased,
       count(*) - n_erased AS n_rows, count(DISTINCT user_id) FILTER (msg_key IS NULL) AS n_users
FROM landed LEFT JOIN deleted ON msg_key = encode(CAST(user_id AS VARCHAR)) GROUP BY table_name, event_date
"""


def refresh_user_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the week's orders in three batches, refreshing per-user event counts and total amounts after each."""
    dataset = Dataset(spark, folder)
    table = dataset.new_table("orders")
    summary_table = dataset.new_table("user_totals", partition_by=())
    totals = RunningTotals(
        table, summary_table, ORDER_SPEC.dedup_keys, by="user_id", amount="amount"
    )
    after_batch_1, after_batch_2 = (
        col("processed_at") >= timestamp_literal(epoch_ms(day))
        for day in ("2024-05-15", "2024-05-18")
    )
    for batch_no, batch_filter in enumerate(
        (~after_batch_1, after_batch_1 & ~after_batch_2, after_batch_2), start=1
    ):
        table.append_evolving(dataset.landed_week().filter(batch_filter))
        totals.refresh(batch_no)
    return totals.read()


REFRESH_USER_TOTALS_SQL = f"""
WITH {DAMAGED_WEEK_CTE},
refreshes(number, until) AS (VALUES (1, TIMESTAMP '2024-05-15'), (2, '2024-05-18'), (3, 'infinity')),
totals AS (
    SELECT number, user_id, count(*) AS n_events, CAST(sum(amount) AS DECIMAL(22, 2)) AS amount_sum
    FROM (FROM week JOIN refreshes ON processed_at < until
          {first_row_per_key("number, order_id, event_type", f"{EARLIEST_FIRST}, processed_at")})
    GROUP BY ALL
),
changes AS (FROM totals EXCEPT SELECT * REPLACE (number + 1 AS number) FROM totals)
SELECT user_id, n_events, amount_sum,
       (SELECT max(number) FROM changes WHERE changes.user_id IS NOT DISTINCT FROM totals.user_id) AS changed_in
FROM totals WHERE number = 3
"""
