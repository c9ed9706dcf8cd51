"""Taking faulty deliveries back out of the fare history."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarifa import schemas
from tarifa.operators.batches import committed_batches
from tarifa.operators.cleaning import as_business_columns, type_as_stored
from tarifa.operators.merge import null_safe_on, typed_source_sql
from tarifa.session import materialize


def withdraw_batches(history: DataFrame, batches: DataFrame, load_log: DataFrame, clean: DataFrame, withdrawn: Iterable[int]) -> DataFrame:
    """The history without the rows that only the ``withdrawn`` batches brought.

    ``clean`` holds the cleaned rows of all batches with their ``batch_id``. Only
    batches committed to the history count. A stored row goes if a withdrawn
    batch holds the same ten values and had arrived when the row was last
    written, unless another batch holds them too. So older rows and prices
    confirmed elsewhere stay, and so do all stamps and repeats.

    The withdrawn rows are written once. If they are few, neither the other
    batches nor the history is shuffled to compare with them.
    """
    values = schemas.BUSINESS_COLUMNS
    loaded = batches.join(committed_batches(load_log), "batch_id", "left_semi").select("batch_id", "received_at")
    typed = as_business_columns(type_as_stored(clean, keep=("batch_id",))).where(~F.col("rejected")).select("batch_id", *values)
    is_withdrawn = F.col("batch_id").isin(list(withdrawn))
    taken = typed.where(is_withdrawn).join(loaded, "batch_id").groupBy(*values).agg(F.min("received_at").alias("received_at"))
    taken = materialize(taken, "withdrawn-rows")
    others = typed.where(~is_withdrawn).join(loaded, "batch_id", "left_semi")
    confirmed = others.join(taken, null_safe_on(others, taken, values), "left_semi").select(*values).distinct()
    gone = materialize(taken.join(confirmed, null_safe_on(taken, confirmed, values), "left_anti"), "rows-to-remove")
    same = null_safe_on(history, gone, values) & (gone["received_at"] <= history["last_update"])
    return history.join(gone, same, "left_anti").select(*schemas.STORED_COLUMNS)


def withdraw_batches_sql(clean_sql: str, withdrawn_sql: str) -> str:
    """DuckDB: the history after withdrawing the batches that ``withdrawn_sql`` selects."""
    values = schemas.BUSINESS_COLUMNS
    same = " AND ".join(f"h.{c} IS NOT DISTINCT FROM g.{c}" for c in values)
    return f"""
WITH gone AS (
    SELECT {", ".join(values)}, min(received_at) AS received_at
    FROM (
        SELECT * RENAME (cleaned_departure_time AS departure_time, cleaned_arrival_time AS arrival_time)
        FROM ({typed_source_sql(clean_sql)})
    ) JOIN scrape_batches USING (batch_id)
    WHERE batch_id IN (SELECT batch_id FROM load_log WHERE status = 'committed' AND target_table = 'fare_history')
    GROUP BY {", ".join(values)}
    HAVING bool_and(batch_id IN ({withdrawn_sql}))
)
SELECT {", ".join(f"h.{c}" for c in schemas.STORED_COLUMNS)} FROM fare_history h LEFT JOIN gone g ON {same}
WHERE g.received_at IS NULL OR g.received_at > h.last_update
"""
