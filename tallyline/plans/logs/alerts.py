"""Incremental failure alerting, with state persisted between log batches."""

from pyspark.sql import DataFrame

from tallyline.operators.joins import union_by_name
from tallyline.operators.logs import failures
from tallyline.operators.versions import get_latest_version
from tallyline.sources.scratch import materialize
from tallyline.sources.snapshots import Change, SnapshotStore


def build_alert_change(
    store: SnapshotStore, table: str, entries: DataFrame, size: int, threshold: int
) -> Change:
    """Build a change that appends new alerts to ``table`` and saves each server's recent calls and latest alert."""
    state_tables = [f"calls_before_{table}", f"last_of_{table}"]
    previous_state = list(map(store.read, state_tables)) if store.holds(table) else []
    calls = materialize(failures.filter_health_calls(entries))
    alerts = materialize(
        failures.failure_alerts(calls, size, threshold, *previous_state)
    )
    updated_state = [
        failures.get_recent_calls(union_by_name([calls, *previous_state[:1]]), size),
        get_latest_version(
            union_by_name([alerts, *previous_state[1:]]), ["instance_id"], ["line_id"]
        ),
    ]
    return Change(dict(zip(state_tables, updated_state)), {table: alerts})
