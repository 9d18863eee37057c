"""Deterministic id generation for new rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_uuid(entity_type: str, *key_cols: str) -> Column:
    """Return a version-8 UUID for the ``entity_type`` row created by a request.

    The UUID is a deterministic hash of the request's ``seq`` and ``requested_at``, so task retries
    and reruns produce the same id. ``key_cols`` names the columns that distinguish multiple rows
    created by the same request.
    """
    fields = ", ".join(
        f"CAST({name} AS string)" for name in ("seq", "requested_at", *key_cols)
    )
    digest = f"sha2(concat_ws('|', '{entity_type}', {fields}), 256)"
    return F.expr(
        f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{3}})(.{{3}})(.{{12}}).*', '$1-$2-8$3-8$4-$5')"
    )
