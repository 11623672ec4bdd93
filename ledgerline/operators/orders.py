"""Order operators: accepted create-order requests become order-created events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_ID = "1"
EVENT_KEY = "event"


def order_events(requests: DataFrame, event_id: str = EVENT_ID, separator: str = "") -> DataFrame:
    """One event per decoded request: a constant id and the items written in
    decimal, in list order, joined by ``separator``. The customer is
    dropped, as the event carries only the items."""
    value = F.array_join(F.transform("items", lambda x: x.cast("string")), separator)
    return requests.select("received_at", F.lit(event_id).alias("id"), value.alias("value"))
