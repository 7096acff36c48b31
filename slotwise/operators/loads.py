"""How long truck loads take from loading to each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators import lines, tracking
from slotwise.policy import DEFAULT_POLICY, Policy

LOADED_EVENT_TYPE = 1


def load_route_delay(events: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per delivered (load, order) pair, with its place on the load's route and the hours since loading.

    Deliveries at the same time share a place. Places come from running sums over daily counts, so a load with very
    many deliveries is not ranked in one task.
    """
    delivered = tracking.delivered_at(events, policy)
    loaded = (events.filter((F.col("event_type") == LOADED_EVENT_TYPE) & F.col("registered_at").isNotNull())
              .groupBy("load_ref").agg(F.min("registered_at").alias("loaded_at")))
    last = delivered.groupBy("load_ref").agg(F.max("delivered_at").alias("last_delivery"))
    moments = delivered.groupBy("load_ref", "delivered_at").agg(F.count(F.lit(1)).alias("n"))
    stops = lines.running_total(moments, ["load_ref"], F.to_date("delivered_at"), ["delivered_at"], F.col("n"), "earlier", before=True)

    def hours(end: str):
        return F.timestamp_diff("MICROSECOND", F.col("loaded_at"), F.col(end)) / F.lit(3_600_000_000.0)

    return (delivered.join(stops.drop("n"), ["load_ref", "delivered_at"])
            .join(last.join(loaded, "load_ref", "left"), "load_ref")
            .select("load_ref", "order_ref", "loaded_at", "delivered_at", hours("delivered_at").alias("hours_to_delivery"),
                    (F.col("earlier") + 1).cast("int").alias("stop_no"), hours("last_delivery").alias("load_hours")))
