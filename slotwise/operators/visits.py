"""Visits in the access log: requests of one address and rep with no long pause between them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators import lines

PANEL_ROUTES = ("painel", "listar_painel")
BOOKING_ROUTES = ("agendamento", "agendamento_massa")


def panel_visits(log: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per visit, with its requests and its first booking request.

    Requests are taken by their own time, not in log order. A null rep is a value of its own. Requests of the same
    microsecond are counted together first, so the order among them cannot matter.
    """
    who, day = ["ip", "rep_id"], F.to_date("ts")
    booking = F.col("route").isin(*BOOKING_ROUTES)
    moments = log.groupBy(*who, "ts").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("route").isin(*PANEL_ROUTES)).alias("panel_requests"),
        F.count_if(booking).alias("booking_requests"))
    moments = lines.last_known(moments, who, day, ["ts"], F.col("ts"), "previous", before=True)
    pause = F.timestamp_diff("MICROSECOND", F.col("previous"), F.col("ts")) > F.lit(int(gap / dt.timedelta(microseconds=1)))
    begins = F.when(F.col("previous").isNull() | pause, F.lit(1)).otherwise(F.lit(0))
    moments = lines.running_total(moments, who, day, ["ts"], begins, "visit")
    return (moments.groupBy(*who, "visit")
            .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.sum("requests").alias("requests"),
                 F.sum("panel_requests").alias("panel_requests"), F.sum("booking_requests").alias("booking_requests"),
                 F.min(F.when(F.col("booking_requests") > 0, F.col("ts"))).alias("first_booking_at"))
            .drop("visit"))
