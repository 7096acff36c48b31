"""Which phone was stored for a rep at which time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators import lines


def phone_history(verdicts: DataFrame) -> DataFrame:
    """Periods of equal phones, one row each, from the verdicts on all phone change requests.

    Of accepted requests that a rep sent at the same time, the one with the greatest id counts. A period lasts until
    the next one begins.
    """
    kept = (verdicts.filter((F.col("reason") == F.lit("accepted")) & F.col("matched"))
            .groupBy("rep_id", "submitted_at").agg(F.max_by("stored_phone", "request_id").alias("phone")))
    line = (["rep_id"], F.date_trunc("MONTH", "submitted_at"), ["submitted_at"])
    kept = lines.last_known(kept, *line, F.col("phone"), "previous", before=True)
    begins = F.when(F.col("phone").eqNullSafe(F.col("previous")), F.lit(0)).otherwise(F.lit(1))
    periods = (lines.running_total(kept, *line, begins, "period_no").groupBy("rep_id", "period_no")
               .agg(F.any_value("phone").alias("phone"), F.min("submitted_at").alias("valid_from"), F.count(F.lit(1)).alias("requests")))
    following = periods.select("rep_id", (F.col("period_no") - 1).alias("period_no"), F.col("valid_from").alias("valid_to"))
    return (periods.join(following, ["rep_id", "period_no"], "left")
            .select("rep_id", F.col("period_no").cast("int").alias("period_no"), "phone", "valid_from", "valid_to", "requests"))
