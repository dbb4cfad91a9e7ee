"""How long non-compliance reports stay open.

Open reports count too: all that is known of them is that they have lasted so
long already.  The Kaplan-Meier estimate uses both kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitewatch.operators.lifecycle import DETECTED

FORECAST_DAYS = 183


def episode_durations(events: DataFrame, documents: DataFrame, positions: DataFrame) -> DataFrame:
    """Days that each episode lasted, or has lasted up to its source's newest
    export, with the country of its report."""
    newest = positions.groupBy("source").agg(F.max("landed_at").alias("newest"))
    countries = documents.select("source_document_id", "country")
    rows = events.where(F.col("event_type") == DETECTED).join(newest, "source").join(countries, "source_document_id", "left")
    end = F.coalesce("resolved_at", "newest")
    days = F.datediff(F.to_date(end), F.to_date("detected_at")).alias("days")
    return rows.select("source_document_id", "detected_in_batch_id", "country", days, F.col("resolved_at").isNull().alias("is_open"))


def resolution_forecast(durations: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """For each open episode the probability that it is resolved within
    ``horizon`` days, by the episodes of its country; NULL if none of them
    lasted that long.

    Episodes are first counted per country and day, so the windows run over
    days of the calendar, not over episodes."""
    resolved = F.sum(F.when(F.col("is_open"), 0).otherwise(1)).alias("resolved")
    per_day = durations.groupBy("country", "days").agg(F.count(F.lit(1)).alias("n"), resolved)
    # Days at which the curve is read, too.
    asked = durations.where("is_open").select("country", "days").distinct()
    read_at = asked.union(asked.select("country", F.col("days") + horizon)).distinct()
    days = per_day.unionByName(read_at.select("*", F.lit(0).alias("n"), F.lit(0).alias("resolved")))
    days = days.groupBy("country", "days").agg(F.sum("n").alias("n"), F.sum("resolved").alias("resolved"))
    by_day = Window.partitionBy("country").orderBy("days")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    days = days.withColumn("at_risk", at_risk)
    stays = F.when(F.col("resolved") > 0, 1 - F.col("resolved") / F.col("at_risk")).otherwise(F.lit(1.0))
    curve = days.select("country", "days", "at_risk", F.product(stays).over(by_day).alias("open_share"))

    here, later = curve.alias("here"), curve.alias("later")
    same = F.col("here.country").eqNullSafe(F.col("later.country")) & (F.col("later.days") == F.col("here.days") + horizon)
    chance = F.when(F.col("later.at_risk") > 0, F.round(1 - F.col("later.open_share") / F.col("here.open_share"), 6))
    chances = here.join(later, same).select(F.col("here.country").alias("of"), F.col("here.days").alias("after"), chance.alias("probability"))
    rows = durations.where("is_open")
    out = rows.join(chances, rows["country"].eqNullSafe(chances["of"]) & (rows["days"] == chances["after"]), "left")
    return out.select("source_document_id", "detected_in_batch_id", "country", F.col("days").alias("days_open"), "probability")
