"""Short-term forecast of units sold per product and day.

A weekday profile: the forecast for a day is the product's average units on
the same weekday over the last ``weeks`` weeks before the cutoff, days
without sales counting as zero. It needs only one aggregation per product,
so it scales with the number of products, and it captures the strong weekly
rhythm of store sales.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weekday_profile_forecast(
    daily: DataFrame,
    horizon: int = 7,
    weeks: int = 4,
    cutoff: datetime.date | None = None,
) -> DataFrame:
    """``(product_id, forecast_date, units_forecast)`` for ``horizon`` days after ``cutoff``.

    ``daily`` holds ``(sale_date, product_id, units)``; rows with a NULL date
    are ignored. ``cutoff`` defaults to the last sale date. Every product
    sold within the ``weeks`` weeks up to the cutoff gets a forecast for
    each of the ``horizon`` days.
    """
    dated = daily.filter(F.col("sale_date").isNotNull())
    if cutoff is None:
        cutoff = dated.agg(F.max("sale_date")).first()[0]
    start = cutoff - datetime.timedelta(days=7 * weeks - 1)
    hist = dated.filter(F.col("sale_date").between(F.lit(start), F.lit(cutoff)))
    dow = F.dayofweek("sale_date")
    per_day = hist.groupBy("product_id").agg(
        *[F.sum(F.when(dow == k, F.col("units"))).alias(f"d{k}") for k in range(1, 8)]
    )
    days = [cutoff + datetime.timedelta(days=i) for i in range(1, horizon + 1)]
    # Sunday is 1 in dayofweek; Python's isoweekday has Monday 1 and Sunday 7.
    slots = F.array(
        *[F.struct(F.lit(d).alias("forecast_date"), F.lit(d.isoweekday() % 7 + 1).alias("dow")) for d in days]
    )
    exploded = per_day.select("product_id", *[f"d{k}" for k in range(1, 8)], F.inline(slots))
    total = F.coalesce(
        F.element_at(F.array(*[F.col(f"d{k}") for k in range(1, 8)]), F.col("dow")), F.lit(0)
    )
    return exploded.select(
        "product_id",
        "forecast_date",
        (total.cast("decimal(28,3)") / F.lit(weeks)).cast("decimal(28,3)").alias("units_forecast"),
    )
