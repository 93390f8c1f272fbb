"""How many flights airlines have in the air at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_flights(staged: DataFrame) -> DataFrame:
    """The busiest moment of every airline and departure month.

    Rows with the same airline, airports and departure are fares of one flight,
    which lands at their latest arrival.  A flight counts from its departure
    until just before it lands.  Returns airline, departure_year,
    departure_month, flights, peak_flights and peak_at.

    Take-offs and landings are added up per moment first.  Each day is then
    counted by itself, starting from what the days before left in the air, so
    no task ever holds more than the moments of one day.
    """
    flights = staged.groupBy("airline", "source", "destination", "departure_date_time").agg(F.max("arrival_date_time").alias("lands"))
    changes = F.array(
        F.struct(F.col("departure_date_time").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("lands").alias("moment"), F.lit(-1).alias("change")))
    moments = flights.select("airline", F.inline(changes)).groupBy("airline", "moment", "change").agg(
        F.sum("change").alias("sum")).withColumn("day", F.to_date("moment"))
    days = moments.groupBy("airline", "day").agg(F.sum("sum").alias("sum"))
    earlier = Window.partitionBy("airline").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("airline", "day", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    # Landings (-1) come before take-offs of the same moment.
    so_far = F.sum("sum").over(Window.partitionBy("airline", "day").orderBy("moment", "change"))
    in_air = moments.withColumn("in_day", so_far).filter("change = 1").join(carried, ["airline", "day"])
    busiest = F.min(F.struct((-F.col("in_day") - F.col("carried")).alias("less"), F.col("moment")))
    return in_air.groupBy("airline", F.year("day").alias("departure_year"), F.month("day").alias("departure_month")).agg(
        F.sum("sum").alias("flights"), busiest.alias("busiest"),
    ).select("airline", "departure_year", "departure_month", "flights",
             (-F.col("busiest.less")).alias("peak_flights"), F.col("busiest.moment").alias("peak_at"))
