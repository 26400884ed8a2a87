"""Exact medians and percentiles per group, also where one group holds most rows.

Equal values are counted first.  The distinct ones are then sorted across all
tasks, so a large group spans many of them.  Running totals per task tell which
task holds the wanted place, and only its values are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenlake.session import stored


def values_at(rows: DataFrame, group: str, value: str, wanted: DataFrame) -> DataFrame:
    """(group, place, value) for each wanted (group, place): the value at that place in ascending order.

    Places count from 1; those beyond a group's end give no row.  Groups and
    values must not be null.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("own"))
    sorted_values = stored(counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()), "sorted_values")
    parts = sorted_values.groupBy(group, "part").agg(F.sum("own").alias("held"))
    parts = parts.withColumn("before", F.sum("held").over(Window.partitionBy(group).orderBy("part")) - F.col("held"))
    hits = stored(parts.join(wanted, group).where("place > before and place <= before + held").select(group, "part", "before", "place"), "wanted_places")
    ranked = sorted_values.join(hits.select(group, "part", "before").distinct(), [group, "part"])
    ranked = ranked.withColumn("through", F.col("before") + F.sum("own").over(Window.partitionBy(group, "part").orderBy(value)))
    return ranked.drop("before").join(hits, [group, "part"]).where("place <= through and place > through - own").select(group, "place", value)


def medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(group, median) of each group's values; of an even number, the mean of the middle two."""
    n = F.col("n")
    middle = F.explode(F.array_distinct(F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1))).alias("place")
    wanted = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n")).select(group, middle)
    return values_at(rows, group, value, wanted).groupBy(group).agg(F.avg(value).alias("median"))
