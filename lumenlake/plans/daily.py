"""Jobs over tables that outlive a run: daily loads, and the topic from producer to Gold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenlake.operators import quality as Q
from lumenlake.operators import readings as R
from lumenlake.plans.consumer import consume
from lumenlake.plans.lakehouse import publish_gold, silver_from_messages
from lumenlake.plans.producer import publish
from lumenlake.session import new_run_dir, read_table, use_utc
from lumenlake.sources.store import GOLD_SCHEMA, Table, path_exists, with_appended

LOADS_SCHEMA = "load_date date, records long, accepted long, silver_added long, silver_rows long"
SILVER_DAYS_SCHEMA = "meter_id string, building string, consumption_kwh double, timestamp timestamp, load_date date"


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


class DailyStore:
    """Bronze, dead letters, Silver and Gold in one folder, kept from run to run.

    A summary holds each day's measures of Silver by meter and building.  The
    quality gate and Gold come from it, so that neither reads earlier days of Silver.
    All but Gold are partitioned by the day that brought a row.  Days are
    replaced whole and listed in ``loads`` once they are complete, so a load
    that was cut off is simply made again.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark, self.folder, self.fmt, self.options = spark, folder.rstrip("/"), fmt, options or {}
        self.gold = Table(spark, f"{self.folder}/gold", GOLD_SCHEMA, fmt, options)

    def read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(path)

    def replace_days(self, name: str, rows: DataFrame) -> None:
        """Write whole days; files of other days stay as they are."""
        days = rows.hint("rebalance", "load_date").write.format(self.fmt).options(**self.options)
        days.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").save(f"{self.folder}/{name}")

    def loads(self) -> DataFrame:
        return self.read("loads", LOADS_SCHEMA)

    def _complete(self, rows: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(self.loads().select("load_date")), "load_date", "left_semi")

    def silver(self) -> DataFrame:
        """Silver of all complete loads, with the day that brought each row."""
        return self._complete(self.read("silver", SILVER_DAYS_SCHEMA))

    def _measured(self) -> DataFrame:
        silver = self.read("silver", SILVER_DAYS_SCHEMA)
        measures = [*Q.counted_measures(silver.select(*R.READING_COLUMNS)), *R.gold_parts()]
        return silver.groupBy("load_date", "building", "meter_id").agg(*measures)

    def summarize(self, days: list[date]) -> DataFrame:
        """Store the summary of these days, and of complete days that lack one; returns that of ``days``."""
        measured, stored = self._measured(), self.read("summary", _ddl(self._measured()))
        lacking = [r.load_date for r in self.loads().where("silver_added > 0").join(stored, "load_date", "left_anti").collect()]
        self.replace_days("summary", measured.where(F.col("load_date").isin(days + lacking)))
        return self.read("summary", _ddl(measured)).where(F.col("load_date").isin(days))

    def summary(self) -> DataFrame:
        """Measures of Silver by day, building and meter, for all complete loads."""
        return self._complete(self.read("summary", _ddl(self._measured())))


def load_new_days(store: DailyStore, records: DataFrame) -> DataFrame:
    """Load all days of ``records`` that the store lacks; returns one row per day loaded.

    Silver gets one reading per meter and time that it lacks, the earliest to
    arrive.  All days are loaded at once, with the result of one run per day.
    Gold follows if the quality gate passes.
    """
    spark, day = store.spark, F.to_date("received_at").alias("load_date")
    days = [r.load_date for r in records.select(day).distinct().join(store.loads(), "load_date", "left_anti").collect()]
    new = records.where(F.to_date("received_at").isin(days))
    bronze = R.bronze_records(new).select("*", day)
    store.replace_days("bronze", bronze)
    letters = R.dead_letters(new)
    store.replace_days("dead_letter", letters.select("*", F.to_date(F.get_json_object("data", "$.received_at")).alias("load_date")))
    stored = store.read("bronze", _ddl(bronze)).where(F.col("load_date").isin(days))
    first = R.earliest_per_key(R.silver_filter(stored), ["meter_id", "timestamp"], ["received_at", "record_id"], ["building", "consumption_kwh"])
    added = first.join(store.silver(), ["meter_id", "timestamp"], "left_anti").select(*R.READING_COLUMNS, day)
    store.replace_days("silver", added)

    rows_before = store.loads().agg(F.coalesce(F.sum("silver_added"), F.lit(0))).first()[0]
    silver_days = store.summarize(days).groupBy("load_date").agg(F.sum("rows").alias("silver_added"))
    counts = (new.groupBy(day).agg(F.count("*").alias("records"))
              .join(stored.groupBy("load_date").agg(F.count("*").alias("accepted")), "load_date", "left")
              .join(silver_days, "load_date", "left").na.fill(0))
    so_far = F.sum("silver_added").over(Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0))
    loaded = spark.createDataFrame(counts.withColumn("silver_rows", so_far + rows_before).select("load_date", "records", "accepted", "silver_added", "silver_rows").collect(), LOADS_SCHEMA)
    loaded.coalesce(1).write.format(store.fmt).options(**store.options).mode("append").save(f"{store.folder}/loads")
    publish_gold(store.silver().select(*R.READING_COLUMNS), store.gold, new_run_dir(spark, "failure_cases"), store.summary())
    return loaded


def daily_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Load each day of device records that the store in ``store_dir`` lacks.

    By default a run starts a new store.  Tables are kept in the given format.
    """
    use_utc(spark)
    store = DailyStore(spark, store_dir or new_run_dir(spark, "daily"), fmt, options)
    return load_new_days(store, read_table(spark, tables_dir, "device_records"))


def publish_and_consume(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the device records behind the topic's messages, consume all of it, and build Silver and Gold.

    ``topic_dir`` keeps published messages between runs.  Returns Gold over all
    of Silver; it is stored only if the quality gate passes.
    """
    use_utc(spark)
    run, records = new_run_dir(spark, "publish_and_consume"), read_table(spark, tables_dir, "device_records")
    topic, topic_dir = read_table(spark, tables_dir, "meter_topic"), topic_dir or f"{run}/topic"
    R.dead_letters(records).write.parquet(f"{run}/dead_letter")
    publish(records, with_appended(topic, topic_dir), topic_dir)
    accepted = consume(with_appended(topic, topic_dir), f"{run}/consumed")
    silver, gold = Table(spark, f"{run}/silver").overwrite(silver_from_messages(accepted)), Table(spark, f"{run}/gold", GOLD_SCHEMA)
    return gold.read() if publish_gold(silver, gold, f"{run}/failure_cases") else R.gold_rollup(silver)
