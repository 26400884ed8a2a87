"""Producer-side jobs over raw device records (``device_records``).

Each job takes the Spark session and the folder holding the tables, and
returns a DataFrame.  Jobs that store results write them under the shared
work folder (``spark.checkpoint.dir``), one fresh folder per run, and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenlake.operators import readings as R
from lumenlake.operators.arrivals import lateness_by_gateway
from lumenlake.operators.messages import with_message_errors
from lumenlake.operators.recovery import latest_buildings, recovery_report, repaired_records
from lumenlake.session import new_run_dir, read_table, stored, use_utc
from lumenlake.sources.records import RECORD_FIELDS, record_fields
from lumenlake.sources.store import BRONZE_SCHEMA, LETTERS_SCHEMA, Table, path_exists, with_appended
from lumenlake.sources.topic import TOPIC_SCHEMA, append_messages


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "device_records")


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record with its failing labels and whether it is accepted."""
    return R.validate_records(_records(spark, tables_dir))


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write accepted and rejected records to two outputs in one pass; return both.

    One write partitioned by route produces the two outputs, so the records
    are scanned and validated once.
    """
    routed = R.route_records(_records(spark, tables_dir))
    path = new_run_dir(spark, "routes")
    routed.write.partitionBy("route").parquet(path)
    return spark.read.schema(routed.schema).parquet(path).select(routed.columns)


def bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted, typed records to a Bronze table and read it back."""
    bronze = R.bronze_records(_records(spark, tables_dir))
    return Table(spark, new_run_dir(spark, "bronze"), BRONZE_SCHEMA).append(bronze)


def dead_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every rejected record to the dead-letter table and read it back."""
    letters = R.dead_letters(_records(spark, tables_dir))
    path = new_run_dir(spark, "dead_letter")
    letters.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def publish(records: DataFrame, topic: DataFrame, topic_dir: str) -> None:
    """Append accepted records to the topic in order of arrival; ``topic`` is what it holds so far."""
    append_messages(R.publish_messages(records), topic, topic_dir, ["received_at", "record_id"])


def recover_letters(letters: DataFrame, records: DataFrame, topic_dir: str, remaining: Table) -> DataFrame:
    """Publish the dead letters that pass once repaired, and keep the others in ``remaining``.

    ``records`` are all device records; they tell each meter's building.  Records
    that the topic holds already are not published again.  Returns the report on
    every letter.
    """
    spark = letters.sparkSession
    repaired = stored(repaired_records(letters, latest_buildings(R.bronze_records(records))), "repaired")
    report = stored(recovery_report(repaired), "recovery")
    topic = with_appended(spark.createDataFrame([], f"{TOPIC_SCHEMA}, record_id long"), topic_dir)
    publish(repaired.join(topic, "record_id", "left_anti"), topic, topic_dir)
    failed = report.where("not recovered").select("record_id", F.array_join("errors", ", ").alias("error"))
    rest = repaired.select("record_id", F.col("letter").alias("data")).join(failed, "record_id")
    remaining.overwrite(rest.withColumn("failed_at", F.current_timestamp()))
    return report


def replay_dead_letters(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Recover rejected device records from the stored dead letters and publish them.

    ``store_dir`` keeps dead letters and the topic between runs; by default each
    run starts anew.
    """
    records, store = _records(spark, tables_dir), store_dir or new_run_dir(spark, "recovery")
    letters = f"{store}/dead_letters"
    if not path_exists(spark, letters):
        R.dead_letters(records).write.parquet(letters)
    return recover_letters(spark.read.parquet(letters), records, f"{store}/topic", Table(spark, f"{store}/unrecovered", LETTERS_SCHEMA))


def publish_messages(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Append accepted records as keyed JSON messages to a topic log; return the log.

    ``topic_dir`` names the log; by default each run starts a new one.
    """
    path = topic_dir or new_run_dir(spark, "topic")
    publish(_records(spark, tables_dir), with_appended(spark.createDataFrame([], TOPIC_SCHEMA), path), path)
    return spark.read.parquet(path).select(
        "record_id", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def produce_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: publish accepted records, dead-letter the rest, count both.

    Messages and dead letters come out of one validated pass, written as one
    table partitioned by outcome.  A failing write fails the job.
    """
    records = _records(spark, tables_dir)
    v = R.with_validation(records, record_fields(records))
    ok = F.col("accepted")
    sent = [R.format_micros(F.col(c)).alias(c) if c == "received_at" else F.col(c) for c in RECORD_FIELDS]
    out = v.select(
        "record_id",
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.when(ok, F.col("meter_id").cast("binary")).alias("key"),
        F.when(ok, R.message_value(F.col("meter_id"), F.col("building"), F.col("kwh_value"),
                                   F.col("ts_value")).cast("binary")).alias("value"),
        F.when(~ok, F.to_json(F.struct(*sent), {"ignoreNullFields": "false"})).alias("data"),
        F.when(~ok, F.array_join("errors", ", ")).alias("error"),
        F.when(~ok, F.current_timestamp()).alias("failed_at"),
    )
    path = new_run_dir(spark, "produced")
    out.write.partitionBy("outcome").parquet(path)
    written = spark.read.schema(out.schema).parquet(path)
    counts = written.agg(
        F.count_if(F.col("outcome") == "accepted").alias("a"),
        F.count_distinct(F.when(F.col("outcome") == "accepted", F.col("record_id"))).alias("ad"),
        F.count_if(F.col("outcome") == "rejected").alias("r"),
        F.count_distinct(F.when(F.col("outcome") == "rejected", F.col("record_id"))).alias("rd"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit("accepted").alias("outcome"), F.col("a").alias("records"), F.col("ad").alias("distinct_records")),
        F.struct(F.lit("rejected").alias("outcome"), F.col("r").alias("records"), F.col("rd").alias("distinct_records")),
    )))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, accepted and rejected, plus messages consumable from the topic."""
    records = _records(spark, tables_dir)
    v = R.with_validation(records, record_fields(records)).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
    topic = with_message_errors(read_table(spark, tables_dir, "meter_topic")).agg(
        F.count(F.lit(1)).alias("consumed"),
        F.count_if("decodable").alias("decodable"),
    )
    return v.select(
        "records", "accepted", "rejected",
        topic.select("consumed").scalar().alias("consumed"),
        topic.select("decodable").scalar().alias("decodable"),
    )


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per error label, with the share of all records."""
    return R.error_label_counts(_records(spark, tables_dir))


def reject_share_by_building(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per building as sent: records, rejected and the rejected share."""
    return R.reject_share_by_building(_records(spark, tables_dir))


def record_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields devices send beyond the reading schema, and in how many records."""
    return R.extra_field_counts(_records(spark, tables_dir))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late each gateway's records arrive, to choose how long a stream should wait."""
    return lateness_by_gateway(_records(spark, tables_dir))


def dedup_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted readings, one per meter and time: the earliest to arrive."""
    return R.dedup_readings(R.bronze_records(_records(spark, tables_dir)))


def building_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per building consumption over valid, distinct readings of the raw records."""
    return R.gold_rollup(R.silver_from_bronze(R.bronze_records(_records(spark, tables_dir))))


def silver_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter and deduplicate Bronze into Silver; overwrite the table and read it back."""
    silver = R.silver_from_bronze(R.bronze_records(_records(spark, tables_dir)))
    return Table(spark, new_run_dir(spark, "silver")).overwrite(silver)


def silver_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append newly arrived valid readings to Silver without repeating a meter-time pair."""
    use_utc(spark)
    table = Table(spark, new_run_dir(spark, "silver"))
    table.overwrite(read_table(spark, tables_dir, "silver_readings").select(*R.READING_COLUMNS))
    new_rows = R.silver_from_bronze(R.bronze_records(_records(spark, tables_dir)))
    existing = table.read()
    fresh = new_rows.join(existing.select("meter_id", "timestamp"), ["meter_id", "timestamp"], "left_anti")
    return table.append(fresh.select(*R.READING_COLUMNS))
