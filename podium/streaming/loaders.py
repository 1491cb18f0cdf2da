"""The streaming loaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.functions.text import normalize_text
from podium.operators import members as M
from podium.operators import results as R
from podium.operators import sheets as S
from podium.plans import loading as L
from podium.schemas import RESULTS_SCHEMA
from podium.sources import calendar as CAL
from podium.sources.sinks import append_new_rows, publish_table
from podium.streaming import file_stream, land_batch, read_landed


SHEET_BUCKETS = 64


def stream_result_sheets(spark: SparkSession, source_dir: str, schema, landing_path: str,
                         checkpoint: str, max_files: int | None = 1, buckets: int = SHEET_BUCKETS) -> StreamingQuery:
    """Conform result sheets as their rows arrive, in any order and batching.

    Sheets are dealt into buckets.  A batch conforms again only the buckets
    that its rows belong to, from all rows landed for them, so its cost follows
    the sheets it touches and decisions on a sheet always see the whole sheet.
    ``append_streamed_results`` stores what has been conformed.
    """
    bucket = F.pmod(F.xxhash64("path", "sheet"), F.lit(buckets)).cast("int")

    def conform(batch: DataFrame, batch_id: int) -> None:
        # rows of one bucket go together where they are few; large buckets are split over tasks
        land_batch(batch.withColumn("_bucket", bucket).hint("rebalance", "_bucket"), batch_id, f"{landing_path}/rows", ["_bucket", "_batch"])
        landed = spark.read.parquet(f"{landing_path}/rows")
        touched = [r[0] for r in landed.where(F.col("_batch") == batch_id).select("_bucket").distinct().collect()]
        rows = landed.where(F.col("_bucket").isin(touched) & (F.col("_batch") <= batch_id)).select(*schema.names)
        land_batch(S.conform_result_sheets(rows).withColumn("_bucket", bucket), batch_id, f"{landing_path}/conformed")
        land_batch(spark.createDataFrame([(b,) for b in touched], "_bucket int"), batch_id, f"{landing_path}/touched")

    return (file_stream(spark, source_dir, schema, max_files).writeStream
            .foreachBatch(conform).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def append_streamed_results(spark: SparkSession, landing_path: str, rules: DataFrame, table_path: str) -> DataFrame:
    """Append the conformed sheets' results whose key is new to the stored table; return those rows.

    Of a bucket of sheets, the batch that touched it last counts.  Called
    again, also after a stop in the middle, it appends nothing twice.
    """
    last = (spark.read.parquet(f"{landing_path}/touched").groupBy("_bucket").agg(F.max("_batch").alias("_batch")))
    conformed = spark.read.parquet(f"{landing_path}/conformed").join(last, ["_bucket", "_batch"]).drop("_bucket", "_batch")
    stored = spark.read.schema(RESULTS_SCHEMA).parquet(table_path)
    return L.append_results(R.new_results(R.enrich_results(conformed, rules), stored), table_path)


def stream_member_export(spark: SparkSession, source_dir: str, schema, out_path: str,
                         landing_path: str, checkpoint: str,
                         max_files: int | None = 1) -> StreamingQuery:
    """Apply member records as they arrive; ``out_path`` holds the published member table.

    A member shown after an earlier batch is withdrawn when a later record
    shares its name triple or identification code.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, landing_path)
        members = M.build_members(read_landed(spark, landing_path))
        publish_table(members, out_path)

    return (file_stream(spark, source_dir, schema, max_files).writeStream
            .foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_calendar_links(spark: SparkSession, source_dir: str, schema, out_path: str,
                          checkpoint: str, current_year: int, current_month: int,
                          max_files: int | None = 1) -> StreamingQuery:
    """Collect result-file links as calendar pages are fetched.

    Each batch appends only links not yet in the output (an anti join on
    (year, month, link), staged before the append), so pages fetched again
    and replayed batches add nothing; the state is the output table itself,
    not unbounded stream state.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        links = CAL.harvest_result_links(batch, current_year, current_month)
        append_new_rows(links, out_path, ["year", "month", "link"])

    return (file_stream(spark, source_dir, schema, max_files).writeStream
            .foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stream_member_updates(spark: SparkSession, source_dir: str, schema, changes_path: str,
                          checkpoint: str, max_files: int | None = 1) -> StreamingQuery:
    """Keep the newest register record of every person as records arrive, in any order.

    The stream's state holds one record a person: the one written last
    (recorded_at, then update_id), and how many there were.  Each batch stores
    only the people it changed; ``publish_members`` makes the member table.
    """
    fields = [c for c in schema.names if c not in ("ID", "recorded_at", "update_id")]

    def store(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, changes_path)

    newest = F.max(F.struct("recorded_at", "update_id", *fields)).alias("newest")
    return (file_stream(spark, source_dir, schema, max_files).groupBy("ID").agg(newest, F.count(F.lit(1)).alias("n_records"))
            .writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def publish_members(spark: SparkSession, changes_path: str, register: DataFrame, table_path: str,
                    club: str = M.DEFAULT_MEMBER_CLUB) -> DataFrame:
    """Publish the club's members as their newest records have them.

    A record replaces all older values, nulls included.  Who has moved to
    another club, or to none, has no row.  change is 'corrected' for people in
    ``register`` (ID), the export before the updates, and 'new' for others.
    """
    last = F.max(F.struct("_batch", "n_records", "newest")).alias("last")
    people = (spark.read.parquet(changes_path).groupBy(F.col("ID").alias("id")).agg(last)
              .select("id", "last.n_records", "last.newest.*"))
    text = [c for c in people.columns if c not in ("id", "n_records", "recorded_at", "update_id")]
    people = people.select("id", *[normalize_text(c).alias(c.lower()) for c in text], "recorded_at", "n_records")
    known = register.select(F.col("ID").alias("id")).distinct().withColumn("change", F.lit("corrected"))
    return publish_table(people.where(F.col("club_name").contains(club)).join(known, "id", "left")
                         .na.fill("new", ["change"]), table_path)
