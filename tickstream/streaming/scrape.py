"""The scraper's publishing stage as a stream: new quote pages become log records.

The file sink's commit log makes the output exactly-once: across a restart no page
is published twice or skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.plans.quotes import envelope_records, pages_as_records
from tickstream.schemas import ENVELOPE_COLUMNS, QUOTE_PAGES
from tickstream.session import use_utc
from tickstream.sources.log import ANY_FILE_AGE
from tickstream.streaming.control import trigger_options


def pages_stream(spark: SparkSession, path: str, max_files_per_trigger: int = None) -> DataFrame:
    """New page files under `path` (a folder or a glob), read with the fixed schema."""
    reader = spark.readStream.schema(QUOTE_PAGES).options(**ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def start_scrape_to_log(
    spark: SparkSession,
    pages: DataFrame,
    log_path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append one envelope record per quoting page to a Parquet file log."""
    use_utc(spark)
    records = envelope_records(pages_as_records(pages, with_position=True))
    out = records.select(*ENVELOPE_COLUMNS).withColumn("date", F.to_date("timestamp"))
    return (
        out.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", f"{checkpoint}/stream")
        .partitionBy("date")
        .outputMode("append")
        .trigger(**trigger_options(available_now))
        .start()
    )
