"""Streaming ingestion of project records from feed pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bitwise_not, col, desc, row_number

from stormledger.operators.partitions import repartition_small_scan
from stormledger.plans.ingestion.landing import declared_in_scope
from stormledger.schemas import FEED_RESPONSES, PROJECTS, TABLE_SCHEMAS, field_name
from stormledger.sources import feed_pages
from stormledger.sources.live_feed import OK_STATUS
from stormledger.streaming.runner import StreamJob, read_stream

_PAGE = ("pull_id", "page_skip")


def page_records(responses: DataFrame) -> DataFrame:
    """Extract in-scope projects from each page's valid response with the lowest ``response_id``.

    Each row includes its ``response_id``. Every valid page yields at least one row, using a
    placeholder that is not ``in_scope`` if necessary, so the upsert always replaces rows
    previously stored for that page from a higher ``response_id``.
    """
    columns = TABLE_SCHEMAS[PROJECTS].names
    declared_records = feed_pages.declared_records([*columns, "declaration_date"])
    page_window = Window.partitionBy(*_PAGE).orderBy(desc("valid_body"), "response_id")
    records_df = (
        feed_pages.with_record_list(repartition_small_scan(responses))
        .select(*_PAGE, "response_id", "valid_body", declared_records.alias("declared"))
        .withColumn("place", row_number().over(page_window))
        .filter("place = 1 AND valid_body")
        .selectExpr(
            *_PAGE,
            "response_id",
            "posexplode_outer(declared) AS (record_index, record)",
        )
        .withColumn(
            "in_scope", declared_in_scope(f"record.{field_name('declaration_date')}")
        )
        .filter("in_scope OR coalesce(record_index, 0) = 0")
    )
    return records_df.withColumns(feed_pages.record_columns("record", columns)).drop(
        "record"
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert projects declared since 2010, deduplicating retried and redelivered pages.

    Each page uses the successful response with the lowest ``response_id``, even if it arrives last.
    """
    responses = read_stream(spark, data_dir, FEED_RESPONSES).filter(
        (col("source_name") == PROJECTS) & (col("status_code") == OK_STATUS)
    )
    job = StreamJob(spark, "feed_projects", output_dir, interval)
    target_table = job.keyed_table(_PAGE, version=[bitwise_not("response_id")])
    upserted_df = job.upsert(responses, target_table, page_records)
    return upserted_df.filter("in_scope").drop("response_id", "in_scope")
