"""Download the three sources from the live API and land them."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stormledger.plans.facts.csv_jobs import write_model_data
from stormledger.plans.ingestion.landing import (
    FIRST_DAY,
    land_missing_sources,
    missing_sources,
)
from stormledger.schemas import (
    DECLARATIONS,
    FEED_RESPONSES,
    PROJECTS,
    SOURCE_NAMES,
    SUMMARIES,
)
from stormledger.sources.live_feed import FeedClient, fetch_pulls
from stormledger.workspace import create_local_dataframe, scratch_path

logger = logging.getLogger(__name__)

# Base URL of the public OpenFEMA API and the endpoint for each source.
SERVICE_URL = "https://www.fema.gov/api/open"
ENDPOINTS = {
    DECLARATIONS: "v2/DisasterDeclarationsSummaries",
    PROJECTS: "v2/PublicAssistanceFundedProjectsDetails",
    SUMMARIES: "v1/FemaWebDisasterSummaries",
}
# Server-side filter for the two sources that have a declaration date.
DATE_FILTER = f"declarationDate ge '{FIRST_DAY}T00:00:00.000z'"
# Offset pagination requires the same sort order across all requests.
RECORD_ORDER = "id"


def plan_pulls(spark: SparkSession, service_url: str = SERVICE_URL) -> DataFrame:
    """Return one pull per source, with the schema that ``fetch_pulls`` expects."""
    pulls = [
        (
            name,
            0,
            f"{service_url.rstrip('/')}/{ENDPOINTS[name]}",
            None if name == SUMMARIES else DATE_FILTER,
            RECORD_ORDER,
        )
        for name in SOURCE_NAMES
    ]
    schema = "source_name string, pull_id bigint, url string, row_filter string, order_by string"
    return create_local_dataframe(spark, pulls, schema)


def download_pulls(
    pulls: DataFrame,
    output_dir: str,
    client: FeedClient = FeedClient(),
    route: Column | None = None,
) -> DataFrame:
    """Fetch and land the sources missing from ``output_dir``; return a report on all three."""
    spark = pulls.sparkSession
    pending_pulls = pulls.filter(
        col("source_name").isin(missing_sources(spark, output_dir))
    )
    responses = fetch_pulls(
        pending_pulls, scratch_path(spark, FEED_RESPONSES), client, route
    )
    return land_missing_sources(responses, output_dir, filtered_by_service=True)


def download_sources(
    spark: SparkSession,
    service_url: str,
    output_dir: str,
    client: FeedClient = FeedClient(),
) -> DataFrame:
    """Run :func:`download_pulls` for the three endpoints under ``service_url``."""
    return download_pulls(plan_pulls(spark, service_url), output_dir, client)


def download_model_data(
    pulls: DataFrame,
    download_dir: str,
    output_dir: str,
    client: FeedClient = FeedClient(),
    route: Column | None = None,
) -> DataFrame:
    """Run the production pipeline: fetch ``pulls`` and write the model table to ``output_dir``.

    The table is built from the landed CSV files. Each source's row count is logged after landing
    and again when it is read back. Returns the written rows.

    Raises:
        ValueError: A source landed no rows. The model table is left unchanged.
    """
    report_df = download_pulls(pulls, download_dir, client, route)
    report = report_df.select("source_name", "written_rows").collect()
    for source in report:
        logger.info("%s: %d rows landed", source.source_name, source.written_rows)
    if empty_sources := [
        source.source_name for source in report if not source.written_rows
    ]:
        raise ValueError(f"Nothing was landed for: {', '.join(empty_sources)}")
    return write_model_data(pulls.sparkSession, output_dir, download_dir)
