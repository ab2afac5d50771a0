"""Views of the recorded feed, for debugging incomplete downloads and inspecting page contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stormledger.schemas import DISASTER, field_name
from stormledger.sources import feed_pages, feed_pulls
from stormledger.sources.live_feed import OK_STATUS
from stormledger.sources.tables import read_responses

# Matches numbers that may overflow a double, which Spark would serialize as "Infinity".
_HUGE_NUMBER = r"[0-9](?:[Ee]\+?[0-9]{3}|[0-9]{199})"


def explode_pages(responses: DataFrame) -> DataFrame:
    """Explode successful responses into one row per record, with the record as a JSON string.

    Objects are extracted from the response body, because serializing a variant would turn ``7.0``
    into ``7``.
    """
    ok_responses = responses.filter(col("status_code") == OK_STATUS)
    pages = feed_pages.with_record_list(
        ok_responses, in_python=f"body_text RLIKE r'{_HUGE_NUMBER}'"
    )
    list_json = "from_json(body_text, 'map<string, string>')[entity_key]"
    elements = f"""arrays_zip(
        try_variant_get(record_list, '$', 'array<variant>'),
        coalesce(record_texts, from_json({list_json}, 'array<string>'))
    )"""
    records = pages.selectExpr(
        "*", f"posexplode({elements}) AS (record_index, element)"
    )
    variant, raw_json = "element.`0`", "element.`1`"
    disaster_expr = f"try_variant_get({variant}, '$.{field_name(DISASTER)}')"
    has_raw_json = f"isnotnull(record_texts) OR isnotnull(try_variant_get({variant}, '$', 'struct<>'))"
    return records.select(
        "response_id",
        "record_index",
        "source_name",
        "entity_key",
        feed_pages.json_integer(disaster_expr).alias(DISASTER),
        expr(
            f"if({has_raw_json}, {raw_json}, coalesce(to_json({variant}), 'null')) AS record_json"
        ),
    )


def feed_pull_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's outcome, final offset and record count.

    The outcome is ``complete``, ``missing_page``, ``busy``, ``http_error`` or ``bad_body``.
    """
    classified_responses = feed_pulls.assess_responses(read_responses(spark, data_dir))
    return feed_pulls.summarise_pulls(feed_pulls.pages_read(classified_responses))


def feed_envelope_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all pages, regardless of envelope key or pull outcome."""
    return explode_pages(read_responses(spark, data_dir))
