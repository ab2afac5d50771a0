"""Readers for the stored Parquet tables, using explicit schemas."""

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from stormledger.functions.parsing import parse_amount, parse_timestamp
from stormledger.operators.copies import count_copies
from stormledger.operators.joins import find_hot_keys
from stormledger.operators.partitions import repartition_small_scan
from stormledger.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    DECLARATIONS,
    DISASTER,
    FEED_RESPONSES,
    PROJECTS,
    SUMMARIES,
    TABLE_SCHEMAS,
)
from stormledger.workspace import materialize


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, leaving dates and amounts as strings."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded responses with enough partitions to parse their bodies on all cores."""
    return repartition_small_scan(read_table(spark, data_dir, FEED_RESPONSES))


def get_text_parsers(df: DataFrame) -> dict[str, Column]:
    """Return a parsing expression for each string-typed date and amount column of ``df``."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    date_exprs = {
        name: parse_timestamp(name) for name in string_cols if name in DATE_COLUMNS
    }
    amount_exprs = {
        name: parse_amount(name) for name in string_cols if name in AMOUNT_COLUMNS
    }
    return date_exprs | amount_exprs


def parse_text_columns(df: DataFrame) -> DataFrame:
    """Parse string dates and amounts into timestamps and doubles; invalid values become null."""
    return df.withColumns(get_text_parsers(df))


class Sources:
    """Lazy access to the three source tables, with dates and amounts parsed."""

    def __init__(self, read_source: Callable[[str], DataFrame]):
        """``read_source`` takes a source name and returns its DataFrame, raw or parsed."""
        self._read = cache(read_source)

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> "Sources":
        """Create sources backed by the Parquet tables in ``data_dir``."""
        return cls(lambda name: read_table(spark, data_dir, name))

    def unparsed(self, name: str) -> DataFrame:
        """Return a source without applying any parsing."""
        return self._read(name)

    def counted_once(self) -> "Sources":
        """Return a copy with :attr:`distinct_declarations` materialized, for jobs that reuse it."""
        sources = Sources(self._read)
        sources.distinct_declarations = materialize(
            self.distinct_declarations, "counted"
        )
        return sources

    @cached_property
    def distinct_declarations(self) -> DataFrame:
        """The distinct raw declarations, weighted by their number of occurrences."""
        raw_df = self.unparsed(DECLARATIONS)
        return count_copies(raw_df, *raw_df.columns)

    @cached_property
    def declarations(self) -> DataFrame:
        """One row per area covered by a disaster declaration."""
        return parse_text_columns(self.unparsed(DECLARATIONS))

    @cached_property
    def projects(self) -> DataFrame:
        """One row per project funded by public assistance."""
        return parse_text_columns(self.unparsed(PROJECTS))

    @cached_property
    def summaries(self) -> DataFrame:
        """Funding totals, normally one row per disaster."""
        return parse_text_columns(self.unparsed(SUMMARIES))

    @cached_property
    def hot_disasters(self) -> list[int | None]:
        """Skewed disaster keys in the declarations, which require salting in joins."""
        return find_hot_keys(self.unparsed(DECLARATIONS), DISASTER)

    @cached_property
    def crowded_disasters(self) -> list[int | None]:
        """Skewed disaster keys with too many summaries to join in one task; normally empty."""
        return find_hot_keys(self.unparsed(SUMMARIES), DISASTER)
