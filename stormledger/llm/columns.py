"""Column helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

ROW_COLUMN = "row"


def doc_id() -> Column:
    """Return the document id as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return the text as UTF-8 binary, so that invalid bytes cannot fail a Python task."""
    return text().cast("binary").alias("text")


def row_struct() -> Column:
    """Pack all input columns into a struct to avoid name collisions with temporary columns."""
    return struct("*").alias(ROW_COLUMN)


def unpack_row_struct(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand :func:`row_struct` and append ``result_cols``, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(ROW_COLUMN)[name].alias(name) for name in fields), *result_cols
    )


def uniform_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*columns, lit(seed)), 11) / float(2**53)
