"""One-hot encoding and feature assembly, dropping the first level of each categorical column."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from stormledger.operators.profiling import count_values
from stormledger.sources import folders
from stormledger.workspace import create_local_dataframe


def _string_array_literal(values: Sequence[str]) -> Column:
    """Build a string array literal, sending it to the JVM in one call instead of per element."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def describe_levels(
    weighted_df: DataFrame, categorical_cols: Sequence[str], first_slot: int
) -> DataFrame:
    """Return each level's row count, dummy ``feature`` name and feature vector index (``slot``).

    Levels are sorted by code point. The first level of each column is the baseline, with no dummy.
    """
    levels = count_values(weighted_df, categorical_cols).withColumnRenamed(
        "dimension", "column_name"
    )
    is_dummy = (
        row_number().over(Window.partitionBy("column_name").orderBy("category")) > 1
    )
    column_position = array_position(lit(list(categorical_cols)), col("column_name"))
    feature_index = (
        count("feature").over(Window.orderBy(column_position, "category"))
        + first_slot
        - 1
    )
    return levels.withColumn(
        "feature", when(is_dummy, concat_ws("_", "column_name", "category"))
    ).withColumn("slot", when(isnotnull("feature"), feature_index.cast("int")))


@dataclass(frozen=True)
class Encoding:
    """Feature vector layout: the ``numeric`` columns, then each categorical column's ``dummies``.

    Null numeric values are encoded as 0. Null, baseline and unseen categories are all zeros.
    """

    numeric: Sequence[str]
    dummies: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
        max_levels: int | None = None,
    ) -> "Encoding":
        """Fit an encoding on all distinct levels of ``categorical_cols`` in ``df``.

        The feature vector grows with the number of levels. Set ``max_levels`` to raise a
        ``ValueError`` when an ID or free-text column is mistakenly treated as categorical.
        """
        levels = (
            df.unpivot([], list(categorical_cols), "column_name", "category")
            .dropna()
            .distinct()
        )
        if max_levels is not None and levels.count() > max_levels:
            raise ValueError(
                f"There are more than {max_levels} levels of {list(categorical_cols)}"
            )
        return cls.from_levels(levels, numeric_cols, categorical_cols)

    @classmethod
    def from_levels(
        cls,
        levels: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str],
    ) -> "Encoding":
        """Build an encoding from a levels table, such as saved :func:`describe_levels` output."""
        level_rows = levels.filter(isnotnull("category")).collect()
        dummies = {
            column: sorted(
                level.category for level in level_rows if level.column_name == column
            )[1:]
            for column in categorical_cols
        }
        return cls(list(numeric_cols), dummies)

    @property
    def columns(self) -> list[str]:
        """The input column names."""
        return [*self.numeric, *self.dummies]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        dummy_names = [
            f"{name}_{level}"
            for name, levels in self.dummies.items()
            for level in levels
        ]
        return [*self.numeric, *dummy_names]

    def slots(self, column: str) -> range:
        """Return the feature vector indices for an input column."""
        widths = {name: len(self.dummies.get(name, [name])) for name in self.columns}
        start = sum(widths[name] for name in self.columns[: self.columns.index(column)])
        return range(start, start + widths[column])

    def without(self, column: str) -> "Encoding":
        """Return a copy of this encoding with one input column removed."""
        return Encoding(
            [name for name in self.numeric if name != column],
            {name: levels for name, levels in self.dummies.items() if name != column},
        )

    def name_of(self, index_col: str) -> Column:
        """Look up the feature name for the vector index in ``index_col``."""
        return get(_string_array_literal(self.names), index_col)

    def number(self, column: str) -> Column:
        """Cast a numeric column to double, replacing nulls with 0."""
        return expr(f"coalesce(double({column}), 0)")

    def dummy_number(self, column: str) -> Column:
        """Return the 1-based index of a categorical column's active dummy, or 0 if it has none."""
        levels = _string_array_literal(self.dummies[column])
        return zeroifnull(array_position(levels, col(column))).cast("int")

    def inputs(self) -> Column:
        """Return a compact struct of normalized inputs that maps one-to-one to feature vectors."""
        numeric_exprs = [self.number(name).alias(name) for name in self.numeric]
        categorical_exprs = [
            when(self.dummy_number(c) > 0, col(c)).alias(c) for c in self.dummies
        ]
        return struct(*numeric_exprs, *categorical_exprs).alias("inputs")

    def require_numbers(self, df: DataFrame) -> None:
        """Raise a ``TypeError`` if a numeric feature has a non-numeric type in ``df``."""
        schema = df.schema
        if invalid_cols := [
            n for n in self.numeric if not isinstance(schema[n].dataType, NumericType)
        ]:
            raise TypeError(f"Features must be numeric: {', '.join(invalid_cols)}")

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the encoded ``features`` array column."""
        self.require_numbers(df)

        def one_hot_encode(column: str) -> Column:
            # Every one-hot vector is a slice of an array with a single 1, zero-padded on each side.
            width = len(self.dummies[column])
            zeros = array_repeat(lit(0.0), width)
            padded = concat(zeros, array(lit(1.0)), zeros)
            return F.slice(padded, width + 2 - self.dummy_number(column), width)

        numeric_features = array(*map(self.number, self.numeric))
        return df.withColumn(
            "features", concat(numeric_features, *map(one_hot_encode, self.dummies))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding as a single line of JSON."""
        json_df = create_local_dataframe(
            spark, [(json.dumps(asdict(self)),)], "value string"
        )
        folders.get_overwrite_writer(json_df).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        return cls(**json.loads(spark.read.text(path).first().value))
