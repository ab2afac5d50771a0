"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the output of the previous stage. All stages except the last preserve the input columns.
See each operator's docstring for how it handles nulls, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from stormledger.llm.exact_dedup import drop_exact_duplicates
from stormledger.llm.mixing import balanced_weights, mix_sources
from stormledger.llm.near_dedup import drop_near_duplicates
from stormledger.llm.packing import place_pieces, stored_order
from stormledger.llm.queries import (
    PACKING_WINDOW,
    read_corpus_table,
    fit_model_on_stored_labels,
    training_pieces,
)
from stormledger.session import build_session
from stormledger.workspace import output_path, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labels."""
    return fit_model_on_stored_labels(spark, sf_dir).drop_toxic(docs)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the smallest id in each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and interleave the selected documents."""
    return mix_sources(docs, balanced_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences, following the order from source mixing."""
    return place_pieces(training_pieces(docs), PACKING_WINDOW, order=stored_order(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under the stage's name."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), output_path(spark, output_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data-dir", required=True, help="holds documents and labels")
    parser.add_argument("--output-dir", required=True)
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir, args.output_dir)
