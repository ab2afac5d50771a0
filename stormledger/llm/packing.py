"""Pack documents into fixed-length training sequences with little padding.

Only documents longer than the context window are split. Spark computes a histogram of piece
lengths, the packing plan is built from that histogram, and each piece is assigned to a sequence by
its index among pieces of the same length.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    input_file_block_start,
    input_file_name,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    struct,
    substring,
    when,
)

from stormledger.llm import columns
from stormledger.llm.numbering import with_cumulative_offset
from stormledger.llm.packing_plan import Pack, plan_packs
from stormledger.llm.scratch import literal_table, stored
from stormledger.llm.tokenizing import ID_TYPE, tokenize
from stormledger.operators.joins import skew_safe_join
from stormledger.operators.ranking import with_global_rank

_RUN_SCHEMA = (
    "length long, first long, pieces long, times long, sequence long, run_offset long"
)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into full windows plus a remainder.

    Each piece has ``doc_id``, ``start`` (its offset in the document), ``length``, ``doc_tokens``
    and ``ids``, encoded as little-endian 32-bit integers. Null or empty text yields only the EOS
    token, and duplicate rows yield duplicate pieces. Other columns are ignored.
    """
    token_bytes = ID_TYPE.itemsize
    start = col("start")
    doc_tokens = col("doc_tokens")
    tokens = tokenize(docs, tokenizer_path, eos_id)
    return (
        tokens.withColumn(
            "doc_tokens", (octet_length("ids") / token_bytes).cast("long")
        )
        .withColumn("start", explode(sequence(lit(0), doc_tokens - 1, lit(window))))
        .select(
            "doc_id",
            start,
            least(doc_tokens - start, lit(window)).alias("length"),
            doc_tokens,
            substring(
                "ids", (start * token_bytes + 1).cast("int"), window * token_bytes
            ).alias("ids"),
        )
    )


def _build_run_records(packs: Sequence[Pack]) -> list[dict]:
    """Build one record per run of each pack, with its piece range, first sequence id and offset."""
    runs = []
    assigned_counts = Counter()
    sequence_id = 0
    for pack in packs:
        offset = 0
        for length, count in pack.runs:
            num_pieces = pack.repeats * count
            piece_range = {
                "length": length,
                "first": assigned_counts[length],
                "pieces": num_pieces,
            }
            runs.append(
                piece_range
                | {"times": count, "sequence": sequence_id, "run_offset": offset}
            )
            assigned_counts[length] += num_pieces
            offset += length * count
        sequence_id += pack.repeats
    return runs


def _plan_layout(pieces: DataFrame, window: int, depth: int) -> DataFrame:
    """Plan packs from the length histogram and assign the pieces of each length in hash order."""
    histogram = np.zeros(window + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # The plan stays small: a few packs per length, regardless of the number of pieces.
    runs = literal_table(
        pieces.sparkSession,
        _build_run_records(plan_packs(histogram, depth)),
        _RUN_SCHEMA,
    )

    sort_key = columns.uniform_hash("doc_id", "start")
    tiebreakers = ["doc_id", "start", "piece"]
    numbered = with_cumulative_offset(
        pieces, "number", "length", sort_key, tiebreakers, lit(1)
    )
    index_in_run = col("number") - col("first")
    per_sequence = col("times")
    with_runs = numbered.join(broadcast(runs), "length")
    return with_runs.filter(index_in_run.between(0, col("pieces") - 1)).select(
        *tiebreakers,
        (col("sequence") + call_function("div", index_in_run, per_sequence)).alias(
            "sequence_id"
        ),
        (col("run_offset") + index_in_run % per_sequence * col("length")).alias(
            "offset"
        ),
    )


def _renumber_sequences(layout: DataFrame, order: DataFrame) -> DataFrame:
    """Renumber sequences by the position of the document that contains their longest piece."""
    layout = stored(layout, "layout")
    positions = order.groupBy("doc_id").agg(F.min("position").alias("position"))
    first_pieces = skew_safe_join(
        layout.filter("offset = 0"), positions, ["doc_id"], "left"
    )
    ranks = with_global_rank(first_pieces, "rank", ["position", "start", "sequence_id"])
    ranked = layout.join(ranks.select("sequence_id", "rank"), "sequence_id")
    return ranked.withColumn("sequence_id", col("rank") - 1)


def stored_order(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with a ``position`` that sorts in input file and row order."""
    position = struct(
        input_file_name().alias("file"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("serial"),
    )
    return docs.select(columns.doc_id(), position.alias("position"))


def place_pieces(
    pieces: DataFrame, window: int, depth: int = 3, order: DataFrame | None = None
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    The least-squares solver plans sequences of up to ``depth`` pieces. Its cost grows as
    ``window ** depth``, so use 2 for windows above a few thousand tokens. If ``order`` (``doc_id``,
    ``position``) is given, e.g. from a mixture, sequences are ordered by the position of their
    longest piece.

    All columns go through one shuffle, so drop ``ids`` first if only the layout is needed.
    """
    pieces = pieces.select(
        columns.row_struct(), monotonically_increasing_id().alias("piece")
    )
    pieces = stored(pieces, "pieces")
    layout = _plan_layout(
        pieces.select("piece", "row.doc_id", "row.start", "row.length"), window, depth
    )
    placed_pieces = pieces.join(
        layout if order is None else _renumber_sequences(layout, order), "piece"
    )
    return columns.unpack_row_struct(placed_pieces, "sequence_id", "offset")


def assemble_sequences(placed_pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``lengths`` and ``doc_ids``.

    A sequence is padded to the window size unless its length is a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    sequences = placed_pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    padded_length = when(bit_count("tokens") == 1, col("tokens")).otherwise(window)
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "ids"
        ),
        col("pieces.length").alias("lengths"),
        col("pieces.doc_id").alias("doc_ids"),
    )
