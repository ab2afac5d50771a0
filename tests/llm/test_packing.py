"""Test the packing plan's optimality conditions and round trips through packed sequences."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from stormledger.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from stormledger.llm.packing_plan import (
    exact_fit_combinations,
    pack_greedily,
    plan_packs,
    solve_repeats,
)
from stormledger.llm.queries import PACKING_TOKENIZER
from stormledger.llm.tokenizing import tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_words

WINDOW = 128


def random_histogram(seed, num_pieces):
    rng = np.random.default_rng(seed)
    lengths = rng.lognormal(3 + seed % 3, 0.6, num_pieces).astype(int) % WINDOW + 1
    return np.bincount(lengths, minlength=WINDOW + 1)


def count_sequences(packs):
    return sum(pack.repeats for pack in packs)


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_exact_fit_combinations_are_complete_and_unique(depth):
    candidates = itertools.combinations_with_replacement(range(12, -1, -1), depth)
    assert exact_fit_combinations(12, depth).tolist() == [
        list(c) for c in candidates if sum(c) == 12
    ]


@pytest.mark.parametrize("seed", range(6))
def test_solve_repeats_finds_least_squares_optimum(seed):
    histogram = random_histogram(seed, 50_000)
    combinations = exact_fit_combinations(WINDOW, 3)
    repeats = solve_repeats(combinations, histogram)
    matrix = np.array(
        [np.bincount(lengths, minlength=WINDOW + 1)[1:] for lengths in combinations]
    )
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert repeats.min() >= 0 and np.count_nonzero(repeats) <= WINDOW
    assert neg_gradient.max() < 1e-3 and np.abs(neg_gradient[repeats > 0]).max() < 1e-3


@pytest.mark.parametrize(
    "seed, scale", [(0, 0), (1, 1), (2, 70), (3, 5000), (4, 10**6)]
)
def test_plan_matches_length_histogram(seed, scale):
    histogram = random_histogram(seed, scale)
    packed_counts = np.zeros_like(histogram)
    for pack in plan_packs(histogram):
        assert (
            pack.repeats > 0
            and sum(length * count for length, count in pack.runs) <= WINDOW
        )
        for length, count in pack.runs:
            packed_counts[length] += count * pack.repeats
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_perfect_packing_missed_by_best_fit():
    histogram = np.bincount([50, 40, 38], minlength=WINDOW + 1) * 10**12
    assert (
        count_sequences(plan_packs(histogram))
        == 10**12
        < count_sequences(pack_greedily(histogram))
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = EDGE_CASE_DOCUMENTS + [
        (100 + i, " ".join(random_words(i, i % 90))) for i in range(600)
    ]
    rows += [(1000 + i, "many copies of one short text") for i in range(400)]
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    placements_df = place_pieces(
        split_into_pieces(documents(spark, rows), tokenizer_path, 0, WINDOW), WINDOW
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placements_df, WINDOW, 9).collect()
    }

    actual, token_counts = Counter(), defaultdict(int)
    for piece in sorted(placements_df.collect(), key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids.tolist())] += 1

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        starts = range(0, len(ids), WINDOW)
        expected.update(
            (doc_id, start, len(ids), ids[start : start + WINDOW]) for start in starts
        )
    assert actual == expected
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values()) <= WINDOW
    )
    assert len(token_counts) * WINDOW - sum(token_counts.values()) < 5 * WINDOW
    for sequence_id, num_tokens in token_counts.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[num_tokens:].tolist()
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [9] * (WINDOW - num_tokens)
        )


def test_empty_input_produces_no_pieces(spark):
    pieces_df = split_into_pieces(
        documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 0, WINDOW
    )
    assert place_pieces(pieces_df, WINDOW).isEmpty()
