"""Test tokenization against the reference tokenizer, and Stream VByte and token file round trips."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from stormledger.llm import stream_vbyte, token_files
from stormledger.llm.queries import PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER
from stormledger.llm.tokenizing import WordEncoder, tokenizer_file
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_words, collect_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u180e\u2003\u0301~.,'Σéà字क\u3000😀0",
    *[" ", " ", " ~", "'s", "the", "Word", "<|endoftext|>", "<|startoftext|>"],
]


def unpack(ids):
    return np.frombuffer(ids, "<u4").tolist()


def encode_texts(encoder, texts):
    sliced_array = pa.array(["not this one", *texts], pa.binary())[1:]
    return list(map(unpack, encoder.encode(sliced_array).to_pylist()))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, TOKEN_FILE_TOKENIZER])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = WordEncoder(tokenizer.to_str())
    rng = random.Random(0)
    assert encoder.by_word
    for _ in range(1500):
        texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(3)]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(encoder, texts) == expected
    assert encode_texts(encoder, ["", ""]) == [[], []]


def test_falls_back_to_full_text_encoding_for_cross_word_merges():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    encoder = WordEncoder(Tokenizer(models.BPE(vocabulary, [("a", " ")])).to_str())
    assert encode_texts(encoder, ["a a a"]) == [[2, 2, 0]]


def test_stream_vbyte_layout_and_round_trip():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control, data) == (bytes([0b11_10_01_00]), bytes(range(1, 11)))
    boundary_values = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, 7]
    for count in range(len(boundary_values) + 1):
        encoded = stream_vbyte.encode(np.array(boundary_values[:count]))
        assert stream_vbyte.decode(*encoded, count).tolist() == boundary_values[:count]


def test_token_files_contain_all_ids_in_document_order(spark, tmp_path):
    rows = EDGE_CASE_DOCUMENTS + [
        (1000 - i, " ".join(random_words(i, 300))) for i in range(300)
    ]
    tokenizer_path = tokenizer_file(TOKEN_FILE_TOKENIZER)
    output_dir = tmp_path / "token files"
    manifest_df = token_files.write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_path, 2, 100_000
    )
    assert manifest_df.count() == len(list(output_dir.glob("*.svb"))) > 3

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    token_stream = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((len(token_stream), doc_id, ids))
        token_stream += ids
    actual = collect_rows(
        token_files.read_token_files(spark, str(output_dir)), "start", "doc_id", "ids"
    )
    assert [
        (start, doc_id, unpack(ids)) for start, doc_id, ids in sorted(actual)
    ] == expected

    token_counts = Counter(token_stream)
    ids_by_rank = unpack((output_dir / token_files.RANK_FILE).read_bytes())
    assert ids_by_rank == sorted(
        range(len(ids_by_rank)), key=lambda token: -token_counts[token]
    )
    assert sum(
        part_file.stat().st_size for part_file in output_dir.glob("*.svb")
    ) < 1.5 * len(token_stream)

    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, rows), str(output_dir), tokenizer_path, 2
        )
    part_file = min(output_dir.glob("*.svb"))
    part_file.write_bytes(part_file.read_bytes()[:-1])
    with pytest.raises(ValueError, match="cut off"):
        list(token_files.read_part(output_dir.as_uri(), part_file.name))


def test_empty_input_round_trips_through_token_files(spark, tmp_path):
    tokenizer_path = tokenizer_file(PACKING_TOKENIZER)
    output_dir = str(tmp_path / "tokens")
    token_files.write_token_files(documents(spark, []), output_dir, tokenizer_path, 0)
    assert token_files.read_token_files(spark, output_dir).isEmpty()
