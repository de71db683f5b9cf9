import os
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyloom.llm import piece_encoding
from tallyloom.llm.piece_encoding import PieceCodec, decode_pieces, encode_pieces
from tallyloom.llm.piece_model import DEFAULT_MODEL, load_piece_model
from tests.llm.corpora import EDGE_CASE_ROWS, prose
from tests.support import rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def write_unigram_model(path, scores, remove_whitespace=False):
    """Write a SentencePiece unigram model with the given pieces, the unknown token and byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, 2),
        *[(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
        *[(*p, 1) for p in scores.items()],
    ]
    fields = [
        encode_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", s)
        + bytes([0x18, t])
        for text, s, t in pieces
    ]
    trainer_spec = b"\x18\x01\x98\x02\x01"
    normalizer_spec = bytes([0x20, remove_whitespace])
    path.write_bytes(
        b"".join(encode_field(1, field) for field in fields)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )
    return str(path)


def test_edge_case_rows_match_sentencepiece_and_round_trip(odd_docs, model, library):
    encoded_df = encode_pieces(odd_docs, model)
    for text, ids, n_tokens, round_trip in rows(
        encoded_df, "text", "token_ids", "n_tokens", "round_trip"
    ):
        assert ids == library.encode(text or "") and n_tokens == len(ids) and round_trip
    decoded = rows(decode_pieces(encoded_df.drop("text"), model), "doc_id", "text")
    assert Counter(decoded) == Counter(
        (doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS
    )


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" \n=-aeinrst"),
        max_size=20,
    )
)
def test_encoding_matches_sentencepiece_for_arbitrary_text(codec, library, values):
    ids = codec.encode(pa.array(values, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in values]
    assert codec.decode(ids).to_pylist() == values


def test_encodes_source_code_and_long_runs_with_small_index_blocks_and_full_cache(
    model, library, monkeypatch
):
    monkeypatch.setattr(piece_encoding, "INDEX_BYTES", 1_000)
    monkeypatch.setattr(piece_encoding, "MAX_REMEMBERED_BYTES", 3_000)
    codec = PieceCodec(model)
    for text in (
        prose(0),
        Path(__file__).read_text().replace("▁", ""),
        " " * 2_501,
        "梦a" * 900,
        prose(0, 200),
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_literal_whitespace_marker_round_trips(codec, library):
    ids = codec.encode(pa.array(["a▁b ▁"]))
    assert codec.decode(ids).to_pylist() == library.decode(ids.to_pylist()) == ["a▁b ▁"]


def test_unigram_model_prefers_best_scoring_segmentation_over_longest_match(tmp_path):
    scores = {
        "▁": -3,
        "a": -4.1,
        "b": -4.3,
        "c": -4.7,
        "ab": -2.2,
        "bc": -1.1,
        "abc": -9,
        "▁a": -5.5,
        "cab": -3.3,
    }
    path = write_unigram_model(tmp_path / "unigram.model", scores)
    values = ["abc", "cabc abcab", "x abéc  b", "bcabcabc"]
    actual = PieceCodec(load_piece_model(path)).encode(pa.array(values)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=path).encode(values)


def test_lossy_model_is_rejected(tmp_path):
    with pytest.raises(ValueError, match="lossy"):
        load_piece_model(
            write_unigram_model(
                tmp_path / "lossy.model", {"a": -1}, remove_whitespace=True
            )
        )


def test_decode_handles_null_control_and_invalid_token_ids(frame, model, library):
    hello_ids = library.encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, -7],
        [*hello_ids, 10**6],
        [model.byte_ids[0xFF]],
    ]
    decoded = rows(
        decode_pieces(
            frame("n int, token_ids array<int>", list(enumerate(id_lists))), model
        ),
        "n",
        "text",
    )
    assert [text for _, text in decoded] == ["", "", "Hello", *["Hello ⁇ "] * 3, "�"]


def test_empty_input_returns_no_rows(texts, model):
    assert rows(decode_pieces(encode_pieces(texts([]), model), model), "text") == []
