"""Test token IDs, offsets and decoded text against the SentencePiece library."""

import hashlib
import os
import struct
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from creditmart.llm import pieces, queries
from creditmart.llm.piece_model import PieceModel
from creditmart.session import create_literal_df
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    read_texts,
    with_conflicting_columns,
)

# Characters that normalization composes, decomposes, removes, maps to spaces or leaves unchanged.
EDGE_CASE_FRAGMENTS = [
    *"ab the  \n\t\0\x01\xa0▁ﬁｶﾞ㍿Ａ́ȩ😀𐍈�¨",
    "<s>",
    "</s>",
    "<0x0A>",
    " " * 17,
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join), max_size=4
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


def encode_protobuf_field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    return (
        bytes(
            [field_number << 3 | 2, size & 127 | 128, size >> 7 & 127 | 128, size >> 14]
        )
        + payload
    )


def build_toy_model(model_type):
    """Build a tiny model with a space-spanning piece, a user-defined symbol and no byte fallback."""
    piece_types = {"<unk>": 2, "<s>": 3, "</s>": 3, "ﬁ": 4}
    piece_types |= dict.fromkeys([*"▁abthe", "he", "▁a", "a▁", "a▁b"], 1)
    serialized_pieces = (
        encode_protobuf_field(
            1,
            encode_protobuf_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, -rank, 0x18, piece_type),
        )
        for rank, (text, piece_type) in enumerate(piece_types.items())
    )
    return b"".join(serialized_pieces) + encode_protobuf_field(
        2, bytes([0x18, model_type])
    )


@pytest.fixture(
    scope="module",
    params=["as given", "nfkc", "nfkc without extra spaces", "unigram", "bpe"],
)
def models(request, model_file):
    """Return our model and the reference, adding a precompiled character map unless "as given"."""
    toy_models = {"unigram": build_toy_model(1), "bpe": build_toy_model(2)}
    model_file = toy_models.get(request.param, model_file)
    if request.param != "as given":
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces="extra" in request.param,
        )
        model_file += encode_protobuf_field(3, normalizer.serialized_normalizer_spec())
    return PieceModel(model_file), SentencePieceProcessor(model_proto=model_file)


@settings(max_examples=300, deadline=None)
@given(texts=edge_case_texts)
def test_ids_and_offsets_match_sentencepiece(models, texts):
    model, reference = models
    for text, (ids, offsets) in zip(
        texts, model.encode(pa.array(texts, pa.string()), False)
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"]
        assert offsets[1:].tolist() == [
            len(text[:end].encode()) for _, end in expected["offsets"]
        ]


def test_encode_returns_source_byte_offsets_and_round_trips(spark, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    texts = [(1, "the 𐍈é"), (1, "the 𐍈é"), (None, "  x\n"), (2, None), (3, "")]
    texts.append((4, generate_text(0, 900_000)))
    encoded_df = pieces.encode(with_conflicting_columns(make_documents(spark, texts)))
    rows = encoded_df.collect()
    for (doc_id, text), row in zip(texts, rows, strict=True):
        assert row[:2] == (
            doc_id,
            reference.encode(text or "", add_bos=True, add_eos=True),
        )
        assert row.offsets == sorted(row.offsets) and row.offsets[-1] == len(
            (text or "").encode()
        )
    source_slices = [
        "the 𐍈é".encode()[start:end].decode()
        for start, end in pairwise(rows[0].offsets)
    ]
    assert source_slices == ["", "the", " ", "", "", "", "𐍈", "é", ""]
    assert pieces.decode(encoded_df).collect() == [
        (doc_id, text or "") for doc_id, text in texts
    ]


def test_decode_ignores_null_token_ids(spark):
    rows = [(1, None), (2, []), (3, [None, 272])]
    df = create_literal_df(spark, rows, "doc_id long, ids array<int>")
    assert pieces.decode(df).collect() == [(1, ""), (2, ""), (3, "the")]


def test_digests_match_sentencepiece(spark, tiny_dir, model_file):
    reference = SentencePieceProcessor(model_proto=model_file)
    expected = {}
    for doc_id, text in read_texts(tiny_dir).items():
        ids = reference.encode(text, add_bos=True, add_eos=True)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), reference.decode(ids).encode())
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected[doc_id] = (doc_id, len(ids), *digests, len(text.encode()))
    assert collect_by_doc_id(queries.piece_digests(spark, tiny_dir)) == expected
