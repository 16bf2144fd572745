"""SentencePiece model wrapper that maps each token to its byte offsets in the original text."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from creditmart.llm.normalizer import SPACE, SPACE_MARK, Aligned, Normalizer

# Field numbers and enum values from the SentencePiece model protobuf.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
USER_DEFINED_PIECE, BYTE_PIECE = 4, 6
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
BPE_MODEL = 2
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5

# Appending this to a serialized model clears its character map and disables both whitespace rules.
NORMALIZER_DISABLED_PROTO = bytes.fromhex("1a06 1200 1800 2000")


class PieceModel:
    """Tokenizer that normalizes text itself and delegates segmentation to SentencePiece."""

    def __init__(self, model_proto: bytes):
        model = _fields(model_proto)
        trainer_spec, normalizer_spec = (
            _get_last_field_values(b"".join(model[n]))
            for n in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        if trainer_spec.get(SPACE_AS_SUFFIX) or not normalizer_spec.get(
            ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark a space at the start of a piece are supported"
            )
        pieces = [_get_last_field_values(piece) for piece in model[PIECES]]
        piece_texts = [piece[PIECE_TEXT].replace(SPACE_MARK, b" ") for piece in pieces]
        piece_types = np.array([piece.get(PIECE_TYPE, 0) for piece in pieces])

        self.normalize = Normalizer(
            normalizer_spec.get(CHARACTER_MAP, b""),
            bool(normalizer_spec.get(ADD_DUMMY_PREFIX, True)),
            bool(normalizer_spec.get(REMOVE_EXTRA_SPACES, True)),
            [
                pieces[index][PIECE_TEXT]
                for index in np.flatnonzero(piece_types == USER_DEFINED_PIECE)
            ],
        )
        self._decoder = SentencePieceProcessor(model_proto=model_proto)
        self._cutter = SentencePieceProcessor(
            model_proto=model_proto + NORMALIZER_DISABLED_PROTO
        )
        self._widths = np.where(
            piece_types == BYTE_PIECE, 1, [len(text) for text in piece_texts]
        )
        # BPE can tokenize words independently unless a vocabulary piece spans a word boundary.
        self._by_word = trainer_spec.get(MODEL_TYPE) == BPE_MODEL and not any(
            b" " in text.lstrip(b" ") for text in piece_texts
        )

    def encode(
        self, texts: pa.Array, add_ends: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token IDs and offsets per text. Token `i` spans bytes `offsets[i]:offsets[i + 1]`."""
        special_ids = (self._decoder.bos_id(), self._decoder.eos_id())
        bos, eos = (
            np.array([token_id] * (add_ends and token_id >= 0), np.int32)
            for token_id in special_ids
        )
        normalized = [
            self.normalize(text or b"") for text in texts.cast(pa.binary()).to_pylist()
        ]
        for text, ids in zip(normalized, self._cut(normalized)):
            widths = np.zeros(1 + len(bos) + len(ids) + len(eos), np.int64)
            widths[1 + len(bos) :][: len(ids)] = self._piece_widths(text, ids)
            yield np.concatenate([bos, ids, eos]), text.origins[widths.cumsum()]

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token IDs to text."""
        return self._decoder.decode(ids) if ids else ""

    def _cut(self, texts: Sequence[Aligned]) -> list[np.ndarray]:
        """Return token IDs per text, tokenizing each distinct word once if the model allows it."""
        data = np.concatenate([np.zeros(0, np.uint8), *(text.data for text in texts)])
        text_offsets = np.cumsum([0, *(len(text.data) for text in texts)])
        is_word_start = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_word_start[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        buffers = map(pa.py_buffer, (word_offsets, data))
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, *buffers
        ).dictionary_encode()
        encoded_words = self._cutter.encode(
            words.dictionary.to_numpy(False).tolist(), num_threads=1
        )
        ids = pa.array(encoded_words, pa.list_(pa.int32())).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[word_offsets.searchsorted(text_offsets)]
        flat_ids = ids.values.to_numpy()
        return [flat_ids[start:end] for start, end in pairwise(id_offsets.tolist())]

    def _piece_widths(self, text: Aligned, ids: np.ndarray) -> np.ndarray:
        """Return each token's byte length in the normalized text. Unknown tokens vary in length."""
        widths = self._widths[ids]
        unk_indices = np.flatnonzero(ids == self._cutter.unk_id())
        if len(unk_indices):
            pieces = self._cutter.encode_as_pieces(text.data.tobytes().decode())
            widths[unk_indices] = [
                len(pieces[i].encode().replace(SPACE_MARK, b" ")) for i in unk_indices
            ]
        return widths


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of int or bytes values, keyed by field number."""
    stream = iter(message)

    def read_varint() -> int:
        value = 0
        for i, byte in enumerate(stream):
            value |= (byte & 0x7F) << 7 * i
            if byte < 0x80:
                break
        return value

    fields = defaultdict(list)
    while tag := read_varint():
        if tag & 7 == 0:
            fields[tag >> 3].append(read_varint())
        else:
            length = {1: 8, 5: 4}.get(tag & 7) or read_varint()
            fields[tag >> 3].append(bytes(islice(stream, length)))
    return fields


def _get_last_field_values(message: bytes) -> dict:
    return {field: values[-1] for field, values in _fields(message).items()}
