"""SentencePiece text normalisation that tracks the source offset of each output byte."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

SPACE = 0x20
# SentencePiece's whitespace marker. It is also treated as a space in input text.
SPACE_MARK = "\u2581".encode()

# Bit fields of a unit in the double-array trie that stores a model's character map.
LABEL_MASK = 0x800000FF
VALUE_MASK = 0x7FFFFFFF
LEAF_BIT = 1 << 8
WIDE_OFFSET_BIT = 1 << 9


class Aligned(NamedTuple):
    """UTF-8 bytes with one source offset per byte, plus a final end offset."""

    data: np.ndarray
    origins: np.ndarray

    def replaced(self, matches: dict[int, tuple[int, bytes]]) -> "Aligned":
        """Apply `matches`, a mapping of start offset to (length, replacement), left to right."""
        data, origins, cursor = [], [], 0
        for start, (length, replacement) in sorted(matches.items()):
            if start >= cursor:
                data += [self.data[cursor:start], np.frombuffer(replacement, np.uint8)]
                origins += [
                    self.origins[cursor:start],
                    self.origins[start].repeat(len(replacement)),
                ]
                cursor = start + length
        return Aligned(
            np.concatenate([*data, self.data[cursor:]]),
            np.concatenate([*origins, self.origins[cursor:]]),
        )


@dataclass(frozen=True)
class Normalizer:
    """Apply a model's compiled `character_map` and whitespace rules, keeping `protected` symbols."""

    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    protected: Sequence[bytes] = ()

    def __call__(self, source: bytes) -> Aligned:
        """Normalise `source`, emitting plain spaces. Source offsets fall on character boundaries."""
        data = np.frombuffer(source, np.uint8)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        positions = np.arange(len(data) + 1, dtype=np.int32)
        text = Aligned(data, np.maximum.accumulate(positions * is_char_start))

        if matches := self._longest_matches(data) | self._protected_matches(source):
            text = text.replaced(matches)
        if self.remove_extra_spaces:
            text = _collapse_spaces(text)
        if marker_offsets := [
            match.start() for match in re.finditer(SPACE_MARK, text.data.tobytes())
        ]:
            text = text.replaced(dict.fromkeys(marker_offsets, (len(SPACE_MARK), b" ")))
        if self.add_dummy_prefix and source:
            text = Aligned(
                np.append(np.uint8(SPACE), text.data),
                np.append(text.origins[0], text.origins),
            )
        if self.remove_extra_spaces:
            length = len(text.data.tobytes().rstrip(b" "))
            text = Aligned(text.data[:length], text.origins[: length + 1])
        return text

    def _longest_matches(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Find the longest character map match at each character with a vectorised trie walk."""
        if not self.character_map:
            return {}
        trie_end = 4 + int.from_bytes(self.character_map[:4], "little")
        units = np.frombuffer(memoryview(self.character_map)[4:trie_end], "<u4")
        # Sentinel: 0xFF is invalid UTF-8 and in no key, so every walk stops at the end of the text.
        padded = np.append(data, np.uint8(0xFF))
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        nodes = np.full(len(starts), _decode_offset(units[0]))
        matches, length = {}, 0
        while len(starts):
            labels = padded[starts + length]
            nodes = nodes ^ labels
            has_child = units[nodes] & LABEL_MASK == labels
            starts = starts[has_child]
            child_units = units[nodes[has_child]]
            nodes = nodes[has_child] ^ _decode_offset(child_units)
            length += 1
            has_leaf = child_units & LEAF_BIT > 0
            value_offsets = (units[nodes[has_leaf]] & VALUE_MASK) + trie_end
            for start, value_offset in zip(
                starts[has_leaf].tolist(), value_offsets.tolist()
            ):
                end = self.character_map.index(0, value_offset)
                matches[start] = (length, self.character_map[value_offset:end])
        return matches

    def _protected_matches(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        return {
            match.start(): (len(symbol), symbol)
            for symbol in sorted(self.protected, key=len)
            if symbol in source
            for match in re.finditer(b"(?=%s)" % re.escape(symbol), source)
        }


def _decode_offset(units: np.ndarray) -> np.ndarray:
    return (units >> 10) << ((units & WIDE_OFFSET_BIT) >> 6)


def _collapse_spaces(text: Aligned) -> Aligned:
    """Strip leading spaces and collapse consecutive spaces into one."""
    is_space = text.data == SPACE
    keep_mask = ~(is_space & np.append(True, is_space)[:-1])
    return Aligned(text.data[keep_mask], text.origins[np.append(keep_mask, True)])
