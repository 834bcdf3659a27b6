"""Tokenizers whose tokens spell out the bytes of a text, with one space put before it.

A file is read where the application starts and travels with the tasks, which load it on first use.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm.words import SPACE_BYTE, concat_bytes

MAX_CACHE_SIZE = 500_000
PIECE_SPACE = "▁"
# The last two UTF-8 bytes of each white space character beyond ASCII.
_MULTIBYTE_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(128, 0x3001)
    if chr(code).isspace()
]


class SpacePrefixedTexts:
    """A slice of texts, each after a space, and the places where a word begins with its space."""

    def __init__(self, texts: pa.Array):
        self.values = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        self._raw, self._bounds = concat_bytes(self.values)

    @cached_property
    def words(self) -> tuple[list[str], pa.Array, np.ndarray]:
        """The distinct words without that space, their order, and the bounds of each text's.

        A word runs up to the next space that follows something visible and does not end the text.
        """
        raw = np.frombuffer(self._raw, np.uint8)
        is_cut = np.zeros(len(raw) + 1, bool)
        is_cut[1:-1] = (raw[:-1] > SPACE_BYTE) & (raw[1:] == SPACE_BYTE)
        cuts = np.flatnonzero(is_cut)
        before = raw[cuts - 2].astype(np.int32) << 8 | raw[cuts - 1]
        is_cut[cuts[np.isin(before, _MULTIBYTE_WHITESPACE_SUFFIXES)]] = is_cut[
            self._bounds[1:] - 1
        ] = False
        is_cut[self._bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = split_bytes(self._raw, cuts).dictionary_encode()
        distinct = pc.binary_replace_slice(words.dictionary, 0, 1, b"").view(
            pa.large_string()
        )
        listed = distinct.to_numpy(zero_copy_only=False).tolist()
        return listed, words.indices, np.searchsorted(cuts, self._bounds)


class ByteTokenizer(ABC):
    """Encodes without special tokens, whose strings are ordinary text.

    Where the file shows that no token reaches into the next word, each distinct word is encoded
    once. That gives the same ids several times faster.
    """

    words_apart: bool

    @staticmethod
    def from_file(path: str) -> "ByteTokenizer":
        """A byte-level ``tokenizers`` file if the name ends in ``.json``, else SentencePiece."""
        kind = ByteLevelTokenizer if path.endswith(".json") else SentencePieceTokenizer
        return kind(Path(path).read_bytes())

    def encode(self, texts: SpacePrefixedTexts) -> tuple[pa.LargeListArray, np.ndarray]:
        """Each text's ids, and whether their bytes are exactly those of the text."""
        if self.words_apart:
            distinct, order, bounds = texts.words
            data, ends = concat_bytes(self._remembered(distinct).take(order))
            ends = ends[bounds]
        else:
            whole = self._packed([text[1:] for text in texts.values.to_pylist()])
            data, ends = concat_bytes(pa.array(whole, pa.large_binary()))
        ids = np.frombuffer(data, self._id_type)
        bounds = ends // ids.itemsize
        spelled, token_bounds = concat_bytes(self._spellings.take(ids))
        spelled = split_bytes(spelled, token_bounds[bounds])
        faithful = pc.equal(spelled, texts.values.cast(spelled.type))
        return pa.LargeListArray.from_arrays(bounds, ids), faithful.to_numpy(
            zero_copy_only=False
        )

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Where each token ends, counted in bytes from the start of the first."""
        return np.cumsum(pc.binary_length(self._spellings).to_numpy()[ids])

    @abstractmethod
    def _ids(self, texts: list[str]) -> list[list[int]]:
        """The ids of a space followed by each text."""

    @abstractmethod
    def _token_bytes(self) -> list[bytes]:
        """What each id stands for."""

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self._token_bytes(), pa.large_binary())

    @cached_property
    def _id_type(self) -> str:
        return "H" if len(self._spellings) <= 1 << 16 else "I"

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [array(self._id_type, ids).tobytes() for ids in self._ids(texts)]

    def _remembered(self, words: list[str]) -> pa.Array:
        if len(known := self._known) > MAX_CACHE_SIZE:
            known.clear()
        if new := [word for word in words if word not in known]:
            known.update(zip(new, self._packed(new)))
        return pa.array([known[word] for word in words], pa.large_binary())


class ByteLevelTokenizer(ByteTokenizer):
    """A ``tokenizers`` file whose vocabulary writes each byte as one printable character."""

    def __init__(self, definition: bytes):
        self._definition = definition
        steps = json.loads(definition)
        if (steps["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("The tokenizer does not decode its tokens as bytes")
        cutter = steps["pre_tokenizer"] or {}
        self.words_apart = (
            steps["normalizer"] is None
            and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True)
            and all(token["special"] for token in steps["added_tokens"])
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, and the library would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encode = self._tokenizer.encode_batch_fast
        batches = batched((" " + t for t in texts), 256)
        return [
            found.ids
            for batch in batches
            for found in encode(batch, add_special_tokens=False)
        ]

    def _token_bytes(self) -> list[bytes]:
        # Bytes that print as themselves do; the others take the characters from 256 on, in order.
        hidden = [
            byte
            for byte in range(256)
            if byte == SPACE_BYTE or not chr(byte).isprintable()
        ]
        restored = {256 + place: byte for place, byte in enumerate(hidden)}
        tokenizer = self._tokenizer
        tokens = [b""] * (max(tokenizer.get_vocab().values()) + 1)
        for entry, number in tokenizer.get_vocab(with_added_tokens=False).items():
            tokens[number] = entry.translate(restored).encode("latin-1", "replace")
        for number, added in tokenizer.get_added_tokens_decoder().items():
            tokens[number] = added.content.encode()
        return tokens


class SentencePieceTokenizer(ByteTokenizer):
    """A SentencePiece model that adds the leading space itself, and may fall back to bytes."""

    def __init__(self, definition: bytes):
        self._definition = definition
        model = SentencePieceProcessor(model_proto=definition)
        inner_space = re.compile(f"[^{PIECE_SPACE}]{PIECE_SPACE}").search
        self.words_apart = not any(
            map(inner_space, model.id_to_piece(list(range(len(model)))))
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)

    def _token_bytes(self) -> list[bytes]:
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        return [
            (
                bytes.fromhex(piece[3:-1])
                if self._model.is_byte(number)
                else piece.replace(PIECE_SPACE, " ").encode()
            )
            for number, piece in enumerate(pieces)
        ]


def split_bytes(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive bounds."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
