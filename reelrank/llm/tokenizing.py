"""Encoders for existing tokenizer files.

Each file is read on the driver and serialised with the tasks, which build the tokenizer lazily on
first use. Executors need neither the file nor its path.
"""

import base64
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from reelrank.llm.batches import lengths_to_bounds
from reelrank.llm.words import concat_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization patterns for byte-level and word-level BPE vocabularies.
BYTE_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizer and pre-tokenizer steps of a word-level tokenizer that lowercases and drops whitespace.
WORD_TOKENIZER_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
MAX_CACHE_SIZE = 400_000
LONG_WHITESPACE_LENGTH = 50_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class IdEncoder:
    """Encodes text to token ids using a ``tokenizers`` JSON file, without adding special tokens.

    If the tokenizer's pipeline guarantees that no token spans whitespace, each distinct word is
    encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._tokenizer = None

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text bounds."""
        if self._tokenizer is None:
            self._build()
        if not self._by_word:
            data, bounds = concat_bytes(
                pa.array(map(self._encode, texts.to_pylist()), pa.binary())
            )
            return (
                np.frombuffer(data, TOKEN_ID_DTYPE),
                bounds // TOKEN_ID_DTYPE.itemsize,
            )
        if len(self._known) > MAX_CACHE_SIZE:
            self._known.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        encoded = pa.array(
            map(self._encode_word, words.dictionary.to_pylist()), pa.large_binary()
        )
        data, bounds = concat_bytes(encoded.take(words.indices))
        return (
            np.frombuffer(data, TOKEN_ID_DTYPE),
            bounds[word_lists.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _build(self) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._by_word:
            self._known, self._merge = {"": b""}, tokenizer.model.tokenize
            self._plain = re.compile(f"([{LATIN_LETTERS}]+)([!-&(-/:;?]*)").fullmatch
            self._bytes = [
                token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
                for token_id in range(max(tokenizer.get_vocab().values()) + 1)
            ]
            normalize = tokenizer.normalizer.normalize_str
            pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
            letters = [chr(code) for code in range(256) if self._plain(chr(code))]
            self._spelling = {
                ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
            }

    def _encode(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID_DTYPE).tobytes()

    def _encode_word(self, word: str) -> bytes:
        """Encode a word, with a fast path for Latin letters followed by optional punctuation.

        The letters and the punctuation each form one pre-token, so the letters can skip the
        normalizer and pre-tokenizer.
        """
        if not (match := self._plain(word)):
            return self._remembered(word)
        letters = match[1].lower()
        if (ids := self._known.get(letters)) is None:
            piece = letters if letters.isascii() else letters.translate(self._spelling)
            tokens = self._merge(piece)
            ids = self._known[letters] = b"".join(
                [self._bytes[token.id] for token in tokens]
            )
        return ids + self._remembered(match[2]) if match[2] else ids

    def _remembered(self, piece: str) -> bytes:
        if (ids := self._known.get(piece)) is None:
            ids = self._known[piece] = self._encode(piece)
        return ids


class OffsetEncoder:
    """Computes each token's character span using a byte-level BPE ``tiktoken`` rank file."""

    def __init__(self, path: str):
        self._ranks = Path(path).read_bytes()
        self._encoding = None

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets, widening partial characters to whole ones."""
        if self._encoding is None:
            self._build()
        # The split regex overflows its stack on very long whitespace runs. All but the last
        # character of such a run form one pre-token anyway, so encode it without that regex.
        parts = (
            self._long_blank.split(text)
            if len(text) > LONG_WHITESPACE_LENGTH
            else [text]
        )
        ids = np.concatenate(
            [
                (self._unsplit if index % 2 else self._encoding).encode_to_numpy(part)
                for index, part in enumerate(parts)
            ]
        )
        bounds = lengths_to_bounds(self._characters[ids])
        return bounds[:-1] - self._continues[ids], bounds[1:]

    def _build(self) -> None:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding, self._unsplit = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (BYTE_SPLIT_PATTERN, r"\s+")
        )
        self._long_blank = regex.compile(
            rf"(?<!\s)(\s{{{LONG_WHITESPACE_LENGTH},}})(?!\S)"
        )
        self._characters, self._continues = np.zeros(
            (2, max(ranks.values()) + 1), np.int32
        )
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token, rank in ranks.items():
            self._characters[rank] = len(token.translate(None, continuation_bytes))
            self._continues[rank] = bool(token) and token[0] in continuation_bytes


def _encodes_words_independently(definition: dict) -> bool:
    steps = [
        *(definition.get("normalizer") or {}).get("normalizers", []),
        *(definition.get("pre_tokenizer") or {}).get("pretokenizers", []),
    ]
    added_tokens = [token["content"] for token in definition.get("added_tokens", [])]
    return steps == WORD_TOKENIZER_STEPS and all(
        re.fullmatch(r"<\S+>", token) for token in added_tokens
    )
