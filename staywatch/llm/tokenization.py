"""Encoding texts as BPE token ids, and decoding them, with a byte-level vocabulary in ``tokenizer.json`` format.

Results equal those of the ``tokenizers`` library without added special tokens, truncation or padding.
Special tokens that stand in a text are recognised, and are kept by decoding. The library itself only
normalises and splits texts beyond the Latin scripts, where its Unicode tables differ from Python's.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from staywatch.llm.arrays import lengths_to_offsets
from staywatch.llm.batches import Columns, with_computed_columns
from staywatch.llm.bpe import BacktrackingEncoder, BoundedCache

# Counted in characters, since a word of a script without spaces may be a whole paragraph.
CACHE_MAX_CHARACTERS = 2**22
ID_TYPE = np.dtype("<u4")
# Anything but the Latin blocks, dashes and quotation marks, on which all Unicode versions agree.
NON_LATIN_PATTERN = re.compile(r"[^\x00-\u024f\u2010-\u2027]")
# The normalisers and the split pattern of word-level vocabularies, which drop case and white space.
NORMALIZER_SPEC = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZER_SPEC = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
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


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to every row, replacing columns so named. A null text has no tokens."""

    def compute(texts: pa.Array) -> Columns:
        ids = _unpack_token_ids(tokenizer.encode_packed(texts))
        return [ids, ids.value_lengths()]

    return with_computed_columns(docs, compute, "token_ids array<int>, n_tokens bigint")


def decode(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. Null and unknown ids are skipped; a null list gives null."""
    decoder = tokenizer.decoder
    return with_computed_columns(
        rows, lambda ids: [decoder.decode(ids)], "decoded string", ["token_ids"]
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and decode in one pass, to see what a model will be shown. A null text counts as empty.

    Adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers, ``n_tokens`` and ``decoded``.
    """

    def compute(texts: pa.Array) -> Columns:
        packed = tokenizer.encode_packed(texts)
        ids = _unpack_token_ids(packed)
        return [packed, ids.value_lengths(), tokenizer.decoder.decode(ids)]

    return with_computed_columns(
        docs, compute, "packed_ids binary, n_tokens bigint, decoded string"
    )


class Tokenizer:
    """A vocabulary prepared for the tasks. Its size is that of the vocabulary, whatever the corpus."""

    def __init__(self, spec: dict) -> None:
        _require_supported(spec)
        model = spec["model"]
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        # A byte is the character with its number, or with 256 more where it ends a word and that is marked.
        self._end_shift = 256 if word_end else 0
        alphabet = {
            chr(byte): ids[letter] for letter, byte in _unicode_to_bytes().items()
        }
        alphabet |= {
            chr(byte + self._end_shift): ids[letter + word_end]
            for letter, byte in _unicode_to_bytes().items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._encoder = BacktrackingEncoder(
            alphabet, ((ids[a], ids[b], ids[a + b]) for a, b in pairs)
        )
        self._splitter = WordSplitter(spec)
        self._packed_words = BoundedCache(
            self._pack_word, CACHE_MAX_CHARACTERS, weigh=len
        )
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self.decoder = OffsetDecoder(
            ids | self._added, byte_level=spec["decoder"] is not None
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a vocabulary. Only the process that calls this needs the file."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_packed(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [
            b"".join(map(self._pack_section, self._added_pattern.split(text or "")))
            for text in texts.to_pylist()
        ]

    def _pack_section(self, section: str) -> bytes:
        if section in self._added:
            return struct.pack("<I", self._added[section])
        return b"".join(
            map(self._packed_words.__getitem__, self._splitter.split(section))
        )

    def _pack_word(self, word: str) -> bytes:
        data = word.encode()
        ids = self._encoder.encode(
            data[:-1].decode("latin-1") + chr(data[-1] + self._end_shift)
        )
        return struct.pack(f"<{len(ids)}I", *ids)


class WordSplitter:
    """Normalises a text and cuts it into the words that are encoded one by one."""

    def __init__(self, spec: dict) -> None:
        without_tokens = spec | {
            "added_tokens": [],
            "model": spec["model"] | {"vocab": {}, "merges": []},
        }
        steps = tokenizers.Tokenizer.from_str(json.dumps(without_tokens))
        self._normalizer = steps.normalizer
        self._pre_tokenizer = steps.pre_tokenizer
        self._to_bytes = str.maketrans(_unicode_to_bytes())
        folds = (spec["normalizer"] or {}).get("normalizers") == NORMALIZER_SPEC
        splits_words = spec["pre_tokenizer"].get("pretokenizers") == PRE_TOKENIZER_SPEC
        self._latin_words = (
            _compile_latin_pattern(WORD_PATTERN) if folds and splits_words else None
        )

    def split(self, text: str) -> Iterable[str]:
        if self._latin_words and not NON_LATIN_PATTERN.search(text):
            return self._latin_words.findall(text.lower())
        normal = self._normalizer.normalize_str(text) if self._normalizer else text
        words = self._pre_tokenizer.pre_tokenize_str(normal)
        return (
            word.translate(self._to_bytes).encode("latin-1").decode()
            for word, _ in words
        )


class OffsetDecoder:
    """All tokens' bytes in one buffer, and a table of where each id's bytes start.

    Without a byte-level decoder, tokens are given as the vocabulary spells them, joined by spaces.
    """

    def __init__(self, ids: dict[str, int], byte_level: bool) -> None:
        to_bytes = str.maketrans(_unicode_to_bytes())
        spellings = [b""] * (max(ids.values()) + 1)
        for token, number in ids.items():
            in_letters = byte_level and all(ord(letter) in to_bytes for letter in token)
            spellings[number] = (
                token.translate(to_bytes).encode("latin-1")
                if in_letters
                else token.encode()
            )
        self._buffer = b"".join(spellings)
        self._offsets = lengths_to_offsets(np.array([len(each) for each in spellings]))
        self._byte_level = byte_level

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        bounds = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        known = np.pad(np.diff(self._offsets) > 0, 1).take(ids + 1, mode="clip")
        if not known.all():
            ids = ids[known]
            bounds = lengths_to_offsets(known)[bounds]
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._buffer)]
        tokens = pa.Array.from_buffers(
            pa.large_binary(), len(self._offsets) - 1, buffers
        ).take(ids)
        separator = pa.scalar(b"" if self._byte_level else b" ", pa.large_binary())
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, tokens, mask=id_lists.is_null()),
            separator,
        )
        if not self._byte_level:
            return joined.cast(pa.string())
        return pa.array(
            [data and data.decode(errors="replace") for data in joined.to_pylist()],
            pa.string(),
        )


def _unicode_to_bytes() -> dict[str, int]:
    """Byte-level vocabularies spell visible bytes as themselves, and the others from U+0100 on."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + place): byte for place, byte in enumerate(hidden)
    }


def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Spell out a pattern's bracketed Unicode classes for lower-case Latin text, so that the faster ``re`` runs it."""
    latin = NON_LATIN_PATTERN.sub("", "".join(map(chr, range(0x2100)))).lower()

    def members(name: re.Match) -> str:
        return re.escape("".join(regex.findall(name[0], latin)))

    return re.compile(re.sub(r"\\p\{\w+\}|\\s", members, pattern))


def _require_supported(spec: dict) -> None:
    model = spec["model"]
    splitter = spec["pre_tokenizer"] or {}
    added_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or splitter.get("pretokenizers", [splitter])[-1].get("type") != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[option] for token in spec["added_tokens"] for option in added_options
        )
    ):
        raise ValueError(
            "only plain byte-level BPE vocabularies with literal added tokens are supported"
        )


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    offsets = lengths_to_offsets(
        np.array([len(ids) // ID_TYPE.itemsize for ids in packed], np.int64)
    )
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed), ID_TYPE).astype(np.int32)
    )
