"""Encode and decode documents with a pretrained byte-pair encoding (BPE) vocabulary.

Output matches the `tokenizers` library without added special tokens, truncation or padding. Encoding
and decoding each take one pass with no shuffle, and merges run once per distinct word in a chunk.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from bursalens.llm import ragged
from bursalens.llm.batches import map_batches, map_texts
from bursalens.llm.bpe_merges import Merges
from bursalens.llm.terms import Terms

# Encoding uses about 50x the chunk size in memory because words are converted to Python strings.
_CHUNK_BYTES = 1 << 19

# Normalizer and pre-tokenizer settings for vocabularies that lowercase text and drop whitespace.
_CASE_FOLDING = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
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
# Latin letters and common punctuation are already in NFC and are stable across Unicode versions.
_NON_LATIN_PATTERN = r"[^\t-\r -ɏ‐-‧€]"


@dataclass(frozen=True)
class Vocabulary:
    """Encoding and decoding tables loaded from a tokenizer file, and bounded by that file's size."""

    split_words: Callable[[str], list[str]]
    added: dict[str, int]
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    merges: Merges
    pieces: pa.Array
    separator: bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        added_pattern = (
            "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
            or "(?!)"
        )
        split_on_added_tokens = regex.compile(f"({added_pattern})").split
        words = []
        text_offsets = [0]
        added_positions = []
        added_ids = []
        for text in texts.to_pylist():
            for i, segment in enumerate(split_on_added_tokens(text)):
                if i % 2:
                    added_positions.append(len(words))
                    added_ids.append(self.added[segment])
                # A one-byte word encodes to exactly one token, so use it as a placeholder for an added token.
                words += ["!"] if i % 2 else self.split_words(segment)
            text_offsets.append(len(words))

        terms = Terms.of(pa.array(words, pa.large_string()), np.array(text_offsets))
        word_bytes, offsets = ragged.utf8_bytes(terms.vocabulary)
        symbols = self.byte_ids[word_bytes]
        symbols[offsets[1:] - 1] = self.last_byte_ids[word_bytes[offsets[1:] - 1]]
        tokens, lengths = self.merges.apply(symbols, offsets)

        ids = tokens[ragged.concat_ranges(offsets[terms.ids], lengths[terms.ids])]
        word_starts = ragged.lengths_to_offsets(lengths[terms.ids])
        ids[word_starts[added_positions]] = added_ids
        return ragged.to_arrow(ids, word_starts[terms.offsets])

    def decode(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.pieces))
        offsets = ragged.lengths_to_offsets(in_vocab)[
            ragged.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            ragged.to_arrow(self.pieces.take(flat_ids[in_vocab]), offsets),
            self.separator,
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level BPE vocabulary from a `tokenizers` JSON file. Only the driver needs the file."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _check_supported(spec)
    model = spec["model"]
    byte_chars = _bytes_to_unicode()
    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    tokens = sorted(token_to_id | added_tokens, key=(token_to_id | added_tokens).get)
    char_to_byte = (
        {char: byte for byte, char in enumerate(byte_chars)} if spec["decoder"] else {}
    )
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]
    return Vocabulary(
        split_words=_build_pre_tokenizer(spec),
        added=added_tokens,
        byte_ids=np.array([token_to_id[char] for char in byte_chars], np.int32),
        last_byte_ids=np.array(
            [token_to_id[char + suffix] for char in byte_chars], np.int32
        ),
        merges=Merges(
            pd.Index(
                [token_to_id[left] << 32 | token_to_id[right] for left, right in pairs],
                dtype=np.int64,
            ),
            np.array([token_to_id[left + right] for left, right in pairs], np.int32),
        ),
        pieces=pa.array(pieces, pa.binary()),
        separator=b"" if spec["decoder"] else b" ",
    )


def encode(
    documents: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` and the token `ids` of each row's full text. Null text yields an empty array."""
    schema = "ids array<int>"
    return map_texts(
        documents,
        keep_cols,
        lambda texts: [vocabulary.encode(texts)],
        schema,
        chunk_bytes=_CHUNK_BYTES,
    )


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` and the `decoded` text of each row's `ids`, skipping null and unknown IDs.

    If the vocabulary has no decoder, the raw token strings are joined with spaces.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield *batch.columns[:-1], vocabulary.decode(batch.columns[-1])

    schema = StructType(
        [*encoded.select(*keep_cols).schema, StructField("decoded", StringType())]
    )
    return map_batches(
        encoded.select(*keep_cols, encoded["ids"].alias("_ids")),
        decode_partition,
        schema,
    )


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in a single pass, returning both `ids` and `decoded`."""

    def encode_decode(texts: pa.Array) -> Sequence:
        ids = vocabulary.encode(texts)
        return ids, vocabulary.decode(ids)

    return map_texts(
        documents,
        keep_cols,
        encode_decode,
        "ids array<int>, decoded string",
        chunk_bytes=_CHUNK_BYTES,
    )


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported_options += [
        token[name]
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        token["normalized"] and spec["normalizer"] for token in spec["added_tokens"]
    ]
    is_byte_level = {
        last_step.get("type"),
        (spec["decoder"] or last_step).get("type"),
    } == {"ByteLevel"}
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or last_step["add_prefix_space"]
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported.")


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 up."""
    non_printable = [
        byte
        for byte in range(256)
        if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
    ]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _build_pre_tokenizer(spec: dict) -> Callable[[str], list[str]]:
    """Build a function that normalises text and splits it into words.

    Rare characters depend on the Unicode tables in `tokenizers`, so they go through its normalizer and
    pre-tokenizer. Latin text under the known case-folding config takes an equivalent single-regex fast path.
    """
    empty_vocab_spec = spec | {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(empty_vocab_spec))
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    rules = (
        (spec["normalizer"] or {}).get("normalizers"),
        spec["pre_tokenizer"].get("pretokenizers"),
    )
    is_case_folding = rules == (_CASE_FOLDING, _PRE_TOKENIZERS)
    word_regex = regex.compile(_WORD_PATTERN)
    non_latin_regex = regex.compile(_NON_LATIN_PATTERN)

    def pre_tokenize(text: str) -> list[str]:
        if is_case_folding and not non_latin_regex.search(text):
            return word_regex.findall(text.lower())
        normalized = normalizer.normalize_str(text) if normalizer else text
        return [
            normalized[start:end]
            for _, (start, end) in pre_tokenizer.pre_tokenize_str(normalized)
        ]

    return pre_tokenize
