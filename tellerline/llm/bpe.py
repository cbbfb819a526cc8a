"""Encode text to token ids and decode it back using a byte pair encoding (BPE) vocabulary.

No shuffle is needed. Each task processes a few megabytes of text at a time, encodes each distinct
word once (see ``bpe_merges``) and assembles each text's ids from the results. The vocabulary is
serialized with the tasks, so only the submitting machine needs the file.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tellerline.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    split_words,
    text_slices,
)
from tellerline.llm.bpe_merges import Merges
from tellerline.llm.frames import unique_column_name

_SLICE_BYTES = 6 << 20

# Bytes that map to their own code point in the vocabulary. The rest map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_OTHER_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_LETTERS = "".join(
    chr(0x100 + _OTHER_BYTES.index(byte) if byte in _OTHER_BYTES else byte)
    for byte in range(256)
)

# Below this code point, text is already in NFC and all Unicode versions agree on what is a letter.
_END_OF_LATIN = chr(0x180)

# The normalizer sequence that a WordTokenizer file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The ByteLevel pre-tokenizer's word pattern, and positions that are always word boundaries in it.
_BYTE_LEVEL_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_CHUNK_BOUNDARY = re.compile(rb"(?<=[!-~])(?=\s)")

# Unsupported special token and model options.
_MATCHING_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class Tokenizer(ABC):
    """Base class for byte-level BPE models loaded from a ``tokenizers`` JSON file.

    Text is split into *chunks* at whitespace, and each distinct chunk into words by ``pattern``.
    The ``tokenizers`` library is used only for its Unicode tables on non-Latin text, because
    results depend on the Unicode version.
    """

    def __init__(self, spec: dict, pattern: str):
        model = spec["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        special_tokens = _get_special_tokens(spec)
        id_to_token = {
            i: self._written(t) for t, i in vocab.items() if t not in special_tokens
        }
        id_to_token |= {i: t.encode() for t, i in special_tokens.items()}
        self._names = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )

        self._inner_ids = np.array([vocab[char] for char in _BYTE_LETTERS])
        self._final_ids = np.array([vocab[char + suffix] for char in _BYTE_LETTERS])
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        merge_rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        symbols = {
            i: self._symbols(pa.array([t]))[0].tolist()
            for t, i in special_tokens.items()
        }
        self._merges = Merges(merge_rules, len(self._names), symbols)

        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._word = regex.compile(pattern)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        chunks, offsets = self._chunks(texts)
        chunks = chunks.dictionary_encode()
        words = self._words(chunks.dictionary)
        indexed_words = words.values.dictionary_encode()
        word_ids = self._merges.encode(*self._symbols(indexed_words.dictionary))
        chunk_ids = _concat_lists(word_ids.take(indexed_words.indices), words.offsets)
        return _concat_lists(chunk_ids.take(chunks.indices), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each row of token ids to text, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        out_of_range = (flat_ids < 0) | (flat_ids >= len(self._names))
        tokens = self._names.take(pa.array(flat_ids, mask=out_of_range))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        return self._joined(pa.ListArray.from_arrays(offsets, tokens.drop_null()))

    def _words(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into special tokens and words."""
        splitter = pre_tokenizers.Split(
            Regex(self._word.pattern), "removed", invert=True
        )

        def pre_tokenize(text: str) -> list[str]:
            if text.isascii() or max(text) < _END_OF_LATIN:
                return self._word.findall(self._normalised(text, is_latin=True))
            matches = splitter.pre_tokenize_str(self._normalised(text, is_latin=False))
            return [word for word, _ in matches]

        def split_chunk(chunk: bytes) -> list[str]:
            parts = self._special.split(chunk.decode(errors="replace"))
            words = pre_tokenize(parts[0])
            for i in range(1, len(parts), 2):
                words += [parts[i], *pre_tokenize(parts[i + 1])]
            return words

        chunk_bytes = chunks.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(
            [split_chunk(chunk) for chunk in chunk_bytes], pa.list_(pa.string())
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Convert words to a ragged array with one token id per byte."""
        byte_values, offsets = from_binary(words, np.uint8)
        symbols = self._inner_ids[byte_values]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[byte_values[last_indices]]
        return symbols, offsets

    @abstractmethod
    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a ragged array of chunks. Words never span chunk boundaries."""

    @abstractmethod
    def _normalised(self, text: str, is_latin: bool) -> str:
        """Normalize text to the form the vocabulary expects."""

    @abstractmethod
    def _written(self, token: str) -> bytes:
        """Return the bytes that a vocabulary token decodes to."""

    @abstractmethod
    def _joined(self, tokens: pa.ListArray) -> pa.Array:
        """Join each list of decoded tokens into a string."""


class WordTokenizer(Tokenizer):
    """Lowercasing BPE tokenizer that drops whitespace and uses an end-of-word suffix.

    The tokenizer file defines no decoder, so decoding joins the token strings with spaces.
    Unsupported tokenizer files raise ``ValueError``.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        super().__init__(spec, _get_word_pattern(spec))

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return split_words(texts)

    def _normalised(self, text: str, is_latin: bool) -> str:
        if is_latin:
            return text.lower()
        return normalizers.Lowercase().normalize_str(
            normalizers.NFC().normalize_str(text)
        )

    def _written(self, token: str) -> bytes:
        return token.encode()

    def _joined(self, tokens: pa.ListArray) -> pa.Array:
        return pc.binary_join(tokens, b" ").view(pa.string())


class LosslessTokenizer(Tokenizer):
    """BPE tokenizer that preserves case and whitespace, so text round-trips exactly.

    Incomplete UTF-8 sequences decode to U+FFFD. Unsupported tokenizer files raise ``ValueError``.
    """

    def __init__(self, path: str | Path):
        match spec := json.loads(Path(path).read_text(encoding="utf-8")):
            case {
                "model": {"type": "BPE", **model},
                "normalizer": None,
                "pre_tokenizer": {
                    "type": "ByteLevel",
                    "add_prefix_space": False,
                    **splitting,
                },
                "decoder": {"type": "ByteLevel"},
            } if splitting.get("use_regex", True) and not any(
                map(model.get, _MODEL_OPTIONS)
            ):
                super().__init__(spec, _BYTE_LEVEL_WORD)
            case _:
                raise ValueError(
                    "Only plain byte-level BPE without a normaliser is supported"
                )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        chunks = pa.array(
            [_CHUNK_BOUNDARY.split(text) for text in encoded], pa.list_(pa.binary())
        )
        return chunks.values, chunks.offsets.to_numpy()

    def _normalised(self, text: str, is_latin: bool) -> str:
        return text

    def _written(self, token: str) -> bytes:
        return bytes(map(_BYTE_LETTERS.index, token))

    def _joined(self, tokens: pa.ListArray) -> pa.Array:
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding its token ``ids`` and token count ``n_tokens``.

    Special tokens are never inserted, but those already in the text are encoded to their ids. Null
    or empty text yields no ids, as does whitespace-only text if the tokenizer drops whitespace. All
    rows are preserved, including duplicates. If ``decode`` is true, the same pass also adds the
    ``decoded`` column that ``decode_documents`` would produce.
    """
    fields = (
        {"ids": "array<int>", "decoded": "string"} if decode else {"ids": "array<int>"}
    )

    @F.arrow_udf(", ".join(f"{name} {dtype}" for name, dtype in fields.items()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts, _SLICE_BYTES):
                ids = tokenizer.encode(texts[row_slice])
                columns = [ids, tokenizer.decode(ids)] if decode else [ids]
                yield pa.StructArray.from_arrays(columns, list(fields))

    temp_col = unique_column_name(docs, "encoding")
    columns = {field: F.col(temp_col)[field] for field in fields}
    columns["n_tokens"] = F.size(columns["ids"]).cast("bigint")
    return docs.withColumn(temp_col, encode("text")).withColumns(columns).drop(temp_col)


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from each row's ``ids``.

    Null and unknown ids are skipped, and a null or empty array decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return tokenizer.decode(ids)

    return docs.withColumn("decoded", decode("ids"))


def _get_word_pattern(spec: dict) -> str:
    """Return the pre-tokenizer's word regex, or raise ``ValueError`` if the spec is unsupported."""
    match spec:
        case {
            "model": {
                "type": "BPE",
                "end_of_word_suffix": str(suffix),
                "dropout": None,
            },
            "normalizer": {"normalizers": steps},
            "pre_tokenizer": {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            },
            "decoder": None,
        } if (
            suffix
            and steps == _NORMALIZERS
            and " " not in "".join(regex.findall(pattern, "a b"))
        ):
            return pattern
    raise ValueError(
        "Only lower-cased byte-level BPE with word ends and no decoder is supported"
    )


def _get_special_tokens(spec: dict) -> dict[str, int]:
    """Map special tokens to ids, validating that each matches literally and cannot span chunks."""
    for token in spec["added_tokens"]:
        if any(map(token.get, _MATCHING_OPTIONS)) or re.search(r"\s", token["content"]):
            raise ValueError(f"The special token {token['content']!r} is not supported")
    return {token["content"]: token["id"] for token in spec["added_tokens"]}


def _concat_lists(lists: pa.ListArray, offsets: pa.Array | np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
