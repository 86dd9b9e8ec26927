"""Tokenization with the `tokenizers` library, sped up by caching each word's encoding.

Most words in a corpus are repeats, so texts are split into chunks at positions where the tokenizer
is guaranteed to split too, and only cache misses go through the library. The ids and offsets match
those from encoding each text in one call. Texts are not split if the tokenizer's configuration is
unrecognised.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stormsieve.errors import ConfigurationError, MissingInputError
from stormsieve.llm.arrays import from_binary, sizes_to_offsets, to_binary
from stormsieve.llm.lexicon import SpanCache
from stormsieve.llm.texts import WHITE_SPACE, Texts
from stormsieve.llm.workers import get_or_build_cached

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_BYTES = 4
CHUNKS_PER_CALL = 256

LETTERS = bytes(b for b in range(128) if chr(b).isalpha())
CLOSING_PUNCTUATION = b".,;:!?"
# The last two UTF-8 bytes of each non-ASCII whitespace character.
WIDE_SPACE_ENDINGS = [
    int.from_bytes(chr(code_point).encode()[-2:])
    for code_point in range(128, 0x3001)
    if chr(code_point).isspace()
]
# Normalizers that never depend on context across whitespace or closing punctuation.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# A pre-tokenizer that keeps runs of letters, single digits and runs of punctuation or symbols.
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file on the driver. `folder` defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ConfigurationError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    if not (path := Path(folder, name)).is_file():
        raise MissingInputError(f"There is no tokenizer file {path}.")
    return path


def broadcast_tokenizer(spark: SparkSession, path: Path | str) -> Broadcast:
    """Broadcast a tokenizer's JSON definition, so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


@dataclass(frozen=True)
class Tokens:
    """The concatenated token ids of a batch, with the offset of each text's first token."""

    ids: np.ndarray
    offsets: np.ndarray

    def closed_with(self, eos_id: int) -> "Tokens":
        """Return a copy with `eos_id` appended to each text."""
        ids = np.insert(self.ids, self.offsets[1:], eos_id)
        return Tokens(ids, self.offsets + np.arange(len(self.offsets)))


def encode(tokenizer_json: str, texts: Texts) -> Tokens:
    """Encode each text as little-endian 32-bit token ids, without adding special tokens."""
    ids, chunk_offsets, boundaries = get_or_build_cached(
        _ChunkEncoder, tokenizer_json, "ids"
    ).encode(texts)
    return Tokens(ids, chunk_offsets[np.searchsorted(boundaries, texts.offsets)])


def token_spans(
    tokenizer_json: str, texts: Texts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return token starts and ends in batch-relative code points, and each text's token offset."""
    spans, chunk_offsets, boundaries = get_or_build_cached(
        _ChunkEncoder, tokenizer_json, "spans"
    ).encode(texts)
    token_offsets = chunk_offsets // 2
    chunk_starts = np.repeat(texts.code_points(boundaries[:-1]), np.diff(token_offsets))
    offsets = token_offsets[np.searchsorted(boundaries, texts.offsets)]
    return spans[0::2] + chunk_starts, spans[1::2] + chunk_starts, offsets


class _ChunkEncoder:
    """Encodes text chunks as either token ids or (start, end) token spans."""

    def __init__(self, tokenizer_json: str, mode: Literal["ids", "spans"]) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(tokenizer_json)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(config)
        self._spans = mode == "spans"
        can_join_words = self._cuts_at_words and not self._spans
        self._ends_word = self._word_end_flags(config) if can_join_words else None
        self._cache = SpanCache(self._encode_chunks)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat values, each chunk's offset into them, and the chunk byte boundaries."""
        boundaries = (
            _word_ends(texts) if self._cuts_at_words else np.unique(texts.offsets)
        )
        return (
            *from_binary(
                self._cache.results(texts.raw, boundaries[:-1], boundaries[1:]), "<u4"
            ),
            boundaries,
        )

    def _encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        texts = np.array([chunk.decode() for chunk in chunks], object)
        is_word = np.array(
            [self._ends_word is not None and t.strip().isalpha() for t in texts]
        )
        groups = (self._encode_any, texts[~is_word]), (
            self._encode_words,
            texts[is_word],
        )
        encoded = [
            encode_fn(group[start : start + CHUNKS_PER_CALL].tolist())
            for encode_fn, group in groups
            for start in range(0, len(group), CHUNKS_PER_CALL)
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_any(self, chunks: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        values = np.array(
            encoding.offsets if self._spans else encoding.ids, "<u4"
        ).ravel()
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(chunks)
        )
        return to_binary(values, sizes_to_offsets(2 * sizes if self._spans else sizes))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode twice as fast by skipping offset tracking and splitting on end-of-word tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        offsets = np.flatnonzero(np.append(True, self._ends_word[ids]))
        is_aligned = len(offsets) == len(words) + 1
        return to_binary(ids, offsets) if is_aligned else self._encode_any(words)

    def _word_end_flags(self, config: dict) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None without an end-of-word suffix."""
        if not (suffix := config["model"].get("end_of_word_suffix")):
            return None
        vocabulary = self._tokenizer.get_vocab()
        flags = np.zeros(max(vocabulary.values()) + 1, bool)
        flags[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return flags


def _word_ends(texts: Texts) -> np.ndarray:
    """Find text boundaries, starts of whitespace, and closing punctuation after a letter."""
    data = texts.data
    is_space = texts.among(WHITE_SPACE)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & (data[:-1] > ord(" "))
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    trailing_bytes = (
        data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    )
    is_boundary[multibyte_ends[np.isin(trailing_bytes, WIDE_SPACE_ENDINGS)] + 1] = False
    is_boundary[1:-1] |= (
        texts.among(CLOSING_PUNCTUATION)[1:] & texts.among(LETTERS)[:-1]
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _cuts_at_words(config: dict) -> bool:
    """Check whether the tokenizer config guarantees that no token crosses a word boundary."""
    first_step, *later_steps = list(
        _iter_steps(config["pre_tokenizer"], "pretokenizers")
    ) or [{}]
    added_tokens = config["added_tokens"]
    contents = Texts.of(
        pa.array([token["content"] for token in added_tokens], pa.string())
    )
    return (
        (
            first_step == WORD_SPLIT
            or _is_plain_byte_level(first_step)
            and first_step.get("use_regex", True)
        )
        and all(map(_is_plain_byte_level, later_steps))
        and all(
            step in LOCAL_NORMALIZERS
            for step in _iter_steps(config["normalizer"], "normalizers")
        )
        and config["post_processor"] is None
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len(_word_ends(contents)) == len(added_tokens) + 1
    )


def _is_plain_byte_level(step: dict) -> bool:
    return step.get("type") == "ByteLevel" and not step["add_prefix_space"]


def _iter_steps(component: dict | None, sequence_key: str) -> Iterator[dict]:
    if component is not None:
        yield from component.get(sequence_key, [component])
