"""Batch tokenization with a byte-level BPE tokenizer in the ``tokenizers`` format."""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from scorebook.llm.arrays import lengths_to_offsets, concat_ranges, get_utf8_buffers

# The byte-level pre-tokenization regex, and the bytes that the format maps to themselves.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of bytes that cannot start a whitespace character in UTF-8.
_BEGINS_NON_SPACE = np.array(
    [b > 0x20 and b not in b"\xc2\xe1\xe2\xe3" for b in range(256)]
)

# Delimits words encoded in a single call. It spans two words, so no single word can contain it.
_SEPARATOR = " <next word>"
_MAX_FAST_PATH_WORD_LENGTH = 256

_SENTENCE_END_PATTERN = re.compile(r"[.!?…][\"'”’)\]]*\Z")
_HARD_BREAK_PATTERN = re.compile(r"[\n。！？]\Z")


def _token_bytes(config: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id. Ids must follow BPE merge rank order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
    )
    if not is_supported:
        raise ValueError("Only a plain byte-level BPE tokenizer can be used")
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError("The tokenizer's ids must follow the order of its merges")
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    return {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
    }


class CachedTokenizer:
    """Produce the same ids as the source tokenizer several times faster, and find sentence ends.

    A byte-level tokenizer never merges across the space before a word, so each distinct word in a
    batch is encoded only once, using ``tiktoken`` with the same merges. Very long words, on which
    it is slow, fall back to ``tokenizers``. The tokenizer file is read on the driver, so executors
    do not need a copy.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        special_ids = set(self._special.values())
        self._ranks = {
            token: token_id
            for token, token_id in _token_bytes(config).items()
            if token_id not in special_ids
        }
        self._separator_id = 1 + max(*self._ranks.values(), *self._special.values())
        token_texts = [""] * self._separator_id
        for token, token_id in self._ranks.items():
            token_texts[token_id] = token.decode(errors="replace")
        self._is_stop = np.array(
            [bool(_SENTENCE_END_PATTERN.search(text)) for text in token_texts]
        )
        self._is_hard_stop = np.array(
            [bool(_HARD_BREAK_PATTERN.search(text)) for text in token_texts]
        )
        self._begins_word = np.array([text.startswith(" ") for text in token_texts])

    @cached_property
    def _quick(self) -> tiktoken.Encoding:
        special_tokens = {**self._special, _SEPARATOR: self._separator_id}
        return tiktoken.Encoding(
            "words",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=special_tokens,
        )

    @cached_property
    def _thorough(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, and each word's start offset and token count."""
        is_long = pc.greater(pc.binary_length(words), _MAX_FAST_PATH_WORD_LENGTH)
        joined = _SEPARATOR.join([*pc.if_else(is_long, "", words).to_numpy(False), ""])
        parts = [self._quick.encode_to_numpy(joined, allowed_special="all")]
        ends = np.flatnonzero(parts[0] == self._separator_id)
        lengths = np.diff(ends, prepend=-1) - 1
        starts = ends - lengths
        next_offset = len(parts[0])
        for idx in np.flatnonzero(is_long):
            token_ids = self._thorough.encode(
                words[idx].as_py(), add_special_tokens=False
            ).ids
            parts.append(np.array(token_ids, np.uint32))
            starts[idx], lengths[idx], next_offset = (
                next_offset,
                len(token_ids),
                next_offset + len(token_ids),
            )
        return np.concatenate(parts), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        spaces = np.flatnonzero(content[:-1] == 0x20)
        is_boundary[
            spaces[_BEGINS_NON_SPACE[content[spaces + 1]] & ~is_boundary[spaces + 1]]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(content)
        ).dictionary_encode()
        token_ids, starts, lengths = self._encode_words(words.dictionary)
        starts = starts[words.indices]
        lengths = lengths[words.indices]
        return (
            token_ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def sentence_ends(self, token_ids: np.ndarray) -> np.ndarray:
        """Return positions after a hard break, or after terminal punctuation followed by a space."""
        current_ids = token_ids[:-1]
        next_ids = token_ids[1:]
        is_end = self._is_hard_stop[current_ids] | (
            self._is_stop[current_ids] & self._begins_word[next_ids]
        )
        return np.flatnonzero(is_end) + 1
