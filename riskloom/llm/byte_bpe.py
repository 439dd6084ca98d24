"""Batch encoding with a byte-level BPE `tokenizer.json`, giving the ids that `tokenizers` gives.

Such a tokenizer never merges across the space before a word, so a batch is cut there and each
distinct word is encoded once. Ordinary words go through `tiktoken`, which is three times as fast,
after the vocabulary has been checked to make the two libraries agree.
"""

import json
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.arrays import RaggedArray, lengths_to_offsets, text_to_ragged
from riskloom.llm.words import WordTable

# The regex that the byte-level pre-tokenizer uses to split text.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to their own code point in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 leading bytes of characters that cannot be whitespace.
_IS_WORD_START_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])

# Latin, Greek and Cyrillic, whose character classes are stable across recent Unicode versions.
_SIMPLE_WORD_PATTERN = r"^ [!-~\x{C0}-\x{4FF}][\x{0}-\x{4FF}]*$"
_MAX_SIMPLE_WORD_BYTES = 256


class ByteBpeTokenizer:
    """A lossless byte-level BPE tokenizer. Added tokens in the text encode to their own ids."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                t["lstrip"] or t["rstrip"] or " " in t["content"]
                for t in config["added_tokens"]
            )
        ):
            raise ValueError("The tokenizer is not a plain byte-level BPE")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.added_tokens = [token["content"] for token in config["added_tokens"]]

        non_printable_bytes = (
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(non_printable_bytes, start=0x100))
        vocab = config["model"]["vocab"]
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): token_id
            for token, token_id in vocab.items()
        }
        id_to_piece = {token_id: piece for piece, token_id in ranks.items()}
        id_to_piece |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.size = max(id_to_piece) + 1
        self._pieces = [id_to_piece.get(token_id, b"") for token_id in range(self.size)]
        self._piece_bytes = np.array([len(piece) for piece in self._pieces])
        self._by_rank = None
        if self._merges_follow_ids(config["model"]):
            self._by_rank = tiktoken.Encoding(
                "byte_bpe",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids, treating nulls as empty."""
        data, offsets = text_to_ragged(texts)
        is_word_start = np.append(_IS_WORD_START_BYTE[data], False)
        is_word_start[offsets] = False
        word_table = WordTable.cut(
            data, offsets, (data == ord(" ")) & is_word_start[1:]
        )

        is_ordinary = self._is_ordinary(word_table.words)
        fast_ids, fast_lengths = self._encode_ordinary(
            word_table.words.filter(is_ordinary)
        )
        fallback = word_table.words.filter(~is_ordinary).to_pylist()
        fallback = [
            e.ids
            for e in self._tokenizer.encode_batch_fast(
                fallback, add_special_tokens=False
            )
        ]

        ids = np.concatenate(
            [fast_ids, np.fromiter(chain.from_iterable(fallback), np.int32)]
        )
        lengths = np.concatenate(
            [fast_lengths, np.fromiter(map(len, fallback), np.int64)]
        )
        inverse_order = np.argsort(
            np.argsort(~is_ordinary, kind="stable"), kind="stable"
        )
        return word_table.concatenate(
            ids, lengths_to_offsets(lengths)[inverse_order], lengths[inverse_order]
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text."""
        return b"".join([self._pieces[token_id] for token_id in ids.tolist()]).decode(
            errors="replace"
        )

    def _is_ordinary(self, words: pa.Array) -> np.ndarray:
        is_ordinary = np.asarray(pc.binary_length(words)) <= (
            _MAX_SIMPLE_WORD_BYTES if self._by_rank else 0
        )
        is_ordinary &= np.asarray(pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN))
        for token in self.added_tokens:
            is_ordinary &= ~np.asarray(pc.match_substring(words, token))
        return is_ordinary

    def _encode_ordinary(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one string, then derive per-word token counts from byte offsets."""
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, np.int64)
        data, offsets = text_to_ragged(words)
        ids = self._by_rank.encode_to_numpy(
            data.tobytes().decode(), disallowed_special=()
        )
        token_byte_offsets = lengths_to_offsets(self._piece_bytes[ids])
        return ids.astype(np.int32), np.diff(
            np.searchsorted(token_byte_offsets, offsets)
        )

    def _merges_follow_ids(self, model: dict) -> bool:
        """Check that merging in merge-list order is equivalent to merging by merged token id.

        This holds if ids ascend along the merge list and every piece encodes to itself.
        """
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merged_ids = [model["vocab"][left + right] for left, right in pairs]
        tokenize = self._tokenizer.model.tokenize
        pieces = model["vocab"].keys() - self.added_tokens
        return merged_ids == sorted(merged_ids) and all(
            len(tokenize(piece)) == 1 for piece in pieces
        )


@lru_cache(maxsize=1)
def load_byte_bpe(content: bytes) -> ByteBpeTokenizer:
    """Load a tokenizer from the bytes of a `tokenizer.json`, cached per Python worker."""
    return ByteBpeTokenizer(content)
