"""SentencePiece encoding and decoding using the `tokenizers` library, with a parity check."""

import os
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import (
    RaggedArray,
    ragged_to_list,
    iter_bounded_slices,
    list_to_ragged,
    lengths_to_offsets,
    text_to_ragged,
)
from riskloom.llm.sentencepiece_model import SPACE_MARKER, PieceType, SentencePieceModel
from riskloom.llm.tasks import Columns, with_computed_columns
from riskloom.llm.vocabularies import broadcast_file
from riskloom.llm.words import WordTable

# A normaliser message that disables the character map, leading space and whitespace clean-up.
# When it is appended to a serialised model, Protobuf merges it into that model.
_IDENTITY_NORMALIZER_PROTO = bytes.fromhex("1a06 1200 1800 2000")

_BYTES_PER_STRING = 512
_STRINGS_PER_CALL = 512
_IDS_PER_CALL = 1 << 17


def encode_texts(
    docs: DataFrame,
    model_path: str,
    text_column: str = "text",
    threads: int | None = None,
) -> DataFrame:
    """Add token `ids` and a `parity` flag: whether `sentencepiece` normalises and encodes the same.

    Each task encodes its batches using `threads` threads, defaulting to `spark.task.cpus`. The
    thread count is fixed on first use in each Python worker.

    A null or empty text produces an empty id list. Control strings such as `</s>` are treated as
    plain text. Rows are encoded independently and in full, so duplicates and empty tables need no
    special handling. Existing `ids` and `parity` columns are replaced, and all others are preserved.
    """
    model, threads = broadcast_file(
        docs.sparkSession, model_path
    ), _resolve_thread_count(docs, threads)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, parity = _load_codec(model.value, threads).encode(texts)
        return {"ids": ragged_to_list(*ids), "parity": parity}

    return with_computed_columns(
        docs, col(text_column), encode_batch, "ids array<int>, parity boolean"
    )


def decode_ids(
    df: DataFrame, model_path: str, ids_column: str = "ids", threads: int | None = None
) -> DataFrame:
    """Add a `decoded` column containing the normalised text for the token ids.

    Control, null and out-of-vocabulary ids are skipped, and a null list is treated as empty.
    Byte tokens that do not form valid UTF-8 decode to U+FFFD.
    """
    model, threads = broadcast_file(df.sparkSession, model_path), _resolve_thread_count(
        df, threads
    )

    def decode_batch(ids: pa.Array) -> Columns:
        return {
            "decoded": _load_codec(model.value, threads).decode(*list_to_ragged(ids))
        }

    ids = coalesce(array_compact(ids_column), array().cast("array<int>"))
    return with_computed_columns(df, ids, decode_batch, "decoded string")


class _Codec:
    def __init__(self, content: bytes):
        model = SentencePieceModel.parse(content)
        self._content = content
        self._normalizer = model.normalizer()
        self._tokenizer = model.tokenizer()
        self._tokenizer.normalizer = None
        tokens = [piece.text for piece in model.pieces]
        self._splits_at_words = SPACE_MARKER in tokens and all(
            SPACE_MARKER not in token.lstrip(SPACE_MARKER) for token in tokens
        )
        self._starts_blank = np.array(
            [token.startswith(SPACE_MARKER) for token in tokens]
        )
        self._ends_blank = np.array([token.endswith(SPACE_MARKER) for token in tokens])
        self._is_text = np.array(
            [piece.kind is not PieceType.CONTROL for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Return each text's token ids and a flag for parity with `sentencepiece`."""
        raw_texts = texts.fill_null("").to_pylist()
        normalized = [self._normalizer.normalize_str(text) for text in raw_texts]
        expected = map(self._original.normalize, raw_texts)
        normalizer_parity = np.array(
            [text.replace(" ", SPACE_MARKER) == next(expected) for text in normalized],
            bool,
        )

        data, offsets = text_to_ragged(
            pa.array([t.replace(SPACE_MARKER, " ") for t in normalized], pa.string())
        )
        is_separator = (data == ord(" ")) & self._splits_at_words
        word_table = WordTable.cut(
            data, offsets, is_separator & ~np.roll(is_separator, 1)
        )
        ids, lengths, mismatches = self._encode_words(word_table.words)
        parity = normalizer_parity & (word_table.totals(mismatches) == 0)
        return (
            word_table.concatenate(ids, lengths_to_offsets(lengths)[:-1], lengths),
            parity,
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each row of token ids to text."""
        is_decodable = (
            (ids >= 0)
            & (ids < len(self._is_text))
            & self._is_text.take(ids, mode="clip")
        )
        ids, offsets = ids[is_decodable], lengths_to_offsets(is_decodable)[offsets]
        texts = []
        for row_slice in iter_bounded_slices(np.diff(offsets), _IDS_PER_CALL):
            id_lists = [
                ids[start:end].tolist()
                for start, end in zip(offsets[:-1][row_slice], offsets[1:][row_slice])
            ]
            texts += self._tokenizer.decode_batch(id_lists, skip_special_tokens=False)
        return texts

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flat token ids, plus each word's token count and `sentencepiece` mismatch flag.

        Per-word call overhead would exceed the encoding cost, so words are concatenated wherever
        a space marker allows the word boundary to be recovered from the token ids.
        """
        data, offsets = text_to_ragged(words)
        starts = offsets[:-1]
        joins_previous = (
            (data[starts] == ord(" "))
            & (data[starts - 1] != ord(" "))
            & self._splits_at_words
        )
        joins_previous &= np.diff(starts // _BYTES_PER_STRING, prepend=-1) == 0
        content = data.tobytes()
        bounds = np.append(starts[~joins_previous], len(data)).tolist()
        strings = [
            content[start:end].decode() for start, end in zip(bounds, bounds[1:])
        ]
        ids, lengths, string_mismatches = self._encode_strings(strings)

        is_word_start = self._starts_blank[ids] & ~self._ends_blank[np.roll(ids, 1)]
        is_word_start = np.append(is_word_start & self._splits_at_words, True)
        is_word_start[lengths_to_offsets(lengths)] = True
        mismatches = string_mismatches[np.cumsum(~joins_previous) - 1]
        mismatches[mismatches] = self._encode_strings(
            words.filter(mismatches).to_pylist()
        )[2]
        return ids, np.diff(np.flatnonzero(is_word_start)), mismatches

    def _encode_strings(
        self, strings: list[str]
    ) -> tuple[np.ndarray, list[int], np.ndarray]:
        ids = [np.empty(0, np.int32)]
        lengths = []
        mismatches = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            actual_ids = [encoding.ids for encoding in encodings]
            expected_ids = self._original_segmenter.encode(batch, num_threads=1)
            ids.append(np.fromiter(chain.from_iterable(actual_ids), np.int32))
            lengths += map(len, actual_ids)
            mismatches += (
                actual != expected for actual, expected in zip(actual_ids, expected_ids)
            )
        return np.concatenate(ids), lengths, np.array(mismatches, bool)

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _original_segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self._content + _IDENTITY_NORMALIZER_PROTO
        )


def _resolve_thread_count(df: DataFrame, requested_threads: int | None) -> int:
    return requested_threads or int(df.sparkSession.conf.get("spark.task.cpus", "1"))


@lru_cache(maxsize=1)
def _load_codec(content: bytes, threads: int) -> _Codec:
    os.environ.update(
        TOKENIZERS_PARALLELISM=str(threads > 1), RAYON_NUM_THREADS=str(threads)
    )
    return _Codec(content)
