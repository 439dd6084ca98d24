"""Token-level chat formatting.

Each turn's text is encoded separately and placed between reserved ids outside the vocabulary, so
no text can inject a marker and no token crosses a loss mask boundary. Control strings in the text
are also escaped, which keeps the formatted text as unambiguous as the ids.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
)

from riskloom.llm.arrays import (
    ragged_to_list,
    list_to_ragged,
    lengths_to_offsets,
    concat_ranges,
)
from riskloom.llm.byte_bpe import ByteBpeTokenizer, load_byte_bpe
from riskloom.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    configure_workers,
)
from riskloom.llm.vocabularies import broadcast_file
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import with_running_totals

PART_BYTES = 4 << 20

_TURN_OVERHEAD_BYTES = 64
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, ids array<int>, loss_mask array<boolean>, text string"
)
_DECODED_SCHEMA = (
    "conv_id bigint, part bigint, turns array<struct<role: string, text: string>>, "
    "loss_text string, formatted_chars bigint"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def _default_role_markers() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[ANSWER]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit each role's turns, and the roles whose text counts towards the loss.

    For a role not in `roles`, the role name goes between the first two markers of `other`, followed
    by the text and the third marker. `learn_to_stop` also includes the closing marker of each
    `learned` role's turn in the loss mask.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_default_role_markers)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    learned: tuple[str, ...] = ("assistant",)
    learn_to_stop: bool = False

    def __post_init__(self) -> None:
        if any(len(marker) < 2 or "\\" in marker for marker in self.markers):
            raise ValueError("A marker needs two characters or more, and no backslash")
        start_markers = [
            self.begin,
            *self.other[:2],
            *(start for start, _ in self.roles.values()),
        ]
        end_markers = {self.other[2], *(end for _, end in self.roles.values())}
        if len(set(start_markers) - end_markers) < len(start_markers):
            raise ValueError("Every opening marker must differ from all other markers")

    @property
    def markers(self) -> list[str]:
        """The distinct marker strings, ordered by reserved id."""
        role_markers = (marker for pair in self.roles.values() for marker in pair)
        return list(dict.fromkeys([self.begin, *role_markers, *self.other]))


def format_chats(
    turns_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training examples.

    Returns `conv_id`, `part`, `ids`, `loss_mask` and the formatted `text`. Each conversation
    normally produces one row, with part 0. Conversations larger than `part_bytes` are split at turn
    boundaries into multiple parts, so that no task has to hold an entire one in memory.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null id form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_bc = broadcast_file(turns_df.sparkSession, tokenizer_path)
    normalized_df = turns_df.select(
        col("conv_id").cast("bigint").alias("conv_id"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    sort_columns = normalized_df.columns[1:]
    sorted_turns = sort_array(collect_list(struct(*sort_columns))).alias("turns")
    parts_df = (
        _assign_parts(normalized_df, sort_columns, part_bytes)
        .groupBy("conv_id", "part")
        .agg(sorted_turns)
    )

    def encode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = _ChatCodec(load_byte_bpe(tokenizer_bc.value), template).assemble(
            batch.to_pylist()
        )
        yield {"conv_id": batch["conv_id"], "part": batch["part"], **encoded}

    turn_arrays_df = parts_df.select("conv_id", "part", "turns.role", "turns.text")
    return map_batches(turn_arrays_df, encode_batch, _FORMATTED_SCHEMA)


def decode_chats(
    formatted_df: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode each part's `turns`, `loss_text` and `formatted_chars` from only its ids and mask."""
    tokenizer_bc = broadcast_file(formatted_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        codec = _ChatCodec(load_byte_bpe(tokenizer_bc.value), template)
        (ids, offsets), (loss_mask, _) = list_to_ragged(batch["ids"]), list_to_ragged(
            batch["loss_mask"]
        )
        parsed = map(
            codec.parse,
            np.split(ids, offsets[1:-1]),
            np.split(loss_mask, offsets[1:-1]),
        )
        columns = dict(zip(("turns", "loss_text", "formatted_chars"), zip(*parsed)))
        yield {"conv_id": batch["conv_id"], "part": batch["part"], **columns}

    tokens_df = formatted_df.select("conv_id", "part", "ids", "loss_mask")
    return map_batches(tokens_df, decode_batch, _DECODED_SCHEMA)


def compute_chat_digests(parts_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from the output of `decode_chats`.

    The results can be compared against the source data. Hashing is inherently sequential, so long
    conversations are streamed through it one part at a time.
    """
    configure_workers(parts_df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(_DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            _digest_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(digest_partition, _DIGEST_SCHEMA)


class _ChatCodec:
    def __init__(self, tokenizer: ByteBpeTokenizer, template: ChatTemplate):
        self._tokenizer = tokenizer
        self._template = template
        self._markers = template.markers
        self._reserved = {
            marker: tokenizer.size + i for i, marker in enumerate(self._markers)
        }
        self._role_of = {
            start_marker: role for role, (start_marker, _) in template.roles.items()
        }
        control_strings = [*self._markers, *tokenizer.added_tokens]
        first_char_patterns = (
            f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in control_strings
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))

    def assemble(self, parts: list[dict]) -> Columns:
        """Build the token ids, loss masks and formatted text for a batch of conversation parts."""
        segments = [list(self._segments(part)) for part in parts]
        strings, is_marker, in_loss = zip(
            *(segment for part in segments for segment in part)
        )
        strings, is_marker, in_loss = (
            pa.array(strings),
            np.array(is_marker),
            np.array(in_loss),
        )
        text_ids, text_offsets = self._tokenizer.encode(strings.filter(~is_marker))

        lengths = np.ones(len(strings), np.int64)
        lengths[~is_marker] = np.diff(text_offsets)
        segment_offsets = lengths_to_offsets(lengths)
        starts = segment_offsets[:-1]
        ends = segment_offsets[1:]
        ids = np.empty(segment_offsets[-1], np.int32)
        ids[concat_ranges(starts[~is_marker], lengths[~is_marker])] = text_ids
        ids[starts[is_marker]] = [
            self._reserved[m] for m in strings.filter(is_marker).to_pylist()
        ]

        start_counts = np.bincount(starts[in_loss], minlength=len(ids) + 1)
        loss_mask = (
            np.cumsum(
                start_counts - np.bincount(ends[in_loss], minlength=len(ids) + 1)
            )[:-1]
            > 0
        )
        part_offsets = segment_offsets[
            lengths_to_offsets([len(part) for part in segments])
        ]
        return {
            "ids": ragged_to_list(ids, part_offsets),
            "loss_mask": ragged_to_list(loss_mask, part_offsets),
            "text": ["".join(string for string, _, _ in part) for part in segments],
        }

    def parse(
        self, ids: np.ndarray, loss_mask: np.ndarray
    ) -> tuple[list[dict], str, int]:
        """Decode one part into its turns, its loss text and its formatted length in characters."""
        is_text = ids < self._tokenizer.size
        marker_positions = np.flatnonzero(~is_text).tolist()
        turns, custom_role, char_count = [], "", 0
        for pos, next_pos in zip(marker_positions, [*marker_positions[1:], len(ids)]):
            marker = self._markers[ids[pos] - self._tokenizer.size]
            content = self._tokenizer.decode(ids[pos + 1 : next_pos])
            char_count += len(marker) + len(content)
            if marker == self._template.other[0]:
                custom_role = _unescape(content)
            elif marker == self._template.other[1] or marker in self._role_of:
                role = self._role_of.get(marker, custom_role)
                turns.append({"role": role, "text": _unescape(content)})
        return (
            turns,
            _unescape(self._tokenizer.decode(ids[loss_mask & is_text])),
            char_count,
        )

    def _segments(self, part: dict) -> Iterator[tuple[str, bool, bool]]:
        """Yield `(string, is_marker, in_loss)` for each segment of a part."""
        template = self._template
        if part["part"] == 0:
            yield template.begin, True, False
        for role, text in zip(part["role"], part["text"]):
            start_marker, end_marker = template.roles.get(role, template.other[1:])
            if role not in template.roles:
                yield template.other[0], True, False
                yield self._escape(role), False, False
            yield start_marker, True, False
            yield self._escape(text), False, role in template.learned
            yield end_marker, True, role in template.learned and template.learn_to_stop

    def _escape(self, text: str) -> str:
        """Insert a backslash after each backslash and each control string's first character."""
        return self._to_escape.sub(r"\g<0>\\", text)


def _unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def _assign_parts(df: DataFrame, sort_columns: list[str], part_bytes: int) -> DataFrame:
    """Add the `part` column, computing a running total only for oversized conversations."""
    turn_bytes = (
        octet_length("text").cast("bigint")
        + octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )
    sizes_df = df.groupBy(col("conv_id").alias("oversized")).agg(
        F.sum(turn_bytes).alias("bytes")
    )
    oversized_ids_df = broadcast_if_small(
        sizes_df.filter(col("bytes") > part_bytes).select("oversized")
    )
    first_part = lit(0).cast("bigint")
    if oversized_ids_df.isEmpty():
        return df.withColumn("part", first_part)
    join_condition = col("conv_id").eqNullSafe(col("oversized"))
    single_part_df = df.join(oversized_ids_df, join_condition, "left_anti").withColumn(
        "part", first_part
    )
    oversized_df = df.join(oversized_ids_df, join_condition, "left_semi").withColumn(
        "bytes", turn_bytes
    )
    cumulative_df = with_running_totals(
        oversized_df, ["bytes"], sort_columns, ["conv_id"]
    )
    return single_part_df.union(
        cumulative_df.select(*df.columns, expr(f"bytes_before DIV {part_bytes}"))
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hasher.update(
            "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
        )
        loss_hasher.update(part["loss_text"].encode())
        totals["n_turns"] += len(part["turns"])
        totals["loss_chars"] += len(part["loss_text"])
        totals["formatted_chars"] += part["formatted_chars"]
    digests = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}
