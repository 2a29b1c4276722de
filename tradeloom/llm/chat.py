"""Pack conversations into prefix trees, so that shared turns are processed only once in training.

Each turn is formatted as `<turn role>\\ntext</turn>\\n`. In roles and texts, `&`, `<` and `>` are
XML-escaped so that content cannot be mistaken for a delimiter or a special token.

Sorting conversations by their turns puts them in depth-first order. Each conversation then adds only the
turns after its common prefix with the previous one. Every token keeps the position ID it has in its own
conversations, and every turn lists the token spans of its ancestors. With attention restricted to those
spans and the turn itself, the model's output is the same as for each conversation on its own. A
conversation with a unique first turn forms its own tree and skips the sort.

A skewed prefix, such as one shared by a third of all conversations, is spread over many range partitions
and trees, each of which stores it once. A multi-megabyte conversation, which exceeds any model's context
window, is split at turn boundaries into parts that are formatted as separate conversations.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.expressions import literal
from tradeloom.llm.batches import (
    SUB_BATCH_BYTES,
    Columns,
    map_batches,
    sanitize_text,
    batch_rows,
)
from tradeloom.llm.ragged import slice_by_size
from tradeloom.llm.tokenizer import Encoder, broadcast_encoder
from tradeloom.operators.frames import aggregate, project
from tradeloom.sources.workspace import materialize_as_parquet

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 256
MAX_PART_BYTES = 4 << 20
TRAINED_ROLE = "assistant"

TURN_OPEN = "<turn "
ROLE_CLOSE = ">\n"
TURN_CLOSE = "</turn>\n"
ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

_TREE = (
    "input_ids array<int>, position_ids array<int>, loss_weights array<int>, "
    "nodes array<struct<parent: int, start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: long, part: long, leaf: int>>"
)


class _Turn(NamedTuple):
    """A turn's token IDs and the slice of them that contributes to the loss."""

    ids: np.ndarray
    trained: slice


@dataclass
class _Node:
    number: int
    parent: int | None
    turn: _Turn
    start: int
    position: int
    attends: list[tuple[int, int]]
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def visible_to_children(self) -> list[tuple[int, int]]:
        if self.attends and self.attends[-1][1] == self.start:
            return [*self.attends[:-1], (self.attends[-1][0], self.end)]
        return [*self.attends, (self.start, self.end)]


class _Tree:
    """A prefix tree built in depth-first order. `_path` is the root-to-leaf path of the last conversation added."""

    def __init__(self) -> None:
        self._nodes: list[_Node] = []
        self._path: list[_Node] = []
        self._leaves: list[tuple[int | None, int, int]] = []
        self._tokens = 0

    def takes(
        self, turns: list[_Turn], max_tokens: int, max_conversations: int
    ) -> bool:
        prefix_length = self._shared(turns)
        num_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        fits = num_new_tokens == 0 or self._tokens + num_new_tokens <= max_tokens
        return prefix_length > 0 and fits and len(self._leaves) < max_conversations

    def add(self, conv_id: int | None, part: int, turns: list[_Turn]) -> None:
        del self._path[self._shared(turns) :]
        for turn in turns[len(self._path) :]:
            node = _Node(len(self._nodes), None, turn, self._tokens, 0, [])
            if self._path:
                parent = self._path[-1]
                node.parent, node.attends = parent.number, parent.visible_to_children()
                node.position = parent.position + len(parent.turn.ids)
            self._nodes.append(node)
            self._path.append(node)
            self._tokens = node.end
        for node in self._path:
            node.conversations += 1
        self._leaves.append((conv_id, part, self._path[-1].number))

    def as_row(self) -> dict[str, object]:
        positions = np.arange(self._tokens, dtype=np.int32)
        weights = np.zeros(self._tokens, np.int32)
        for node in self._nodes:
            positions[node.start : node.end] += node.position - node.start
            weights[node.start : node.end][node.turn.trained] = node.conversations
        return {
            "input_ids": np.concatenate([node.turn.ids for node in self._nodes]).astype(
                np.int32
            ),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [
                (node.parent, node.start, node.end, node.attends)
                for node in self._nodes
            ],
            "conversations": self._leaves,
        }

    def _shared(self, turns: list[_Turn]) -> int:
        turn_matches = (
            np.array_equal(node.turn.ids, turn.ids)
            for node, turn in zip(self._path, turns)
        )
        return sum(takewhile(bool, turn_matches))


def build_prefix_trees(
    turns_df: DataFrame,
    max_tokens: int = MAX_TREE_TOKENS,
    max_conversations: int = MAX_TREE_CONVERSATIONS,
    max_part_bytes: int = MAX_PART_BYTES,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Build prefix trees from rows of `conv_id`, `turn`, `role` and `text`, returning one row per tree.

    `input_ids`, `position_ids` and `loss_weights` have one value per token. The weight is the number of
    conversations in which the token is assistant text, so 0 masks it. `nodes` holds each turn's `parent`,
    token span (`start`, `end`) and attention spans (`attends`). `conversations` holds each `conv_id`, the
    `leaf` node where it ends, and its `part`: 0 if unsplit, or increasing positive numbers if it exceeds
    `max_part_bytes`. A conversation over `max_tokens` is not truncated; it starts an oversized tree.
    Tree assignment and part boundaries can depend on the partitioning.

    Turns are ordered by `turn` with nulls last, then by role and text. Null roles and texts become empty
    strings, duplicate rows are kept as repeated turns, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces no trees.
    """
    encoder = broadcast_encoder(turns_df.sparkSession, tokenizer_path)

    def iter_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[_Tree]:
        tree = None
        for conv_id, part, encoded_turns in _tokenize_conversations(
            batches, encoder.value
        ):
            if tree and not tree.takes(encoded_turns, max_tokens, max_conversations):
                yield tree
                tree = None
            tree = tree or _Tree()
            tree.add(conv_id, part, encoded_turns)
        if tree:
            yield tree

    def build_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(map(_Tree.as_row, iter_trees(batches)))

    return map_batches(
        _apply_chat_template(
            _sort_depth_first(_group_conversations(turns_df, max_part_bytes))
        ),
        build_batches,
        _TREE,
    )


def decode_trees(trees_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Reconstruct each conversation by decoding the tokens that its last turn attends to.

    Each row has `conv_id`, `part`, the `formatted` text, the parsed and unescaped `turns` (`role`, `text`),
    and `loss_text`, the unescaped text that contributes to the loss.
    """
    encoder = broadcast_encoder(trees_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[dict[str, object]]:
        for ids, weights, nodes, conversations in zip(*batch.columns, strict=True):
            ids = ids.values.to_numpy()
            weights = weights.values.to_numpy()
            nodes = nodes.as_py()
            for conversation in conversations.as_py():
                leaf = nodes[conversation["leaf"]]
                indices = np.concatenate(
                    [
                        np.arange(span["start"], span["end"])
                        for span in (*leaf["attends"], leaf)
                    ]
                )
                yield {
                    **conversation,
                    "formatted": encoder.value.decode(ids[indices]),
                    "trained": encoder.value.decode(ids[indices[weights[indices] > 0]]),
                }

    decoded_df = map_batches(
        trees_df.select("input_ids", "loss_weights", "nodes", "conversations"),
        lambda batches: batch_rows(
            row for batch in batches for row in decode_batch(batch)
        ),
        "conv_id long, part long, formatted string, trained string",
    )
    pattern = literal(f"{TURN_OPEN}([^>]*){ROLE_CLOSE}([^<]*){TURN_CLOSE}")
    roles, bodies = (
        f"regexp_extract_all(formatted, {pattern}, {group})" for group in (1, 2)
    )
    turn_struct = (
        f"named_struct('role', {_unescape('role')}, 'text', {_unescape('body')})"
    )
    return project(
        decoded_df,
        "conv_id",
        "part",
        "formatted",
        turns=f"zip_with({roles}, {bodies}, (role, body) -> {turn_struct})",
        loss_text=_unescape("trained"),
    )


def _escape(text: str) -> str:
    for char, entity in ESCAPES.items():
        text = f"replace({text}, '{char}', '{entity}')"
    return text


def _unescape(text: str) -> str:
    for char, entity in reversed(ESCAPES.items()):
        text = f"replace({text}, '{entity}', '{char}')"
    return text


def _formatted_bytes(turn: str) -> str:
    return f"octet_length({turn}.role) + octet_length({turn}.text) + {len(TURN_OPEN + ROLE_CLOSE + TURN_CLOSE)}"


def _group_conversations(turns_df: DataFrame, max_part_bytes: int) -> DataFrame:
    """Group by `key` (`conv_id`, `part`), collecting the sorted turns in `said` and their hashes in `path`."""
    turn_fields = (
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text("text"),
    )
    key = F.struct(F.col("conv_id").cast("long").alias("id"))
    keyed_df = turns_df.select(key.alias("key"), F.struct(*turn_fields).alias("said"))
    with_parts_df = _assign_parts(
        project(keyed_df, "*", bytes=_formatted_bytes("said")), max_part_bytes
    )
    grouped_df = aggregate(
        with_parts_df,
        "struct(key.id AS conv_id, part) AS key",
        said="sort_array(collect_list(said))",
    )
    return project(
        grouped_df, "*", path="transform(said, turn -> xxhash64(turn.role, turn.text))"
    )


def _sort_depth_first(conversations_df: DataFrame) -> DataFrame:
    """Sort conversations that share a first turn by `path`. The rest keep their existing partitioning."""
    first_turns_df = aggregate(
        conversations_df, "path[0] AS opening", holders="count(*)", key="min(key)"
    )
    # A shuffle hash join on the grouping key lets all branches reuse the same exchange and avoids sorting text.
    singleton_keys_df = (
        first_turns_df.where("holders = 1").select("key").hint("shuffle_hash")
    )
    shared_prefix_df = conversations_df.join(singleton_keys_df, "key", "left_anti")
    sorted_df = shared_prefix_df.repartitionByRange("path", "key").sortWithinPartitions(
        "path", "key"
    )
    return conversations_df.join(singleton_keys_df, "key", "left_semi").unionByName(
        sorted_df
    )


def _apply_chat_template(conversations_df: DataFrame) -> DataFrame:
    """Format each part's `turns` as header, text and footer, and estimate their total size in `bytes`."""
    header = (
        f"concat({literal(TURN_OPEN)}, {_escape('turn.role')}, {literal(ROLE_CLOSE)})"
    )
    strings = f"array({header}, {_escape('turn.text')}, {literal(TURN_CLOSE)})"
    return project(
        conversations_df,
        "key.*",
        bytes=f"aggregate(said, 0L, (total, turn) -> total + {_formatted_bytes('turn')})",
        turns=f"transform(said, turn -> named_struct('strings', {strings}, 'trained', turn.role = '{TRAINED_ROLE}'))",
    )


def _assign_parts(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each turn a `part`. Oversized conversations are range-partitioned first, so no task holds one in full."""
    oversized_keys_df = materialize_as_parquet(
        aggregate(df, "key", total="sum(bytes)").where(f"total > {max_bytes}")
    )
    if oversized_keys_df.isEmpty():
        return project(df, "*", part="0L")
    # The source partition ID is the only tiebreaker between duplicate rows.
    oversized_df = project(df, "*", task="spark_partition_id()").join(
        oversized_keys_df, "key", "left_semi"
    )
    repartitioned_df = oversized_df.repartitionByRange("key", "said", "task")
    ranges_df = materialize_as_parquet(
        project(repartitioned_df, *df.columns, range="spark_partition_id()")
    )
    byte_offset = "sum(bytes) OVER (PARTITION BY key, range ORDER BY said ROWS UNBOUNDED PRECEDING) - bytes"
    split_df = project(
        ranges_df,
        *df.columns,
        part=f"1 + shiftleft(bigint(range), 32) + ({byte_offset}) DIV {max_bytes}",
    )
    return project(
        df.join(oversized_keys_df, "key", "left_anti"), "*", part="0L"
    ).unionByName(split_df)


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[int | None, int, list[_Turn]]]:
    """Tokenize delimiters and texts separately, so that no token crosses a loss mask boundary."""
    for batch in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(batch["bytes"].to_numpy(), SUB_BATCH_BYTES)
    ):
        turns = batch["turns"].flatten()
        ids, offsets = encoder.encode(turns.field("strings").flatten())
        turn_offsets = zip(offsets[::3], offsets[1::3], offsets[2::3], offsets[3::3])
        encoded_turns = (
            _Turn(
                ids[start:end],
                slice(body_start - start, body_end - start) if has_loss else slice(0),
            )
            for (start, body_start, body_end, end), has_loss in zip(
                turn_offsets, turns.field("trained").to_pylist(), strict=True
            )
        )
        columns = (batch["conv_id"], batch["part"], batch["turns"].value_lengths())
        for conv_id, part, num_turns in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            yield conv_id, part, list(islice(encoded_turns, num_turns))
