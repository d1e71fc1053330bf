"""Format conversations for training as prefix trees, so that shared leading turns are stored once.

Each tree is serialized depth-first into a single token sequence. Position ids on each branch resume
from the parent turn, and every turn lists its ancestors' token intervals, so a model sees each
conversation exactly as it would in isolation. Each output row is one tree:

- ``token_ids``, ``position_ids`` and ``loss_mask``, which is true for the trained role's text;
- ``turns``: each turn's ``start`` and ``end`` offsets, its ``shared_by`` conversation count (a loss
  weight), and the intervals of its ``ancestors``. A token attends to those intervals and to the earlier
  tokens of its own turn;
- ``conversations``: each ``conv_id`` with the index of its ``last_turn``.
"""

from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from curbgrid.llm.batches import Ragged, make_arrow_udf, lists_to_ragged, share
from curbgrid.llm.byte_bpe import Vocabulary
from curbgrid.llm.chat_template import ChatTemplate
from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint

TREE_BYTES = 65_536

_TREE_TYPE = """struct<token_ids: array<int>, position_ids: array<int>, loss_mask: array<boolean>,
    turns: array<struct<start: int, end: int, shared_by: int,
        ancestors: array<struct<start: int, end: int>>>>,
    conversations: array<struct<conv_id: bigint, last_turn: int>>>"""
_DECODED_TYPE = """array<struct<conv_id: bigint, formatted: string,
    turns: array<struct<role: string, text: string>>, loss_text: string>>"""
# Per-turn overhead in addition to role and text, so that empty turns also count towards tree size.
_TURN_BYTES = 16


class ChatFormatter:
    """Encodes and decodes prefix trees. The template's markers must be special tokens in the vocabulary."""

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, template: ChatTemplate
    ) -> None:
        codec = share(spark, _TreeCodec(vocabulary, template))
        tree_type, decoded_type = (
            to_arrow_type(DataType.fromDDL(ddl)) for ddl in (_TREE_TYPE, _DECODED_TYPE)
        )
        self._write = make_arrow_udf(
            spark, lambda rows: pa.array(codec.value.write(rows), tree_type), _TREE_TYPE
        )
        self._read = make_arrow_udf(
            spark,
            lambda *arrays: pa.array(codec.value.read(*arrays), decoded_type),
            _DECODED_TYPE,
        )

    def format(self, turns: DataFrame, tree_bytes: int = TREE_BYTES) -> DataFrame:
        """Build trees keyed by ``tree_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

        Each tree holds about ``tree_bytes`` of conversations. Conversations with a very common first turn
        are distributed across multiple trees, each with a copy of that turn. Conversations are never split
        or truncated. Turns are sorted by number (nulls first), then role and text; duplicate rows become
        duplicate turns. A null role or text is treated as empty, and rows with a null id form one
        conversation. Other columns are ignored, and empty input produces empty output.
        """
        turns_df = turns.selectExpr(
            "bigint(conv_id) AS conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        return (
            _assign_shared_trees(turns_df, tree_bytes)
            .join(turns_df, ["conv_id"], how="left", nulls_match=True)
            .groupBy(F.expr("coalesce(shared_tree, xxhash64(conv_id)) AS tree_id"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(conv_id, turn, role, text))) AS members"
                )
            )
            .select("tree_id", self._write("members").alias("tree"))
            .select("tree_id", "tree.*")
        )

    def read_back(self, trees: DataFrame) -> DataFrame:
        """Decode ``formatted``, ``turns`` and ``loss_text`` for each ``conv_id`` from its tokens alone."""
        return trees.select(
            F.inline(self._read("token_ids", "loss_mask", "turns", "conversations"))
        )


def _assign_shared_trees(turns_df: DataFrame, tree_bytes: int) -> Lookup:
    """Assign a ``shared_tree`` to each conversation with a shared prefix, shuffling hashes instead of text.

    A branch that fits in one tree is kept together. Branches under an oversized prefix are
    hash-partitioned into as many trees as that prefix's conversations would fill.
    """
    window_spec = "PARTITION BY conv_id ORDER BY turn, turn_hash"
    prefixes = checkpoint(
        turns_df.selectExpr(
            "conv_id",
            "turn",
            "xxhash64(role, text) AS turn_hash",
            f"octet_length(role) + octet_length(text) + {_TURN_BYTES}L AS turn_bytes",
        )
        .selectExpr("*", f"row_number() OVER ({window_spec}) AS depth")
        .selectExpr(
            "conv_id",
            "depth",
            "bit_xor(xxhash64(depth, turn_hash)) OVER (PARTITION BY conv_id ORDER BY depth) AS prefix",
            "sum(turn_bytes) OVER (PARTITION BY conv_id) AS conversation_bytes",
        )
    )
    prefix_stats = prefixes.groupBy("prefix").agg(
        F.count("*").alias("sharers"),
        F.expr(f"ceil(sum(conversation_bytes) / {tree_bytes}) AS trees"),
    )
    salted_tree_id = "xxhash64(heavy.prefix, pmod(coalesce(light.prefix, xxhash64(conv_id)), heavy.trees))"
    return Lookup.of(
        Lookup.of(prefix_stats.where("sharers > 1").drop("sharers"))
        .join(prefixes, ["prefix"])
        .groupBy("conv_id")
        .agg(
            F.expr("max(IF(trees > 1, struct(depth, prefix, trees), NULL)) AS heavy"),
            F.expr("min(IF(trees = 1, struct(depth, prefix), NULL)) AS light"),
        )
        .selectExpr(
            "conv_id",
            f"IF(heavy IS NULL, light.prefix, {salted_tree_id}) AS shared_tree",
        )
    )


@dataclass
class _TurnNode:
    """A turn in a prefix tree. Token offsets and ancestor intervals are set during serialization."""

    role: str
    text: str
    parent: int | None
    shared_by: int = 0
    start: int = 0
    end: int = 0
    ancestors: list[tuple[int, int]] = field(default_factory=list)

    @property
    def lineage(self) -> list[tuple[int, int]]:
        """The token intervals from the root through this turn, with adjacent intervals merged."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


def _build_prefix_tree(rows: list[dict]) -> tuple[list[_TurnNode], list[tuple]]:
    """Return the tree's nodes and the index of each conversation's last turn.

    Conversations are sorted before insertion, which puts the nodes in depth-first order.
    """
    conversations = [
        (conv_id, [(row["role"], row["text"]) for row in turns])
        for conv_id, turns in groupby(rows, lambda row: row["conv_id"])
    ]
    nodes, node_indices, last_turns = [], {}, []
    for conv_id, turns in sorted(
        conversations, key=lambda conversation: conversation[1]
    ):
        parent = None
        for role, text in turns:
            if (role, text, parent) not in node_indices:
                node_indices[role, text, parent] = len(nodes)
                nodes.append(_TurnNode(role, text, parent))
            parent = node_indices[role, text, parent]
            nodes[parent].shared_by += 1
        last_turns.append((conv_id, parent))
    return nodes, last_turns


class _TreeCodec:
    def __init__(self, vocabulary: Vocabulary, template: ChatTemplate) -> None:
        if not set(template.markers) <= set(vocabulary.special_ids):
            raise ValueError(
                "the template's markers must be special tokens of the vocabulary"
            )
        self.vocabulary = vocabulary
        self.template = template

    def write(self, rows_by_tree: pa.ListArray) -> list[tuple]:
        trees = [_build_prefix_tree(rows) for rows in rows_by_tree.to_pylist()]
        texts = list(
            {
                text
                for nodes, _ in trees
                for node in nodes
                for text in (node.role, node.text)
            }
        )
        encoded = self.vocabulary.encode(
            pa.array(map(self.template.escape, texts), pa.large_string())
        )
        ids = {text: encoded.row(i) for i, text in enumerate(texts)}
        return [(*self._lay_out(nodes, ids), last_turns) for nodes, last_turns in trees]

    def read(
        self,
        token_ids: pa.Array,
        masks: pa.Array,
        turns: pa.Array,
        last_turns: pa.Array,
    ) -> list[list]:
        tokens, decoded = lists_to_ragged(token_ids), []
        mask = Ragged(masks.flatten().to_numpy(zero_copy_only=False), tokens.offsets)
        for i, (nodes, convs) in enumerate(
            zip(turns.to_pylist(), last_turns.to_pylist(), strict=True)
        ):
            tree_arrays = tokens.row(i), mask.row(i)
            decoded.append(
                [
                    (c["conv_id"], *self._follow(nodes[c["last_turn"]], *tree_arrays))
                    for c in convs
                ]
            )
        return decoded

    def _lay_out(self, nodes: list[_TurnNode], ids: dict[str, np.ndarray]) -> tuple:
        turn_start, role_end, turn_end = (
            [self.vocabulary.special_ids[m]] for m in self.template.markers
        )
        tokens, positions, mask, offset = [], [], [], 0
        for node in nodes:
            turn_tokens = np.concatenate(
                [turn_start, ids[node.role], role_end, ids[node.text], turn_end]
            )
            node.start, node.end = offset, offset + len(turn_tokens)
            if node.parent is not None:
                node.ancestors = nodes[node.parent].lineage
            turn_mask = np.zeros(len(turn_tokens), bool)
            turn_mask[-1 - len(ids[node.text]) : -1] = (
                node.role == self.template.trained_role
            )
            tokens.append(turn_tokens)
            positions.append(
                np.arange(len(turn_tokens))
                + sum(end - start for start, end in node.ancestors)
            )
            mask.append(turn_mask)
            offset = node.end
        turns = [
            (node.start, node.end, node.shared_by, node.ancestors) for node in nodes
        ]
        id_arrays = (
            np.concatenate(parts, dtype=np.int32) for parts in (tokens, positions)
        )
        return *id_arrays, np.concatenate(mask), turns

    def _follow(self, last_turn: dict, tokens: np.ndarray, mask: np.ndarray) -> tuple:
        """Decode a conversation from the tokens of its last turn and that turn's ancestors."""
        intervals = [*last_turn["ancestors"], last_turn]
        path_idx = np.concatenate(
            [np.arange(interval["start"], interval["end"]) for interval in intervals]
        )
        formatted, loss_text = (
            self._text(tokens[idx]) for idx in (path_idx, path_idx[mask[path_idx]])
        )
        return (
            formatted,
            self.template.parse(formatted),
            self.template.unescape(loss_text),
        )

    def _text(self, ids: np.ndarray) -> str:
        return (
            self.vocabulary.decode(Ragged(ids, np.array([0, len(ids)])))
            .values.tobytes()
            .decode()
        )
