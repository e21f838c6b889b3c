"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf covers a short run of pre-tokens, and every node stores the character and
token counts of its subtree. An edit locates the affected leaves by character count. Only those, with one character
of context on either side, are re-encoded, and their ancestors' sums are updated. The trees are ordinary columns, so
a counted corpus can be persisted and then edited by successive cleaning steps.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, transform

from mastline.llm.arrays import lengths_to_offsets
from mastline.llm.encoding import PieceEncoder
from mastline.llm.texts import split_batches_by_bytes
from mastline.operators.relational import join_dimension

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"
_TOKEN_COUNTS_SCHEMA = """doc_id bigint, text string, n_tokens bigint, encoded_chars bigint, char_sums array<bigint>,
    token_sums array<bigint>"""

# A leaf's (character count, token count).
Leaf = tuple[int, int]


def count_tokens(docs: DataFrame, tokenizer: str, leaf_pieces: int = 16) -> DataFrame:
    """Return each row's `doc_id`, `text`, `n_tokens`, number of characters encoded (`encoded_chars`) and segment tree.

    `tokenizer` is a definition from `read_tokenizer`. Null texts become empty strings with 0 tokens. Long texts are
    not truncated, null ids and duplicate rows are kept, and other columns are dropped. Empty input produces empty
    output. No shuffle is required.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        for batch in split_batches_by_bytes(batches, 2**22):
            trees = [
                SegmentTree.over(_build_leaves(prefix_sums, leaf_pieces))
                for prefix_sums in _compute_prefix_sums(encoder, batch["text"])
            ]
            yield _build_counts_batch(
                batch["doc_id"],
                batch["text"].fill_null(""),
                trees,
                [tree.chars[1] for tree in trees],
            )

    return docs.select(col("doc_id").cast("bigint"), "text").mapInArrow(
        count_batches, _TOKEN_COUNTS_SCHEMA
    )


def apply_edits(
    counted_docs: DataFrame, tokenizer: str, leaf_pieces: int = 16
) -> DataFrame:
    """Apply the `edits` column to counted documents and return the updated texts and counts, plus `tokens_added`.

    An edit replaces `length` characters at `start` with `replacement`, where `start` is a zero-based offset into the
    original text. Edits are applied in order of start, with ties in input order. Edits that are out of bounds or
    overlap the previous edit are clipped. Null edits and edits with a null start are ignored; a null length is
    treated as 0 and a null replacement as empty. No shuffle is required.
    """

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(tokenizer)
        for batch in split_batches_by_bytes(batches, 2**22):
            tree_columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("char_sums", "token_sums")
            )
            trees = [
                SegmentTree(chars.tolist(), tokens.tolist())
                for chars, tokens in zip(*tree_columns)
            ]
            texts, regions_per_doc = zip(
                *map(
                    _apply_text_edits,
                    batch["text"].to_pylist(),
                    batch["edits"].to_pylist(),
                    trees,
                )
            )
            prefix_sums = _compute_prefix_sums(
                encoder,
                pa.array(
                    [region.text for regions in regions_per_doc for region in regions],
                    pa.string(),
                ),
            )
            previous_counts = pa.array([tree.tokens[1] for tree in trees])
            for tree, regions in zip(trees, regions_per_doc):
                tree.replace(
                    [
                        (
                            region.leaves,
                            _build_leaves(
                                next(prefix_sums), leaf_pieces, len(region.leaves)
                            ),
                        )
                        for region in regions
                    ]
                )
            encoded_chars = [
                sum(len(region.text) for region in regions)
                for regions in regions_per_doc
            ]
            counts_batch = _build_counts_batch(
                batch["doc_id"],
                pa.array(texts, batch["text"].type),
                trees,
                encoded_chars,
            )
            yield counts_batch.append_column(
                "tokens_added", pc.subtract(counts_batch["n_tokens"], previous_counts)
            )

    edits = transform(
        "edits", lambda edit: struct(edit["start"], edit["length"], edit["replacement"])
    )
    counted_docs = counted_docs.select(
        "doc_id",
        "text",
        "char_sums",
        "token_sums",
        edits.cast(EDITS_TYPE).alias("edits"),
    )
    return counted_docs.mapInArrow(
        edit_batches, f"{_TOKEN_COUNTS_SCHEMA}, tokens_added bigint"
    )


def with_edits(counted_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Left join a table of edits (`doc_id`, `start`, `length`, `replacement`) as the sorted array column `edits`."""
    sorted_edits = sort_array(
        collect_list(struct("start", "length", "replacement"))
    ).alias("edits")
    return join_dimension(
        counted_docs.drop("edits"),
        edits.groupBy("doc_id").agg(sorted_edits),
        "doc_id",
        "left",
    )


@dataclass
class SegmentTree:
    """Subtree sums in heap order: node 1 is the root, node n has children 2n and 2n + 1, and the last half are leaves."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from `leaves`, padded with empty leaves to a power of two."""
        width = 1 << max(0, len(leaves) - 1).bit_length()
        chars, tokens = map(
            list, zip(*[(0, 0)] * width, *leaves, *[(0, 0)] * (width - len(leaves)))
        )
        tree = cls(chars, tokens)
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int, int]:
        """Return the index, start offset and end offset of the leaf containing the character at `position`."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start, start + self.chars[node]

    def replace(self, changes: list[tuple[range, list[Leaf]]]) -> None:
        """Replace leaf ranges, given in ascending order. The tree is rebuilt only if a range's leaf count changes."""
        if all(len(old_range) == len(new_leaves) for old_range, new_leaves in changes):
            for old_range, new_leaves in changes:
                for leaf_index, counts in zip(old_range, new_leaves):
                    self._set(leaf_index, counts)
            return
        leaves = list(zip(self.chars[self.width :], self.tokens[self.width :]))
        for old_range, new_leaves in reversed(changes):
            leaves[old_range.start : old_range.stop] = new_leaves
        rebuilt = self.over([leaf for leaf in leaves if leaf[0]])
        self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _set(self, leaf_index: int, counts: Leaf) -> None:
        node = self.width + leaf_index
        self.chars[node], self.tokens[node] = counts
        while node := node // 2:
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _EditedRegion:
    """A contiguous range of leaves affected by edits, and its updated text."""

    leaves: range
    text: str


def _apply_text_edits(
    text: str, edits: list[dict | None] | None, tree: SegmentTree
) -> tuple[str, list[_EditedRegion]]:
    """Return the edited text and affected regions. Characters next to a region's split points are never modified."""
    parts, spans = [], []
    cursor = shift = 0
    for edit in sorted(
        (edit for edit in edits or [] if edit and edit["start"] is not None),
        key=lambda e: e["start"],
    ):
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        replacement = edit["replacement"] or ""
        parts += text[cursor:start], replacement

        first_leaf, new_start, _ = tree.locate(max(start - 1, 0))
        last_leaf, _, old_end = tree.locate(max(min(end, len(text) - 1), 0))
        new_start += shift
        if spans and first_leaf <= spans[-1][1]:
            first_leaf, _, new_start, _ = spans.pop()
        cursor = end
        shift = shift + len(replacement) - (end - start)
        spans.append((first_leaf, last_leaf, new_start, old_end + shift))
    new_text = "".join([*parts, text[cursor:]])
    return new_text, [
        _EditedRegion(range(first_leaf, last_leaf + 1), new_text[start:end])
        for first_leaf, last_leaf, start, end in spans
    ]


def _compute_prefix_sums(
    encoder: PieceEncoder, texts: pa.Array
) -> Iterator[np.ndarray]:
    """Return cumulative character and token counts at the pre-token boundaries of each text."""
    pieces, offsets = encoder.pieces(texts)
    prefix_sums = np.stack(
        [
            lengths_to_offsets(pc.utf8_length(pieces).to_numpy()),
            lengths_to_offsets(encoder.token_counts(pieces)),
        ],
        axis=1,
    )
    return (prefix_sums[start : end + 1] for start, end in itertools.pairwise(offsets))


def _build_leaves(
    prefix_sums: np.ndarray, leaf_pieces: int, available_leaves: int = 1
) -> list[Leaf]:
    """Distribute pre-tokens evenly over `available_leaves`, adding leaves if they would exceed twice `leaf_pieces`."""
    num_pieces = len(prefix_sums) - 1
    num_leaves = (
        available_leaves
        if num_pieces <= 2 * leaf_pieces * available_leaves
        else -(-num_pieces // leaf_pieces)
    )
    return list(
        map(
            tuple,
            np.diff(
                prefix_sums[np.arange(num_leaves + 1) * num_pieces // num_leaves],
                axis=0,
            ).tolist(),
        )
    )


def _build_counts_batch(
    doc_ids: pa.Array,
    texts: pa.Array,
    trees: list[SegmentTree],
    encoded_chars: list[int],
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": texts,
            "n_tokens": [tree.tokens[1] for tree in trees],
            "encoded_chars": encoded_chars,
            "char_sums": [tree.chars for tree in trees],
            "token_sums": [tree.tokens for tree in trees],
        }
    )
