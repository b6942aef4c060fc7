"""Build a balanced-parentheses trie for each shard of sorted paths and compute its node statistics.

A path is a root followed by turn labels, each a pair of 64-bit integers. A node is on the shard's *spine* if it or
its descendants may also appear in other shards. The spine consists of the first and last paths, paths that continue
past their last label, and all roots. Every other node's subtree is entirely local to the shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stationcast.llm.batches import (
    enumerate_groups,
    list_array,
    counts_to_offsets,
    rebatch_by_size,
)
from stationcast.llm.parentheses import BalancedParentheses

SHARD_NODES_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "size long, ends array<long>, key binary, parent_key binary, spine_convs array<long>"
)


def _common_prefix_lengths(labels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the length of each path's longest common prefix (LCP) with the previous path."""
    path_idx, position = enumerate_groups(lengths)
    prev_lengths = np.append(0, lengths[:-1])[path_idx]
    matches = (position < prev_lengths) & (
        labels == labels[np.arange(len(labels)) - prev_lengths]
    ).all(axis=1)
    return np.minimum.reduceat(
        np.where(matches, lengths[path_idx], position), counts_to_offsets(lengths)[:-1]
    )


def _keys(labels: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.BinaryArray:
    """XOR each range of labels into a 16-byte key."""
    prefix_xor = np.bitwise_xor.accumulate(np.pad(labels, ((1, 0), (0, 0))))
    keys = pa.Array.from_buffers(
        pa.binary(16),
        len(starts),
        [None, pa.py_buffer(prefix_xor[starts] ^ prefix_xor[stops])],
    )
    return keys.cast(pa.binary())


def _slices(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    slice_idx, position = enumerate_groups(counts)
    return list_array(values[starts[slice_idx] + position], counts_to_offsets(counts))


def _build_shard_nodes(paths: pa.RecordBatch) -> pa.RecordBatch:
    labels = paths["labels"].flatten().to_numpy().reshape(-1, 2)
    sizes = paths["sizes"].flatten().to_numpy()
    lengths = pc.list_value_length(paths["sizes"]).to_numpy()
    conv_ids = paths["conv_id"].to_numpy()
    continues = paths["goes_on"].to_numpy(zero_copy_only=False)

    lcp = _common_prefix_lengths(labels, lengths)
    n_opens = lengths - lcp
    n_closes = lengths - np.append(lcp[1:], 0)
    parentheses = np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_opens, n_closes]).ravel(),
    )
    trie = BalancedParentheses(parentheses)
    opens = np.flatnonzero(parentheses)
    closes = trie.find_close(opens)
    level = trie.excess(opens)
    node = np.arange(len(opens))
    subtree_end = trie.nodes_before(closes)
    parent = node.copy()
    parent[level > 0] = trie.nodes_before(trie.enclose(opens[level > 0]))

    # Paths end in preorder, so the paths through a node form the contiguous range [low, high).
    last_node = np.cumsum(n_opens) - 1
    path_offsets = counts_to_offsets(np.bincount(last_node))
    low = path_offsets[node]
    high = path_offsets[subtree_end]
    min_conv_id = np.minimum.reduceat(
        np.append(conv_ids, 0), np.column_stack([low, high]).ravel()
    )[::2]
    root_offset = counts_to_offsets(lengths)[low]
    size = sizes[root_offset + level]
    depth = paths["depth"].to_numpy()[low] + level
    cumulative_savings = counts_to_offsets((high - low - 1) * size)

    is_spine_path = continues.copy()
    is_spine_path[[0, -1]] = True
    spine_offsets = counts_to_offsets(is_spine_path)
    n_spine_paths = spine_offsets[high] - spine_offsets[low]
    on_spine = (n_spine_paths > 0) | (level == 0)
    branch_roots = np.flatnonzero(~on_spine & on_spine[parent])
    # A root at depth > 0 duplicates the last node of earlier paths, where its conversations are already counted.
    should_count = (level > 0) | (depth == 0)

    def aggregate_off_spine(subtree_totals: np.ndarray) -> np.ndarray:
        totals = np.where(on_spine, 0, subtree_totals).astype(np.int64)
        np.add.at(totals, parent[branch_roots], totals[branch_roots])
        return totals

    keys = pc.if_else(
        on_spine, _keys(labels, root_offset, root_offset + level + 1), None
    )
    return pa.record_batch(
        {
            "conv_id": min_conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(min_conv_id[parent], mask=on_spine[parent]),
            "n_convs": (high - low) * should_count,
            "n_children": np.bincount(parent[~on_spine], minlength=len(node)),
            "n_leaves": aggregate_off_spine(
                trie.leaves_before(closes) - trie.leaves_before(opens)
            ),
            "saved_tokens": aggregate_off_spine(
                cumulative_savings[subtree_end] - cumulative_savings[node]
            ),
            "size": size,
            "ends": list_array(
                conv_ids[~continues],
                counts_to_offsets(
                    np.bincount(last_node[~continues], minlength=len(node))
                ),
            ),
            "key": keys,
            "parent_key": keys.take(pa.array(parent, mask=level == 0)),
            "spine_convs": _slices(
                conv_ids[is_spine_path],
                spine_offsets[low],
                n_spine_paths * should_count,
            ),
        }
    )


def shard_nodes(
    batches: Iterator[pa.RecordBatch], shard_turns: int
) -> Iterator[pa.RecordBatch]:
    """Build ``SHARD_NODES_SCHEMA`` batches from paths (conv_id, depth, labels, sizes, goes_on) sorted by labels.

    Off-spine nodes are final, except that those with a ``parent_key`` still lack their parent's ``conv_id``. A spine
    node has a ``key`` that identifies it across shards and lists the conversations that put it on the spine. Its
    child, leaf and saved-token counts cover only the off-spine subtrees attached directly to it.
    """
    shards = rebatch_by_size(
        batches, lambda batch: pc.list_value_length(batch["sizes"]), shard_turns
    )
    return map(_build_shard_nodes, shards)
