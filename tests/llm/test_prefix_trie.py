from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.llm.parentheses import BalancedParentheses
from stationcast.llm.prefix_trie import (
    ShardingConfig,
    prefix_trie,
    with_ending_id_digests,
)
from tests.llm.corpora import documents, with_conflicting_columns

# All chat turns are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SAMPLE_MESSAGES = [
    ("user", "hi"),
    ("assistant", "hi"),
    ("user", "größer"),
    ("use", "rhi"),
    ("", ""),
]


def build_expected_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    subtree_nodes = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    for node in ids_by_prefix:
        for depth in range(len(node) + 1):
            subtree_nodes[node[:depth]].append(node)
    return sorted(
        (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtree_nodes[node]),
            sum(
                (len(ids_by_prefix[descendant]) - 1) * len(descendant[-1][1].encode())
                for descendant in subtree_nodes[node]
                if descendant
            ),
            sha256(
                ",".join(
                    str(member_id)
                    for member_id in ids
                    if len(conversations[member_id]) == len(node)
                ).encode()
            ).hexdigest(),
        )
        for node, ids in ids_by_prefix.items()
    )


@pytest.mark.parametrize(
    ("size", "chance"), [(1, 0.5), (16, 0.5), (3000, 0.5), (3000, 0.9), (2048, 0.1)]
)
def test_find_close_and_enclose_match_stack_based_reference(size, chance):
    rng = Random(size)
    is_open = []
    stack = []
    close_positions = {}
    parents = {}
    while stack or len(close_positions) < size:
        is_open.append(
            len(close_positions) + len(stack) < size
            and (not stack or rng.random() < chance)
        )
        if not is_open[-1]:
            close_positions[stack.pop()] = len(is_open) - 1
            continue
        parents |= dict.fromkeys([len(is_open) - 1] * bool(stack), *stack[-1:])
        stack.append(len(is_open) - 1)
    forest = BalancedParentheses(np.array(is_open))
    assert forest.find_close(np.array([*close_positions])).tolist() == [
        *close_positions.values()
    ]
    assert forest.enclose(np.array([*parents], int)).tolist() == [*parents.values()]
    assert forest.leaves_before(np.array([len(is_open)])) == sum(
        close_pos == open_pos + 1 for open_pos, close_pos in close_positions.items()
    )


@pytest.mark.parametrize(
    ("sharding", "either_join"),
    [
        (ShardingConfig(), "broadcast"),
        (ShardingConfig(sorted_turns=5, path_turns=3, shard_turns=40), "shuffle"),
    ],
    ids=["whole", "cut everywhere"],
    indirect=["either_join"],
)
def test_trie_matches_brute_force(spark, sharding, either_join):
    rng = Random(0)
    common_conv = rng.choices(SAMPLE_MESSAGES, k=6)
    long_conv = rng.choices(SAMPLE_MESSAGES, k=200)
    factories = [
        lambda: common_conv,
        lambda: common_conv[: rng.randrange(6)]
        + rng.choices(SAMPLE_MESSAGES, k=rng.randrange(8)),
    ]
    ids = rng.sample(range(-40_000, 40_000), 400)
    conversations = {conv_id: rng.choices(factories, [1, 2])[0]() for conv_id in ids}
    conversations |= {
        50_000: long_conv,
        50_001: long_conv[:150],
        50_002: long_conv[:100] + common_conv,
        50_003: [],
    }
    rows = [
        (conv_id, 7 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    conv_ids_df = documents(
        spark,
        [(conv_id,) for conv_id in [*conversations, 50_003, None]],
        "conv_id long",
    )
    trie = prefix_trie(
        with_conflicting_columns(documents(spark, rows, TURN_SCHEMA)),
        conv_ids_df,
        sharding=sharding,
    )
    assert sorted(with_ending_id_digests(trie).collect()) == build_expected_trie(
        conversations
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, None, None, "a"),
        (1, 0, "u", None),
        (2, 3, "", "a"),
        (2, 4, "u", ""),
        (None, 0, "u", "nobody's"),
    ]
    rows += [(3, 0, "u", long_text), (3, 0, "u", long_text), (4, 0, "u", long_text)]
    rows += [(5, 0, "u", "x"), (5, 0, "u", "y"), (6, 9, "u", "y"), (6, 9, "u", "x")]
    null_filled_turns = [("", "a"), ("u", "")]
    tied_turns = [("u", "x"), ("u", "y")]
    expected = {
        1: null_filled_turns,
        2: null_filled_turns,
        3: [("u", long_text)] * 2,
        4: [("u", long_text)],
        5: tied_turns,
        6: tied_turns,
    }
    assert sorted(
        with_ending_id_digests(
            prefix_trie(documents(spark, rows, TURN_SCHEMA))
        ).collect()
    ) == build_expected_trie(expected)


def test_saved_tokens_uses_custom_size_expression(spark):
    turns_df = documents(
        spark,
        [(conv_id, 0, "user", "three short words") for conv_id in range(5)],
        TURN_SCHEMA,
    )
    trie = prefix_trie(turns_df, size=F.size(F.split("text", " ")))
    assert {row.saved_tokens for row in trie.nodes.collect()} == {4 * 3}
    assert sorted(trie.ends.collect()) == [(0, 1, member_id) for member_id in range(5)]


def test_empty_input_has_no_root_node(spark):
    assert (
        with_ending_id_digests(prefix_trie(documents(spark, [], TURN_SCHEMA))).count()
        == 0
    )
