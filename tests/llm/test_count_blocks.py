"""Tests for count block serialization and aggregation at integer boundaries."""

import numpy as np

from basketflow.llm.count_blocks import (
    Block,
    serialize_blocks,
    count_by_key,
    read_blocks,
)


def test_block_round_trip_preserves_int64_range():
    table = np.array([[0, 0, 0], [255, 256, 1], [-(2**63), 2**63 - 1, -1]])

    (block,) = read_blocks(serialize_blocks([Block(1, 2, 3, table)]))

    assert block[:3] == (1, 2, 3) and block.table.tolist() == table.tolist()


def test_keys_wider_than_int64_do_not_collide():
    large = 2**31
    keys = np.array([[large, 0, large], [large, large, large], [large, large, large]])

    assert count_by_key(keys, np.array([1, 2, 4])).T.tolist() == [
        [0, large, large, 2],
        [large, large, large, 5],
    ]
