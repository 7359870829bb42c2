"""An array-backed indexable skip list (Pugh, 1990) with vectorized lookup by rank."""

from typing import NamedTuple

import numpy as np

# Each node is promoted to the next level with probability 1 / PROMOTION_FACTOR.
PROMOTION_FACTOR = 8


class SkipListLevel(NamedTuple):
    """A level's ordered nodes: each node's distance to the next and its index in the level below."""

    units: np.ndarray
    chars: np.ndarray
    down: np.ndarray | None


class SkipList:
    """Indexes a sequence of variable-width units, with widths measured in code points.

    The head node is present in every level. Random promotion affects the structure and lookup
    cost, but never the result.
    """

    def __init__(self, widths: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        # The last node is an end sentinel; no valid rank advances past it.
        self.lanes = [
            SkipListLevel(
                np.ones(len(widths) + 1, np.int32), np.append(widths, 0), None
            )
        ]
        while len((lower_level := self.lanes[-1]).units) > PROMOTION_FACTOR:
            is_promoted = (
                rng.integers(
                    PROMOTION_FACTOR, size=len(lower_level.units), dtype=np.uint8
                )
                == 0
            )
            is_promoted[0] = True
            down = np.flatnonzero(is_promoted)
            self.lanes.append(
                SkipListLevel(
                    *(np.add.reduceat(spans, down) for spans in lower_level[:2]), down
                )
            )

    def chars_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the code point offset of each rank, from 0 to the number of units inclusive."""
        nodes, units, chars = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[nodes[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[nodes[active]]
                chars[active] += level.chars[nodes[active]]
                nodes[active] += 1
            if level.down is not None:
                nodes = level.down[nodes]
        return chars
