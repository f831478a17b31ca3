"""Connected components inside one task, used to send on a spanning forest instead of all linked pairs."""

from __future__ import annotations

import numpy as np


class Forest:
    """Components of ``size`` nodes, each named by its smallest node, updated by blocks of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.root[left], self.root[right]
            open_links = a != b
            if not open_links.any():
                return
            left, right, a, b = left[open_links], right[open_links], a[open_links], b[open_links]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, higher := self.root[self.root]):
                self.root = higher
