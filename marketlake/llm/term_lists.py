"""Inverted index of a bounded number of documents, and scores of all of them against each other."""

from __future__ import annotations

import numpy as np

# A list with more documents is scored by a matrix product, a shorter one entry by entry.
LONG_LIST = 24
BLOCK_TERMS = 1024
BLOCK_PAIRS = 1 << 21


class TermLists:
    """A list of documents for each term, with a weight for each entry.

    ``terms``, ``owners`` and ``weights`` have one entry for each distinct term of
    each document; documents are numbered from 0 on.
    """

    def __init__(self, terms: np.ndarray, owners: np.ndarray, weights: np.ndarray, count: int):
        order = np.argsort(terms, kind="stable")
        self.count, self.owners, self.weights = count, owners[order], weights[order]
        self.starts = np.flatnonzero(np.diff(terms[order].astype("i8"), prepend=-1))
        self.sizes = np.diff(self.starts, append=len(terms))

    def scores(self) -> np.ndarray:
        """The summed weights of each document (columns) over the terms it shares with each other one (rows).

        Long lists are multiplied as columns of a matrix; in short ones each entry
        meets all entries.  Both go block by block, so that memory stays bounded.
        """
        found = np.zeros((self.count, self.count), dtype="f4")
        long = np.flatnonzero(self.sizes > LONG_LIST)
        for at in range(0, len(long), BLOCK_TERMS):
            part = long[at : at + BLOCK_TERMS]
            columns = np.zeros((self.count, len(part)), dtype="f4")
            entries, sizes = self.entries(part), self.sizes[part]
            columns[self.owners[entries], np.repeat(np.arange(len(part)), sizes)] = self.weights[entries]
            found += (columns > 0).astype("f4") @ columns.T
        short = np.flatnonzero(self.sizes <= LONG_LIST)
        blocks = np.cumsum(self.sizes[short] ** 2) // BLOCK_PAIRS
        for part in np.split(short, np.flatnonzero(np.diff(blocks)) + 1):
            entries, sizes = self.entries(part), self.sizes[part]
            meets = np.repeat(sizes, sizes)
            query = np.repeat(self.owners[entries], meets)
            match = np.arange(len(query)) - np.repeat(np.cumsum(meets) - meets - np.repeat(self.starts[part], sizes), meets)
            cells = query * self.count + self.owners[match]
            found += np.bincount(cells, self.weights[match], self.count**2).reshape(found.shape)
        return found

    def entries(self, terms: np.ndarray) -> np.ndarray:
        """Where the entries of these terms' lists lie, one list after another."""
        sizes = self.sizes[terms]
        return np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)
