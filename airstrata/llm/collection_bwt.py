"""Sort the suffixes of a string collection, one column at a time.

Implements the algorithm from Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets" (2012). Each iteration reads one more symbol of every string, from
right to left, and inserts the suffix starting there. Strings are never compared: the new suffix's rank
is derived from the partial Burrows-Wheeler transform (BWT), and its longest common prefix (LCP)
values from the existing ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

STORED_SCHEMA = "lengths BINARY, columns BINARY, bwt BINARY, lcp BINARY, newest BINARY"


@dataclass
class CollectionIndex:
    """A partially built BWT and LCP index with one row per suffix in sorted order, empty suffixes first."""

    #: String lengths, in ascending order.
    lengths: np.ndarray
    #: The symbols not yet inserted: ``columns[j, i]`` is symbol ``j`` of string ``i``.
    columns: np.ndarray
    #: The symbol preceding each suffix. Unset for each string's most recently inserted suffix.
    bwt: np.ndarray
    #: The length of the longest common prefix of each suffix and the one in the previous row.
    lcp: np.ndarray
    #: The row index of each string's longest suffix inserted so far.
    newest: np.ndarray

    @classmethod
    def begin(cls, data: np.ndarray, lengths: np.ndarray) -> CollectionIndex:
        """Initialize an index of empty suffixes for the strings concatenated in ``data``, shortest first."""
        num_strings = len(lengths)
        max_length = int(lengths[-1])
        matrix = np.zeros((num_strings, max_length), np.uint8)
        matrix[np.arange(max_length) < lengths[:, None]] = data
        lcp = np.zeros(num_strings, np.min_scalar_type(max_length))
        return cls(
            lengths.astype(np.int64),
            matrix.T,
            np.zeros(num_strings, np.uint8),
            lcp,
            np.arange(num_strings),
        )

    @classmethod
    def load(cls, stored: dict) -> CollectionIndex:
        """Deserialize an index from the output of :meth:`store`."""
        lengths = np.frombuffer(stored["lengths"], np.int64)
        return cls(
            lengths,
            np.frombuffer(stored["columns"], np.uint8).reshape(-1, len(lengths)),
            np.frombuffer(stored["bwt"], np.uint8).copy(),
            np.frombuffer(stored["lcp"], np.min_scalar_type(int(lengths[-1]))),
            np.frombuffer(stored["newest"], np.int64).copy(),
        )

    def store(self) -> dict[str, bytes]:
        """Serialize the index to the fields of :data:`STORED_SCHEMA`."""
        return {name: values.tobytes() for name, values in vars(self).items()}

    def insert_columns(self, count: int) -> None:
        """Insert up to ``count`` of the remaining columns."""
        for _ in range(min(count, len(self.columns))):
            self._insert_last_column()

    def _insert_last_column(self) -> None:
        num_strings = len(self.lengths)
        num_rows = len(self.bwt)
        # Strings too short to reach this column have only their empty suffix, in the first rows.
        num_inactive = int(np.searchsorted(self.lengths, len(self.columns)))
        bwt = self.bwt[num_inactive:]
        lcp = self.lcp[num_inactive:]
        newest = self.newest[num_inactive:] - num_inactive
        bwt[newest] = self.columns[-1, num_inactive:]

        # Suffixes sort by their first symbol, then by the row of the remaining suffix (the tail).
        tail_rows = np.argsort(bwt, kind="stable")
        is_newest = np.zeros(len(bwt), bool)
        string_ids = np.empty(len(bwt), np.int32)
        is_newest[newest], string_ids[newest] = True, np.arange(
            num_inactive, num_strings
        )
        ranks = np.flatnonzero(is_newest.take(tail_rows))

        is_existing = np.ones(num_rows + len(ranks), bool)
        is_existing[num_strings + ranks] = False
        new_bwt = np.zeros(len(is_existing), np.uint8)
        new_lcp = np.zeros(len(is_existing), lcp.dtype)
        new_bwt[is_existing], new_lcp[is_existing] = self.bwt, self.lcp

        # Only a new suffix and its successor have a new predecessor and need an LCP update.
        changed_ranks = np.column_stack([ranks, ranks + 1]).ravel()[::-1]
        changed_ranks = changed_ranks[
            (changed_ranks > 0) & (changed_ranks < len(tail_rows))
        ]
        previous_tails = tail_rows[changed_ranks - 1]
        current_tails = tail_rows[changed_ranks]
        range_bounds = np.column_stack([previous_tails, current_tails]).ravel()
        tail_lcp = np.minimum.reduceat(np.roll(lcp, -1), range_bounds)[::2]
        new_lcp[num_strings + changed_ranks] = np.where(
            bwt[previous_tails] == bwt[current_tails], tail_lcp + 1, 0
        )

        self.newest[string_ids[tail_rows[ranks]]] = num_strings + ranks
        self.columns, self.bwt, self.lcp = self.columns[:-1], new_bwt, new_lcp

    def window_classes(self, window_size: int) -> np.ndarray:
        """Return an equivalence class ID for each string and start offset; identical windows share an ID.

        Requires a fully built index. Offsets with fewer than ``window_size`` symbols remaining get -1.
        """
        num_strings = len(self.lengths)
        proper_suffix_rows = np.delete(np.arange(len(self.bwt)), self.newest)
        tail_rows = proper_suffix_rows[
            np.argsort(self.bwt[proper_suffix_rows], kind="stable")
        ]
        class_by_row = np.cumsum(self.lcp < window_size)

        classes = np.full((num_strings, self.lengths[-1] - window_size + 1), -1)
        rows = self.newest.copy()
        for start in range(classes.shape[1]):
            num_too_short = np.searchsorted(self.lengths, start + window_size)
            classes[num_too_short:, start] = class_by_row[rows[num_too_short:]]
            rows[num_too_short:] = tail_rows[rows[num_too_short:] - num_strings]
        return classes
