"""Maximum-weight alignment of two sequences in linear space (Hirschberg, 1975)."""

from collections.abc import Callable, Iterable

import numpy as np


def find_best_alignment(
    n_rows: int, n_cols: int, weight_fn: Callable[[int, slice], np.ndarray]
) -> list[tuple[int, int]]:
    """Return the increasing index pairs with maximum total weight; ties favour earlier positions.

    ``weight_fn`` returns a row's integer weights for a column slice. A zero weight forbids a pair.
    """
    pairs = []
    stack = [(range(n_rows), slice(0, n_cols))]
    while stack:
        rows, cols = stack.pop()
        if not rows or cols.start == cols.stop:
            continue
        if len(rows) == 1:
            if (row := weight_fn(rows[0], cols)).any():
                pairs.append((rows[0], cols.start + int(row.argmax())))
            continue
        upper_rows, lower_rows = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        forward_scores = _compute_alignment_scores(
            cols, (weight_fn(row, cols) for row in upper_rows)
        )
        backward_scores = _compute_alignment_scores(
            cols, (weight_fn(row, cols)[::-1] for row in reversed(lower_rows))
        )
        split = cols.stop - int((forward_scores[::-1] + backward_scores).argmax())
        stack += [
            (lower_rows, slice(split, cols.stop)),
            (upper_rows, slice(cols.start, split)),
        ]
    return pairs


def _compute_alignment_scores(
    cols: slice, weight_rows: Iterable[np.ndarray]
) -> np.ndarray:
    """Return the best alignment score for each prefix of the columns, including the empty one."""
    scores = np.zeros(cols.stop - cols.start + 1, np.int64)
    for row in weight_rows:
        np.maximum.accumulate(np.maximum(scores[1:], scores[:-1] + row), out=scores[1:])
    return scores
