"""Optimal alignment of two sequences of any length, in linear space (Hirschberg, 1975).

An item is a label and a set of features. Only items with the same label can match, and a match
scores one plus twice the Jaccard similarity of their features.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

Item = tuple[str, set]

# Up to this many cells, a full DP table is faster than divide and conquer. Both give an optimal alignment.
_TABLE_CELLS = 4096


def jaccard_similarity(features: set, other: set) -> float:
    return len(features & other) / len(features | other) if features or other else 1.0


def align_sequences(
    left: Sequence[Item], right: Sequence[Item]
) -> list[tuple[int, int]]:
    """Return the index pairs of the aligned items, in ascending order on both sides."""
    if len(left) < 2 or len(left) * len(right) <= _TABLE_CELLS:
        return _align_with_full_table(left, right)
    mid = len(left) // 2
    scores = (
        _last_score_row(left[:mid], right)
        + _last_score_row(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(scores.argmax())
    suffix_pairs = [
        (mid + i, split + j) for i, j in align_sequences(left[mid:], right[split:])
    ]
    return align_sequences(left[:mid], right[:split]) + suffix_pairs


def _align_with_full_table(
    left: Sequence[Item], right: Sequence[Item]
) -> list[tuple[int, int]]:
    scores = [[0.0] * (len(right) + 1)]
    for label, features in left:
        prev, row = scores[-1], [0.0]
        for j, (other_label, other_features) in enumerate(right):
            match_score = (
                prev[j] + 1 + 2 * jaccard_similarity(features, other_features)
                if label == other_label
                else 0
            )
            row.append(max(match_score, prev[j + 1], row[j]))
        scores.append(row)

    pairs, i, j = [], len(left), len(right)
    while i and j:
        if scores[i][j] == scores[i][j - 1]:
            j -= 1
        elif scores[i][j] == scores[i - 1][j]:
            i -= 1
        else:
            pairs.append((i := i - 1, j := j - 1))
    return pairs[::-1]


def _last_score_row(left: Sequence[Item], right: Sequence[Item]) -> np.ndarray:
    """Return the best alignment score of all of `left` against each prefix of `right`."""
    positions, postings = defaultdict(list), defaultdict(list)
    for j, (label, features) in enumerate(right):
        for feature in features:
            postings[label, feature].append(len(positions[label]))
        positions[label].append(j)
    positions, postings = (
        {key: np.array(values) for key, values in index.items()}
        for index in (positions, postings)
    )
    sizes = np.array([len(features) for _, features in right])
    row = np.zeros(len(right) + 1)
    for label, features in left:
        if (candidates := positions.get(label)) is None:
            continue
        overlap = np.zeros(len(candidates))
        for key in postings.keys() & {(label, feature) for feature in features}:
            overlap[postings[key]] += 1
        similarity = (
            overlap / (sizes[candidates] + len(features) - overlap)
            if features
            else sizes[candidates] == 0
        )
        row[candidates + 1] = np.maximum(
            row[candidates + 1], row[candidates] + 1 + 2 * similarity
        )
        np.maximum.accumulate(row, out=row)
    return row
