"""Batched Viterbi decoding of word sequences with a fixed penalty for each label switch."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Runs(NamedTuple):
    """Ordered runs of consecutive words with the same ``label``, from index ``first`` to ``last`` inclusive."""

    first: np.ndarray
    last: np.ndarray
    label: np.ndarray


def decode_runs(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> Runs:
    """Find the label runs that maximise each sequence's total ``scores[label, word]`` minus a penalty per switch.

    The sequences are concatenated along the word axis, and all ``lengths`` must be positive. Ties are broken by
    keeping the current label, then by choosing the lower label.
    """
    ends = np.cumsum(lengths)
    is_sequence_start = np.zeros(scores.shape[1], bool)
    is_sequence_start[ends - lengths] = True
    path_scores = _relative_path_scores(
        scores, lengths, penalty, np.zeros((len(scores), len(lengths)), scores.dtype)
    )
    # The best path to a label switches from the top-scoring label iff its own path trails by more than the penalty.
    is_run_start = np.roll(path_scores < -penalty, 1, axis=1) | is_sequence_start
    run_start = np.maximum.accumulate(
        is_run_start * np.arange(scores.shape[1], dtype=np.int32), axis=1
    )

    runs, last = [np.empty((3, 0), np.intp)], ends - 1
    while last.size:
        label = path_scores[:, last].argmax(axis=0)
        first = run_start[label, last]
        runs.append(np.stack([first, last, label]))
        last = first[~is_sequence_start[first]] - 1
    all_runs = np.concatenate(runs, axis=1)
    return Runs(*all_runs[:, np.argsort(all_runs[0])])


def decode_runs_chunked(score_chunks: Iterable[np.ndarray], penalty: float) -> Runs:
    """Decode a single sequence like `decode_runs`, streaming its scores in non-empty chunks.

    Path scores carry over from one chunk to the next. Only the best label and the start of its run are stored for each
    word, which avoids O(labels * words) memory.
    """
    backpointers = [np.empty((2, 0), np.int32)]
    num_words = 0
    path_scores = None
    run_start = np.zeros((1, 1), np.int32)
    for scores in score_chunks:
        prev_scores = (
            np.zeros_like(scores[:, :1]) if path_scores is None else path_scores[:, -1:]
        )
        indices = np.arange(scores.shape[1], dtype=np.int32)
        path_scores = _relative_path_scores(
            scores, np.array([len(indices)]), penalty, prev_scores
        )
        is_run_start = (
            np.concatenate([prev_scores, path_scores[:, :-1]], axis=1) < -penalty
        )
        run_start = np.maximum(
            np.maximum.accumulate(is_run_start * (num_words + indices), axis=1),
            run_start[:, -1:],
        )
        label = path_scores.argmax(axis=0).astype(np.int32)
        backpointers.append(np.stack([label, run_start[label, indices]]))
        num_words += len(indices)

    label, first = np.concatenate(backpointers, axis=1)
    is_run_end = np.zeros(num_words, bool)
    last = num_words - 1
    while last >= 0:
        is_run_end[last], last = True, first[last] - 1
    return Runs(first[is_run_end], np.flatnonzero(is_run_end), label[is_run_end])


def _relative_path_scores(
    scores: np.ndarray, lengths: np.ndarray, penalty: float, prev_scores: np.ndarray
) -> np.ndarray:
    """Return the best path score for each label and word, relative to the best score of any label at that word.

    Words are reordered into a packed, time-major layout with the longest sequence first. Each vectorised step then
    advances every sequence by one word, starting from ``prev_scores``.
    """
    active_counts = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    step_starts = np.cumsum(active_counts) - active_counts
    step = np.arange(scores.shape[1]) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    packed_indices = step_starts[step] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores

    for start, count in zip(step_starts.tolist(), active_counts.tolist(), strict=True):
        step_scores = path_scores[:, start : start + count]
        step_scores += np.maximum(prev_scores[:, :count], -penalty)
        step_scores -= np.maximum.reduce(step_scores)
        prev_scores = step_scores
    return path_scores.take(packed_indices, axis=1)
