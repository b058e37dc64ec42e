"""Rows of numbers for each word, worked out once per task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from recspark.llm.words import REMEMBERED_WORDS, words_of


class WordRows:
    """Numbers words as they come and keeps one row of ``width`` numbers for each.

    ``rows_of`` works out the rows of many new words in one call.  Beyond ``remembered`` words the memory of them starts afresh.
    """

    def __init__(self, rows_of: Callable[[list[bytes]], np.ndarray], width: int, kind: type = np.float32, remembered: int = REMEMBERED_WORDS):
        self.remembered, self.rows_of, self.rows, self.at = remembered, rows_of, np.zeros((1024, width), kind), {}

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The number of each word of each text, A-Z lower-cased."""
        if len(self.at) > self.remembered:
            self.at.clear()
        words = [words_of(text) for text in texts]
        new = list(set().union(*words).difference(self.at))
        start, end = len(self.at), len(self.at) + len(new)
        while end > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        if new:
            self.rows[start:end] = self.rows_of(new)
            self.at.update(zip(new, range(start, end)))
        return [np.fromiter(map(self.at.__getitem__, own), np.int64, len(own)) for own in words]
