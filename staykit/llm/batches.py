"""Smaller batches for Python functions that need several times the memory of their texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BATCH_CHARS = 4_000_000


def small_batches(batches: Iterator[pd.DataFrame], text: str = "text", chars: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """The same rows in batches of about ``chars`` characters of ``text``; no text is cut."""
    for batch in batches:
        sizes = batch[text].str.len().fillna(0).to_numpy(np.int64) if len(batch) else np.empty(0, np.int64)
        part = np.cumsum(sizes) // chars
        cuts = np.flatnonzero(np.diff(part)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.iloc[start:end]
