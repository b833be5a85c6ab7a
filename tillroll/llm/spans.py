"""Utilities for half-open text spans, `[start, stop)`."""

import numpy as np


def merged(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    sort_order = np.argsort(starts, kind="stable")
    starts = starts[sort_order]
    max_stops = np.maximum.accumulate(stops[sort_order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_run_start], max_stops[np.roll(is_run_start, -1)]


def remove_spans[Text: (str, bytes)](
    text: Text, starts: np.ndarray, stops: np.ndarray
) -> Text:
    """Return `text` with the given spans removed. Spans must be sorted and non-overlapping."""
    gaps = zip([0, *stops.tolist()], [*starts.tolist(), len(text)], strict=True)
    return text[:0].join(text[start:stop] for start, stop in gaps)
