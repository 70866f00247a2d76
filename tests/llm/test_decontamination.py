"""Benchmark items in documents, as edited copies among other words."""

import numpy as np

from clickwise.llm import decontamination


def test_embedded_copies_reach_the_recall():
    # Made-up items of random words; copies are edited as much as allowed.
    rng = np.random.default_rng(0)
    items = [rng.integers(1, 2**62, size, np.uint64) for size in rng.integers(52, 60, 60)]
    _, (group,) = decontamination.prepare(np.arange(60), items, [rng.integers(2, 12, len(x)) for x in items])
    met = 0
    for k in [*range(60)] * 4:
        copy = decontamination.edited(items[k], int(len(items[k]) * decontamination.MAX_EDITS), rng)
        text = np.append(copy, rng.integers(1, 2**62, 100, np.uint64))
        starts = np.flatnonzero(decontamination.contained(text, group.anchors))
        met += k in decontamination.candidates(text, starts, np.full(len(starts), len(text)), group)[:, 1]
    assert met >= decontamination.RECALL * 240
