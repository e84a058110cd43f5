"""Tasks that end give the memory they freed back to the system."""

import numpy as np

from tallyho.llm.memory import tidy_batches


def _resident_mb() -> int:
    with open("/proc/self/status") as status:
        return next(int(line.split()[1]) // 1024 for line in status if line.startswith("VmRSS"))


def test_freed_memory_is_given_back():
    held = []

    def run(batches):
        for batch in batches:
            # Small pieces, the last of which stays in use: without help all others stay resident.
            pieces = [np.ones(2000) for _ in range(12_000)]
            held.append(pieces[-1])
            yield batch

    before = _resident_mb()
    assert list(tidy_batches(run)([1, 2])) == [1, 2]
    assert _resident_mb() - before < 60
    assert len(held) == 2
