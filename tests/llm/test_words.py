import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import host_rules, line_dedup, near_duplicates
from orderloom.llm.words import text_groups


def line_sets(texts):
    return [len(line_dedup.line_sets(group).key) for group in text_groups(texts)]


@pytest.mark.parametrize("measure", [host_rules.measure_texts, near_duplicates.order_sketches, line_sets])
def test_many_texts_take_little_memory_at_a_time(measure):
    random = np.random.default_rng(7)
    texts = pa.array([" ".join(f"w{i}" for i in random.integers(0, 10_000, 400)) for _ in range(3000)])
    tracemalloc.start()
    try:
        assert len(measure(texts))
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
