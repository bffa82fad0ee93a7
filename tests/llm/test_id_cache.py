import random

import numpy as np
import pyarrow as pa

from ordermill.llm.tokens.packed import IdCache


def test_cache_returns_correct_ids_despite_collisions_and_overflow():
    rng = random.Random(0)
    cache = IdCache(capacity=9)
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [word.encode("utf-32-le") for word in words]

    for _ in range(300):
        words = rng.sample(["", "long" * 9, *"abcdéfghij"], rng.randint(1, 4))
        codes = rng.choices(range(len(words)), k=6)
        ids, offsets = cache.ids(pa.array(words), np.array(codes), encode)
        assert "".join(map(chr, ids)) == "".join(words[code] for code in codes)
        assert np.diff(offsets).tolist() == [len(words[code]) for code in codes]
    assert 12 < len(cache_misses) < 600
