"""Python workers keep their memory footprint close to their working set."""

import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

import scorebox
from scorebox.llm.encoding import WordCache

WORD_SPLIT_SCRIPT = """
import pyarrow as pa, pyarrow.compute as pc
from scorebox.llm.arrays import small_batches

def resident_pages():
    return int(open("/proc/self/statm").read().split()[1])

batch = pa.record_batch({"text": ["a b " * 1000] * 5000})
before = resident_pages()
for part in small_batches([batch], 1 << 30):
    words = pc.ascii_split_whitespace(part["text"])
    busy = resident_pages()
    del words
print(busy - before, resident_pages() - before)
"""


def test_batch_memory_is_released_to_os():
    root = Path(scorebox.__file__).parents[1]
    output = subprocess.check_output(
        [sys.executable, "-c", WORD_SPLIT_SCRIPT], cwd=root
    )
    busy_rss_delta, idle_rss_delta = map(int, output.split())
    assert idle_rss_delta < busy_rss_delta / 4


def test_word_cache_grows_without_copying_existing_entries():
    def fake_encode(words):
        return np.repeat(np.array(words, np.int32), 1000), np.full(len(words), 1000)

    cache = WordCache(fake_encode, np.int32)
    batches = [
        pa.array(map(str, range(start, start + 50))) for start in range(0, 5000, 50)
    ]
    tracemalloc.start()
    try:
        for words in batches:
            cache.look_up(words)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.25 * current_bytes
    ids, _ = cache.look_up(pa.array(["4999", "7", "5000"]))
    assert ids.tolist() == [4999] * 1000 + [7] * 1000 + [5000] * 1000
