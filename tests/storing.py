"""Storage test helpers: sample rows with edge-case season values, and temporary file corruption."""

from contextlib import contextmanager
from pathlib import Path

COLUMNS = "name STRING, season STRING, match_number STRING, runs INT"
ROWS = [
    ("a", "2014", "1", 1),
    ("a", "2014", "1", 1),
    ("b", "2017/18", None, 2),
    ("c", "007", "Final", None),
    ("d", "", "2", 4),
    ("e", None, "3", 5),
    ("f", "it's 50% = \\ :season + ${x} [1]", "4", 6),
]
FAILING_EXPR = "IF(name = 'd', raise_error('made-up failure'), runs)"


@contextmanager
def unreadable(files):
    """Zero-fill the given files so that reads fail, and restore their contents on exit."""
    originals = {path: path.read_bytes() for path in files}
    for path, content in originals.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)
