"""Ball-by-ball cricket on Spark: load, score, store and report on match documents."""

import sys

from pyspark import cloudpickle

from scorebox.ingest.dataset import Archive, Dataset
from scorebox.ingest.validation import InvalidMatchFiles
from scorebox.session import local_session
from scorebox.warehouse.tables import ConflictingEdit
from scorebox.warehouse.versions import ExpiredVersion

__all__ = [
    "Archive",
    "ConflictingEdit",
    "Dataset",
    "ExpiredVersion",
    "InvalidMatchFiles",
    "local_session",
]

# Pickle the helpers used by Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
