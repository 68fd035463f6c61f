"""Structured Streaming jobs that incrementally update tables from incoming Parquet files.

Each job processes the available files, stops, and returns its table. Rerunning with the same
``output`` resumes from the checkpoint with exactly-once semantics, even after a failure. Records
may arrive arbitrarily late, so there are no watermarks and state is kept on disk.

Incoming files are read from the input folder, or from ``source`` if they are stored separately
from the static tables.
"""
