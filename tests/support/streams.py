"""Simulated streaming sources that append rows to input tables in small batches."""

import os
import time
from contextlib import contextmanager
from itertools import count
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stallbook.sources.inputs import INPUT_SCHEMAS
from tests.support.tables import make_arrow_table, read_rows


class StreamSimulator:
    """Simulate file streams using a copy of the input directory in which `streaming_tables` start empty."""

    def __init__(self, source, parent_dir, *streaming_tables):
        folder = parent_dir / "arrivals"
        self.folder = str(folder)
        self.waiting = {name: read_rows(source, name) for name in streaming_tables}
        self._numbers = count()
        for name in INPUT_SCHEMAS:
            (folder / f"{name}.parquet").mkdir(parents=True)
            if name not in streaming_tables:
                self._add_file(name, pq.read_table(f"{source}/{name}.parquet"))

    def deliver(self, predicate=lambda row: True):
        """Write the pending rows that match `predicate` to one new file per streaming table.

        Each file's modification time is set to a year before that of the previous file.
        """
        for name, rows in self.waiting.items():
            mask = [predicate(row) for row in rows]
            self._add_file(
                name,
                make_arrow_table(
                    name, [row for row, selected in zip(rows, mask) if selected]
                ),
            )
            self.waiting[name] = [
                row for row, selected in zip(rows, mask) if not selected
            ]

    @staticmethod
    @contextmanager
    def crash_after_storing():
        """Fail a stream after it writes a micro-batch but before the checkpoint commit, forcing a replay on restart."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def patched_foreach_batch(writer, write_batch):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise ConnectionError("made-up failure")

            return original_foreach_batch(writer, write_then_fail)

        with mock.patch.object(DataStreamWriter, "foreachBatch", patched_foreach_batch):
            with pytest.raises(StreamingQueryException, match="made-up failure"):
                yield

    def _add_file(self, name, table):
        file_index = next(self._numbers)
        path = f"{self.folder}/{name}.parquet/part-{file_index}.parquet"
        mtime = time.time() - file_index * 366 * 86_400
        pq.write_table(table, path)
        os.utime(path, (mtime, mtime))
