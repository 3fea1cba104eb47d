import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadpulse.schemas import DATASET_SCHEMAS
from roadpulse.sources.datasets import stream_parquet
from roadpulse.streaming.runner import await_queries

NUM_CHUNKS = 3


class CrashRecoveryHarness:
    """Feeds tables to a streaming job in chunks, simulating a crash and restart between chunks."""

    def __init__(self, warehouse, data_dir, folder):
        self._warehouse = warehouse
        self._data_dir = data_dir
        self._folder = folder
        self._tables = {}

    def folder(self, name):
        """Register a table with its rows in random order and return its new landing directory."""
        table = pq.read_table(f"{self._data_dir}/{name}.parquet")
        self._tables[name] = table.take(
            random.Random(name).sample(range(len(table)), len(table))
        )
        (self._folder / name).mkdir()
        return str(self._folder / name)

    def stream(self, name):
        return stream_parquet(
            self._warehouse.spark, self.folder(name), DATASET_SCHEMAS[name]
        )

    def run(self, start):
        for chunk_index in range(NUM_CHUNKS):
            for name, table in self._tables.items():
                start_row, end_row = (
                    len(table) * bound // NUM_CHUNKS
                    for bound in (chunk_index, chunk_index + 1)
                )
                pq.write_table(
                    table[start_row:end_row],
                    self._folder / name / f"{chunk_index}.parquet",
                )
            self._forget_last_commits()
            queries = start()
            await_queries(*queries if isinstance(queries, list) else [queries])

    def _forget_last_commits(self):
        """Delete each query's latest commit so its batch is replayed, as after a post-write crash."""
        for commits_dir in Path(self._warehouse.path("checkpoints")).glob("*/commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def drill(warehouse, awkward_dir, tmp_path):
    return CrashRecoveryHarness(warehouse, awkward_dir, tmp_path)
