"""Small stand-in inputs the tests lay out: topic folders and dump files."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq


def fresh(tmp_root: str, name: str) -> str:
    path = os.path.join(tmp_root, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def write_topic_files(table, folder: str, rows_per_file: int, first_index: int = 0,
                      base_time: float = 1_700_000_000.0) -> int:
    """Write envelope rows in arrival order, ``rows_per_file`` per file, with rising mtimes."""
    table = table.sort_by([("offset", "ascending"), ("partition", "ascending")])
    n = 0
    for i, start in enumerate(range(0, table.num_rows, rows_per_file), start=first_index):
        target = os.path.join(folder, f"part-{i:06d}.parquet")
        pq.write_table(table.slice(start, rows_per_file), target)
        os.utime(target, (base_time + i, base_time + i))
        n += 1
    return n


def write_dump_file(folder: str, name: str, values) -> str:
    target = os.path.join(folder, name)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as f:
        for v in values:
            f.write(v + "\n")
    return target
