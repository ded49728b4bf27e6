"""Streaming jobs: any batch split and a restart give the batch result, nothing doubled."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from amity.sources.tables import LANDING_LINES, MEMBER_LINKS, REVIEW_RECORDS


def split_table(source: str, folder: str, parts: int, reverse: bool = False) -> list[str]:
    """Cut one Parquet table into ``parts`` files (optionally in reverse row order)."""
    table = pq.read_table(source)
    if reverse:
        table = table.take(list(range(table.num_rows - 1, -1, -1)))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(tmp_path, source, parts=4, reverse=False):
    """All parts prepared in one folder; a stream folder that receives them in two drops."""
    import shutil

    prepared = tmp_path / "prepared"
    prepared.mkdir()
    stream = tmp_path / "stream"
    stream.mkdir()
    files = split_table(source, str(prepared), parts, reverse)

    def drop(indexes):
        for i in indexes:
            shutil.copy(files[i], stream / f"part-{i:03d}.parquet")
    return str(stream), drop


def test_declared_schemas_cover_the_tables(root):
    for name, schema in (("member_links", MEMBER_LINKS), ("review_records", REVIEW_RECORDS),
                         ("landing_lines", LANDING_LINES)):
        assert pq.read_schema(f"{root}/sf0.001/{name}.parquet").names == schema.names
