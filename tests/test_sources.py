"""Reading raw archive files and file topics."""

from __future__ import annotations

import gzip

from issuelens.operators import ingest
from issuelens.schemas import ARCHIVE_LINE_SCHEMA
from issuelens.sources.archive import read_archive_files
from tests.fixtures import golden_archive_lines


def test_gzip_archive_files_give_numbered_lines(spark, tmp_path):
    lines = golden_archive_lines()
    first, second = lines[:5], lines[5:]
    for name, part in (("2024-01-01-10.json.gz", first), ("2024-01-01-11.json.gz", second)):
        with gzip.open(tmp_path / name, "wt", encoding="utf-8") as f:
            for _, _, text in part:
                f.write(text + "\n")
    read = read_archive_files(spark, str(tmp_path))
    got = sorted(map(tuple, read.collect()))
    expected = sorted(
        [("2024-01-01-10.json.gz", i + 1, t) for i, (_, _, t) in enumerate(first)]
        + [("2024-01-01-11.json.gz", i + 1, t) for i, (_, _, t) in enumerate(second)]
    )
    assert got == expected
    from_files = ingest.archive_issue_rows(read)
    from_table = ingest.archive_issue_rows(spark.createDataFrame(golden_archive_lines(), ARCHIVE_LINE_SCHEMA))
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_table.collect()))


def test_missing_declared_column_fails(spark, tmp_path):
    import pytest

    from issuelens.sources import tables

    folder = tmp_path / "t"
    folder.mkdir()
    # A made-up issue log written without its user column.
    spark.createDataFrame([(1, "a/b", 5)], "repoid bigint, reponame string, seq bigint").write.parquet(
        str(folder / "issue_log.parquet")
    )
    with pytest.raises(ValueError, match="user"):
        tables.issue_log(spark, str(folder))
