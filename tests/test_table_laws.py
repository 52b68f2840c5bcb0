"""Laws of the keyed table: the result depends neither on row order nor on
repeats, and merging messages in batches equals merging them at once."""

from __future__ import annotations

from pyspark.sql import functions as F

from issuelens.operators import ingest, table
from issuelens.plans import jobs
from issuelens.sources import tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_and_repeats_do_not_matter(spark, tables_root):
    log = tables.issue_log(spark, str(tables_root / "odd"))
    once = _rows(table.current_issues(log))
    assert _rows(table.current_issues(log.unionByName(log).unionByName(log))) == once
    assert _rows(table.current_issues(log.repartition(7).orderBy(F.rand(3)))) == once
    assert _rows(table.current_issues(log.coalesce(1))) == once


def test_merging_in_batches_equals_merging_at_once(spark, tmp_path, tables_root):
    folder = str(tables_root / "odd")
    log = tables.issue_log(spark, folder)
    messages = tables.issue_messages(spark, folder)
    middle = messages.approxQuantile("offset", [0.5], 0.0)[0]
    first, second = messages.where(F.col("offset") <= middle), messages.where(F.col("offset") > middle)

    in_order = str(tmp_path / "in_order")
    jobs.merge_messages(spark, in_order, first, str(tmp_path / "r1"), base=log)
    jobs.merge_messages(spark, in_order, second, str(tmp_path / "r1"))
    reversed_order = str(tmp_path / "reversed")
    jobs.merge_messages(spark, reversed_order, second, str(tmp_path / "r2"), base=log)
    jobs.merge_messages(spark, reversed_order, first, str(tmp_path / "r2"))

    expected = _rows(table.current_issues(log.unionByName(ingest.valid_wire_rows(messages))))
    assert _rows(jobs.read_keyed_table(spark, in_order)) == expected
    assert _rows(jobs.read_keyed_table(spark, reversed_order)) == expected
