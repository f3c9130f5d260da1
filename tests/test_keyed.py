"""Tables that batches upsert into: what is rewritten, and what a stop leaves behind."""

import pytest

from eventlens.sources import job_dir, keyed
from eventlens.sources.keyed import replace_rows

SCHEMA = "k string, n long"


def _rows(spark, root):
    return sorted(map(tuple, keyed.read_keyed(spark, root, SCHEMA).collect()))


def _batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_a_batch_rewrites_only_its_buckets(spark):
    root = job_dir(spark, "test-keyed")
    assert _rows(spark, root) == []
    keyed.upsert(_batch(spark, [(f"k{i}", 0) for i in range(100)]), root, ["k"], replace_rows(["k"]), 8)
    before = set(keyed.read_keyed(spark, root, SCHEMA).inputFiles())
    keyed.upsert(_batch(spark, [("k5", 1)]), root, ["k"], replace_rows(["k"]), 8)
    keyed.upsert(_batch(spark, []), root, ["k"], replace_rows(["k"]), 8)
    after = set(keyed.read_keyed(spark, root, SCHEMA).inputFiles())
    assert len(before) == len(after) == 8 and len(before & after) == 7
    assert _rows(spark, root) == sorted((f"k{i}", int(i == 5)) for i in range(100))


def test_a_stop_between_the_rows_and_the_index_loses_nothing(spark, monkeypatch):
    root = job_dir(spark, "test-keyed-stop")
    old, new = [(f"k{i}", 0) for i in range(50)], [(f"k{i}", 1) for i in range(40, 60)]
    keyed.upsert(_batch(spark, old), root, ["k"], replace_rows(["k"]), 4)

    def write_some_and_stop(rows, path, partition_by):
        write(rows.where("k < 'k45'"), path, partition_by)
        raise KeyboardInterrupt

    write = keyed.write_partitions
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(keyed, "write_partitions", write_some_and_stop)
        keyed.upsert(_batch(spark, new), root, ["k"], replace_rows(["k"]), 4)
    assert _rows(spark, root) == sorted(old)
    for _ in range(2):
        keyed.upsert(_batch(spark, new), root, ["k"], replace_rows(["k"]), 4)
        assert _rows(spark, root) == sorted(old[:40] + new)


def test_a_cut_off_index_counts_for_nothing(spark):
    root = job_dir(spark, "test-keyed-index")
    keyed.upsert(_batch(spark, [("a", 1)]), root, ["k"], replace_rows(["k"]))
    with open(f"{root.removeprefix('file://')}/index-0.json", "w") as file:  # the one that the next batch writes
        file.write('{"version": 2, "pla')
    assert _rows(spark, root) == [("a", 1)]


def test_added_batches_count_once_named_and_until_merged(spark):
    root = job_dir(spark, "test-keyed-added")
    waiting = lambda: (sorted(map(tuple, keyed.read_added(spark, root, SCHEMA)[0].collect())), keyed.read_added(spark, root, SCHEMA)[1])
    keyed.upsert(_batch(spark, [("a", 0), ("b", 0)]), root, ["k"], replace_rows(["k"]))
    first = keyed.write_batch(_batch(spark, [("a", 1)]), root)
    assert waiting() == ([], [])
    assert keyed.add_batch(root, "one", first) == 1
    assert keyed.add_batch(root, "one", keyed.write_batch(_batch(spark, [("a", 2)]), root)) == 1
    assert keyed.add_batch(root, "two", keyed.write_batch(_batch(spark, []), root)) == 2
    assert waiting() == ([("a", 2)], ["one", "two"]) and _rows(spark, root) == [("a", 0), ("b", 0)]
    rows, names = keyed.read_added(spark, root, SCHEMA)
    keyed.upsert(rows, root, ["k"], replace_rows(["k"]), added=names)
    assert waiting() == ([], []) and _rows(spark, root) == [("a", 2), ("b", 0)]
