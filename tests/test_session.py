"""Shared folders: listed as they are made, and removed only by whoever made them."""

import os

from shoplens.session import arrow_batches_of, folders_made, remove_made, write_and_read


def test_folders_are_listed_and_removed(spark):
    before = write_and_read(spark.range(3), "kept")
    with folders_made() as made:
        first, second = (write_and_read(spark.range(n), "test") for n in (5, 7))
    assert len(made) == 2 and all(os.path.isdir(folder.removeprefix("file:")) for folder in made)
    remove_made(spark, made[:1])
    assert [os.path.isdir(folder.removeprefix("file:")) for folder in made] == [False, True]
    assert second.count() == 7 and before.count() == 3


def test_batch_size_is_set_back(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    with arrow_batches_of(spark, "1m"):
        assert spark.conf.get(name) == "1m"
    assert spark.conf.get(name) == before
