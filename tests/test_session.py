"""Saved intermediates and their end."""

import os

import pytest

from halfstep import session


def test_only_saved_tables_can_be_discarded(spark, tmp_path):
    saved = session.materialize(spark.range(10), spark, "numbers")
    files = [path.removeprefix("file://") for path in saved.inputFiles()]
    assert saved.count() == 10 and all(map(os.path.exists, files))
    session.discard(saved)
    assert not any(map(os.path.exists, files))
    spark.range(3).write.parquet(str(tmp_path / "own"))
    own = spark.read.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        session.discard(own)
    assert own.count() == 3
