"""Tests for the journal's sequence number lookup and recovery of interrupted commits."""

import pytest

from demandlab.errors import InputError
from demandlab.sources import files
from demandlab.sources.journal import Journal


def make_numbered_change_callback(spark):
    """Return a callback that stages one row containing the change's sequence number."""
    return lambda change: change.stage(
        "rows", spark.range(change.number, change.number + 1)
    )


@pytest.mark.parametrize("n_earlier", [0, 1, 2, 3, 4, 1000])
def test_finds_next_sequence_number_without_full_scan(
    spark, tmp_path, monkeypatch, n_earlier
):
    (tmp_path / "published").mkdir()
    for sequence_number in range(n_earlier):
        (tmp_path / "published" / str(sequence_number)).touch()
    checked_paths = []
    published = []
    original_exists = files.exists
    monkeypatch.setattr(
        files,
        "exists",
        lambda *args: checked_paths.append(args[1]) or original_exists(*args),
    )

    journal = Journal(
        spark, str(tmp_path), {"rows": lambda df: published.extend(df.first())}
    )
    journal.commit_next(make_numbered_change_callback(spark))
    assert published == [n_earlier]
    assert len(checked_paths) < 30
    assert not {f"{tmp_path}/published", f"{tmp_path}/staged"} & set(checked_paths)


def test_interrupted_commit_is_recovered_first_and_requires_same_tables(
    spark, tmp_path
):
    def interrupt(_df):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Journal(spark, str(tmp_path), {"rows": interrupt}).commit_next(
            make_numbered_change_callback(spark)
        )
    published = []
    publishers = {"rows": lambda df: published.extend(df.first())}
    with pytest.raises(InputError, match="same tables"):
        Journal(spark, str(tmp_path), publishers | {"more": interrupt}).commit_next(
            make_numbered_change_callback(spark)
        )
    Journal(spark, str(tmp_path), publishers).commit_next(
        make_numbered_change_callback(spark)
    )
    assert published == [0, 1]
