"""Tests for listing and reading event files in Spark tasks."""

from servery.sources.event_files import LISTING_TASKS, event_names, with_content
from tests.support.rows import sorted_tuples


def test_distributed_listing_includes_empty_files_and_skips_hidden_files(
    spark, tmp_path
):
    filenames = event_names(spark, str(tmp_path))
    # The listing is lazy, so files created after this point are still included.
    stems = [f"20241001{number:010}" for number in range(400)]
    for name in [
        *(f"{stem}.json" for stem in stems),
        "_draft.json",
        ".swap.json",
        "notes.txt",
    ]:
        (tmp_path / name).touch()
    (tmp_path / "folder.json").mkdir()

    assert sorted_tuples(filenames, "filename") == [(stem,) for stem in stems]
    partition_sizes = sorted_tuples(
        filenames.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "`count`",
    )
    assert (
        len(partition_sizes) == LISTING_TASKS
        and partition_sizes[-1][0] < 2 * len(stems) / LISTING_TASKS
    )


def test_reads_only_requested_files_and_preserves_bytes(spark, tmp_path):
    contents = {"empty": b"", "lines": "é\r\n\n".encode(), "no text": b"\xff\x00"}
    for name, content in (contents | {"other": b"{}"}).items():
        (tmp_path / f"{name}.json").write_bytes(content)
    filenames = spark.createDataFrame([(name,) for name in contents], "filename string")
    assert sorted_tuples(
        with_content(filenames, str(tmp_path)), "filename", "binary(content)"
    ) == sorted(contents.items())
