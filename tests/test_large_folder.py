"""Tests for ingesting a folder with a large number of small files."""

from unittest import mock

from stallbook.plans.folder_log import ingest_changed_exports
from stallbook.sources.deliveries import read_deliveries
from tests.support.example import collect_tuples
from tests.support.work import stages_run

NUM_FILES = 3_000


def populate_folder(folder):
    folder.mkdir()
    for index in range(NUM_FILES):
        (folder / f"note {index}.txt").write_bytes(b"made up")
    return folder


def test_finds_empty_files_without_per_file_jvm_calls(spark, tmp_path):
    folder = populate_folder(tmp_path / "drop")
    empty_files = ["a 100% [é].csv", "b\n.csv"]
    (folder / "subfolder").mkdir()
    for name in empty_files:
        (folder / name).touch()
    client = spark.sparkContext._gateway._gateway_client

    with mock.patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        files_df = read_deliveries(spark, str(folder))

    assert (
        sum("getLen" in call.args[0] for call in send_command_spy.call_args_list) < 10
    )
    assert collect_tuples(files_df.where("length(content) = 0"), "file_path") == [
        (name,) for name in empty_files
    ]
    assert files_df.count() == NUM_FILES + len(empty_files)


def test_task_count_is_bounded_when_reading_small_files(spark, tmp_path, output):
    with stages_run(spark) as stages:
        ingest_changed_exports(spark, str(populate_folder(tmp_path / "drop")), output)

    assert (
        max(stage.tasks for stage in stages)
        <= spark.sparkContext.defaultParallelism + 8
    )
