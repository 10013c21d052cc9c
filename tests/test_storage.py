from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from civiclake import storage


def make_session_stub(
    master: str, configured_dir: str | None = None
) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={storage.SHARED_FOLDER_SETTING: configured_dir}
    )


def test_shared_folder_uses_configured_path():
    assert (
        storage.shared_folder(make_session_stub("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(make_session_stub(master))


def test_local_session_reuses_default_shared_folder():
    session = make_session_stub("local[2]")
    assert storage.shared_folder(session) == storage.shared_folder(session) != ""


def test_materialized_dataframe_reads_from_shared_folder(spark):
    df = storage.materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        urlparse(storage.shared_folder(spark)).path in file for file in df.inputFiles()
    )


def test_temporary_files_are_deleted_on_context_exit(spark):
    with storage.held(spark, spark.range(5)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert df.count() == 5
    assert files and not any(file.exists() for file in files)


def get_input_paths(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_stored_step_deletes_intermediate_files_but_keeps_input_and_result(
    spark, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    intermediate_files = []

    @storage.stored
    def double_rows_twice(df):
        for _ in range(2):
            df = storage.materialize(df.union(df), replacing=df)
            intermediate_files.append(get_input_paths(df)[0])
        assert [file.exists() for file in intermediate_files] == [False, True]
        return df

    assert (double_rows_twice(input_df).count(), input_df.count()) == (20, 5)
    assert not any(file.exists() for file in intermediate_files)


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    storage.write_text(spark, f"{tmp_path}/note", "é")
    with pytest.raises(FileExistsError):
        storage.write_text(spark, f"{tmp_path}/note", "other")
    assert (
        storage.list_file_names(spark, str(tmp_path)),
        storage.read_text(spark, f"{tmp_path}/note"),
    ) == (["note"], "é")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        storage.run_concurrently(spark, lambda x: 1 / x, [1, 0, 2])
