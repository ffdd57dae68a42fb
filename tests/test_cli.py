import pytest

from cohortcast import cli
from cohortcast.sources.csv_files import read_inferred_csv
from cohortcast.sources.schemas import SOURCE_TABLES
from tests.support import assert_rows_equal, frame


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def invoke_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return invoke_cli


def test_job_accepts_parameters_and_keeps_ids_as_strings(spark, run, odd_dir, tmp_path):
    result_dir = tmp_path / "result"
    csv_args = ["--result", result_dir, "--format", "csv"]
    run(
        "run",
        "device_event_lookup",
        "--data",
        odd_dir,
        "--set",
        "device_id=123",
        *csv_args,
    )
    assert_rows_equal(
        read_inferred_csv(spark, [str(result_dir)]).select("device_id").distinct(),
        [("123",)],
    )
    with pytest.raises(SystemExit, match="it takes device_id"):
        run("run", "device_event_lookup", "--data", odd_dir, "--set", "colour=red")


def test_loaded_tables_are_readable_by_downstream_job(run, tmp_path):
    for table in SOURCE_TABLES[1:]:
        (tmp_path / f"{table.name}.csv").write_text(",".join(table.columns) + "\n")
    (tmp_path / "log.csv").write_text("a,b,c,d,e\n1,007,2021-10-26 08:15:00,0,0\n")
    run(
        "load",
        tmp_path,
        "--source",
        f"device_events={tmp_path}/log.csv",
        "--output",
        tmp_path / "tables",
    )
    assert "hour08" in run("run", "device_event_lookup", "--data", tmp_path / "tables")


def test_blend_averages_input_files(run, tmp_path):
    for name, value in (("a", 0.25), ("b", 0.5)):
        (tmp_path / name).write_text(f"device_id,F23-\n1,{value}\n")
    assert "0.375" in run(
        "blend", tmp_path / "a", tmp_path / "b", "--output", tmp_path / "out"
    )


def test_stream_processes_inbox_files(spark, run, tmp_path):
    frame(spark, "device_events", [(1, 1, "007", None, 1.5, None)]).write.parquet(
        str(tmp_path / "device_events")
    )
    assert "007" in run(
        "stream", "device_summary", "--inbox", tmp_path, "--output", tmp_path / "out"
    )
    with pytest.raises(SystemExit, match="needs --data"):
        run(
            "stream",
            "local_hour_tokens",
            "--inbox",
            tmp_path,
            "--output",
            tmp_path / "other",
        )
