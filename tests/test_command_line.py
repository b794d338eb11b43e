"""End-to-end CLI tests that run commands in the order an operator would."""

import pytest

from railboard import tables
from railboard.cli import main
from railboard.jobs.publish import publish_all
from railboard.queries import board_sql
from railboard.queries.operations import benchmark_run_report
from railboard.sources.inputs import InputReader
from railboard.sources.landing import write_landed_responses
from railboard.streaming.delivery import POLL_STATUS, read_quality_alerts
from railboard.streaming.trains import PLATFORM_CALLS
from tests.builders import poll, report, reports, responses, collect_sorted
from tests.comparison import assert_same_rows, connect_duckdb


def test_batch_pipeline_runs_from_landing_folder(
    spark, store, data_sets, tmp_path, capsys
):
    input_path = data_sets["small"]
    landing_path = str(tmp_path / "landing")
    store_args = ["--store", store.root.path]
    write_landed_responses(InputReader(spark, input_path).responses(), landing_path)
    main(["import-network", "--input", input_path, *store_args])
    main(["poll-once", "--landing", landing_path, *store_args])
    main(["refresh", "--landing", landing_path, "--refresh-reference", *store_args])
    for command in ("archive", "rebuild-events"):
        main([command, *store_args])
    assert_same_rows(
        store.read(tables.BOARD), connect_duckdb(input_path), board_sql.BATCH_REFRESH
    )

    main(["sql", "SELECT source_name FROM gold_feed_health", *store_args])
    assert "rail_standard_routes" in capsys.readouterr().out
    main(["board", "--line", "AM", *store_args, "--output", str(tmp_path / "board")])
    assert set(
        collect_sorted(spark.read.parquet(str(tmp_path / "board")), "line_code")
    ) == {("AM",)}


def test_watch_applies_threshold_options(spark, store, tmp_path):
    reports_path = str(tmp_path / "arriving")
    reports(spark, report("T", 0, 101), report("U", 0, None)).write.parquet(
        reports_path
    )
    stream_args = [
        "--reports",
        reports_path,
        "--store",
        store.root.path,
        "--until-caught-up",
    ]
    main(
        [
            "watch",
            "quality-alerts",
            *stream_args,
            "--invalid-rate",
            "0.6",
            "--late-after-seconds",
            "0",
        ]
    )
    assert set(collect_sorted(read_quality_alerts(store.snapshot()), "metric")) == {
        ("late_rate",)
    }


def test_named_query_accepts_parameters(spark, data_sets, capsys):
    query_args = ["--parameters", '{"line_code": "UNASSIGNED"}']
    main(["query", "board_for_line", "--input", data_sets["small"], *query_args])
    assert "|UNASSIGNED|" in capsys.readouterr().out


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--input", "anywhere"])
