"""Tests that jobs interrupted between writes, or rerun, produce the same output as an uninterrupted run."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    assert_same_rows,
    append_input_file,
    read_input,
    stop_before_publishing,
)
from zonewatt.plans.end_to_end import ForecastRun
from zonewatt.queries import forecasts, ingest, ledger, streams
from zonewatt.sources.inputs import INPUT_TABLES, Inputs


def test_pipeline_resumes_from_first_incomplete_stage(spark, tiny_tables, tmp_path):
    pipeline = ForecastRun(Inputs(spark, tiny_tables), str(tmp_path))
    for path, finished_count in [
        ("ingest.done", 1),
        ("/predictions/", 3),
        ("publish.done", 4),
    ]:
        with stop_before_publishing(path), pytest.raises(Stopped):
            pipeline.run()
        assert len(pipeline.finished_stages()) == finished_count
    scorecard_df = pipeline.run()
    assert (
        spark.sql(
            "SELECT count(*) FROM v_ledger_with_actuals WHERE model = 'linear'"
        ).first()[0]
        > 0
    )
    assert (
        scorecard_df.count()
        == scorecard_df.filter("published_hours >= pair_count AND mae <= rmse").count()
        > 0
    )
    assert_same_rows(
        scorecard_df, forecasts.landed_to_scorecard(spark, tiny_tables), tolerance=1e-6
    )


def run_three_batches_with_failure(
    spark, query, tables, tmp_path, streamed_tables, last_table, in_id_order=False
):
    """Land a third of each streamed table per run, injecting a failure just before the second run's last write."""
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    for name in set(INPUT_TABLES) - set(streamed_tables):
        append_input_file(landing_dir, name, read_input(tables, name))
    for batch_index in range(3):
        for table_index, name in enumerate(streamed_tables):
            table = read_input(tables, name)
            table = table.sort_by(table.column_names[0]) if in_id_order else table
            batch_size = table.num_rows // 3 + 1
            append_input_file(
                landing_dir,
                name,
                table.slice((batch_index + table_index) % 3 * batch_size, batch_size),
            )
        if batch_index == 1:
            with stop_before_publishing(f"/{last_table}"), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                query(spark, str(landing_dir), output_dir)
        else:
            result_df = query(spark, str(landing_dir), output_dir)
    return result_df


def test_streaming_forecasts_match_batch_after_restart(spark, awkward_tables, tmp_path):
    batch_df = forecasts.batch_score(
        spark, awkward_tables, str(tmp_path / "output" / "experiment")
    )
    query = streams.stream_forecast_scoring
    streamed_df = run_three_batches_with_failure(
        spark, query, awkward_tables, tmp_path, ["weather"], "predictions/"
    )
    assert_same_rows(streamed_df, batch_df)
