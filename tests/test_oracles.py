"""Every job with a reference SQL statement returns exactly its rows,
on clean tables and on the small copy with nulls, repeats and odd keys."""

import pytest

from tests.oracle_check import assert_same_rows, duckdb_rows, spark_rows
from tracewright.plans import artefacts, decoding, logs, mining, oracles

PAIRS = [
    (decoding.decode_log_records, oracles.DECODED_LOG_EVENTS),
    (decoding.decode_case_records, oracles.DECODED_CASE_EVENTS),
    (decoding.rejected_records, oracles.REJECTED_RECORDS),
    (decoding.xes_events, oracles.XES_EVENTS),
    (decoding.log_to_case_records, oracles.LOG_EVENTS_AS_CASE_RECORDS),
    (decoding.case_to_log_records, oracles.CASE_EVENTS_AS_LOG_RECORDS),
    (decoding.keyed_line_records, oracles.KEYED_LINE_RECORDS),
    (decoding.variant_scan, oracles.VARIANT_SCAN),
    (logs.traces, oracles.TRACES),
    (logs.traces_by_time, oracles.TRACES_BY_TIME),
    (logs.log_headers, oracles.LOG_HEADERS),
    (logs.trace_variants, oracles.TRACE_VARIANTS),
    (logs.daily_logs, oracles.DAILY_LOGS),
    (logs.split_cases, oracles.SPLIT_CASES),
    (logs.day_runs, oracles.DAY_RUNS),
    (logs.idle_runs, oracles.IDLE_RUNS),
    (logs.late_records, oracles.LATE_RECORDS),
    (logs.window_entries, oracles.WINDOW_ENTRIES),
    (logs.hopping_logs, oracles.HOPPING_LOGS),
    (logs.tumbling_logs, oracles.TUMBLING_LOGS),
    (mining.activities, oracles.ACTIVITIES),
    (mining.boundaries, oracles.BOUNDARIES),
    (mining.directly_follows, oracles.DIRECTLY_FOLLOWS),
    (mining.footprint, oracles.FOOTPRINT),
    (mining.short_loops, oracles.SHORT_LOOPS),
    (artefacts.latest_artefacts, oracles.LATEST_ARTEFACTS),
    (mining.cohort_daily_follows, oracles.COHORT_DAILY_FOLLOWS),
    (mining.cohort_daily_places, oracles.COHORT_DAILY_PLACES),
]


@pytest.mark.data
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = spark_rows(job(spark, folder))
    want = duckdb_rows(folder, sql)
    assert_same_rows(got, want, f"{job.__name__}@{scale}")
