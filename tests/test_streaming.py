"""Streams neither lose nor double anything when files come late and the job dies in between."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from payeelink.sources.stored import AppendTable
from payeelink.streaming import changes, feeds, messages, payments
from tests.odd_rows import generate_edge_case_tables
from tests.support import assert_matches_sql, collect_sorted_rows, write_rows
from tests.test_jobs_match_sql import REFERENCE_SQL_BY_JOB, job_name

PAYMENTS = ("ach_originations", "ach_receipts")

# Each job's streamed tables, and the last table that it stores a batch in.
STREAMS = {
    payments.stream_resolve_payments: (PAYMENTS, "entity_resolution_ach_received_llm"),
    payments.stream_name_registry: (PAYMENTS, "search_queue"),
    payments.stream_daily_bands: (PAYMENTS[:1], "daily_figures"),
    payments.stream_late_replies: (["model_replies"], "resolutions"),
    changes.stream_master_changes: (["entity_changes"], "master"),
    changes.stream_customer_status_counts: (["customer_changes"], "counts"),
    messages.stream_chat_sessions: (["chat_messages"], "sessions"),
    messages.stream_tool_outcomes: (["chat_messages"], "outcomes"),
}


def run_with_late_files_and_a_crash(spark, job, folder, doomed):
    """Half the rows come first; the job dies in the batch with the rest, and is started again."""
    streamed, last_table = STREAMS[job]
    data = f"{folder}/data"
    output = f"{folder}/output"
    tables = generate_edge_case_tables(seed=3)

    def deliver(half, names):
        for name in names:
            rows = tables[name][half::2] if name in streamed else tables[name]
            write_rows(f"{data}/{name}.parquet/part-{half}.parquet", name, rows)

    deliver(0, tables)
    job(spark, data, output)
    deliver(1, streamed)
    doomed.add(f"{output}/{job.__name__.removeprefix('stream_')}/{last_table}")
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job(spark, data, output)
    result = job(spark, data, output)
    assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], data)
    return output, result


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Each job's output folder and final result, with a few jobs running side by side."""
    doomed, add = set(), AppendTable.add

    def add_or_die(table, batch, number=None):
        if table.path in doomed and number:
            doomed.remove(table.path)
            raise RuntimeError("made-up crash")
        add(table, batch, number)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(AppendTable, "add", add_or_die)
        start = partial(pool.submit, run_with_late_files_and_a_crash, spark)
        return {
            job: start(job, tmp_path_factory.mktemp("stream"), doomed)
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS, ids=job_name)
def test_a_restart_gives_the_result_of_an_undisturbed_run(runs, job):
    runs[job].result()


def test_each_name_is_queued_exactly_once(spark, runs):
    output, registry = runs[payments.stream_name_registry].result()
    queue = AppendTable(spark, f"{output}/name_registry/search_queue")
    assert collect_sorted_rows(queue.read(), "name_clean") == collect_sorted_rows(
        registry, "name_clean"
    )


def test_a_name_from_an_earlier_batch_is_not_searched_again(spark, runs):
    output, _ = runs[payments.stream_resolve_payments].result()
    searched = AppendTable(spark, f"{output}/resolve_payments/resolved_names")
    first, second = (
        set(collect_sorted_rows(searched.batch(n), "src_company_name_normalized"))
        for n in (1, 2)
    )
    assert first and second and not first & second


def test_a_single_file_is_worked_off_in_several_batches(spark, odd_data, output):
    job = feeds.StreamJob(spark, "count", odd_data, output, every=None)
    sizes = {}
    job.run(
        job.read("ach_receipts"),
        lambda batch, number: sizes.update({number: batch.count()}),
    )
    assert sizes == {1: 80, 2: 80, 3: 80}
