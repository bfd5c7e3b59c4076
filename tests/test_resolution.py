"""Test resolution job outputs, validation, service calls and caching. All names and replies are synthetic."""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest

from payeelink.config import ORIGINATIONS, RECEIPTS, CallPolicy, Config, Source
from payeelink.operators.model_calls import ServiceError
from payeelink.plans import model_replies, names, resolution, totals
from payeelink.search.master import remote_search
from payeelink.sources.inputs import InputError
from tests.support import at, collect_sorted_rows, read_output_rows, write_tables

SENT = ORIGINATIONS.output_table
RECEIVED = RECEIPTS.output_table
NO_PAUSE_CONFIG = Config(calls=CallPolicy(pause_seconds=0))

MASTER = [
    (1, "Velmo Freight Lines", 3),
    (2, "Orbek Optics Holdings"),
    (3, "Tarnwick Group"),
]
SURE = "Velmo Freight Lines"
NEAR = "Velmo Freight Line"
GARBLED, UNKNOWN = "Orbek Optics Hold", "Zz"
REPLIES = [
    (
        1,
        "banded",
        NEAR.upper(),
        "MATCHED_NAME: Velmo Freight Lines\nEXPLANATION: typo",
        at(),
    ),
    (2, "banded", GARBLED.upper(), "I am not sure.", at()),
    (3, "tagged", UNKNOWN, "[MATCH]: Zzyzx Ltd | [REASON]: a guess", at()),
]


def payments(*rows):
    return [
        (payment_id, name, None, None, None, at(day)) for payment_id, name, day in rows
    ]


@pytest.fixture
def data(tmp_path):
    return write_tables(
        tmp_path / "data",
        ach_originations=payments(
            (1, SURE, 0), (2, NEAR, 0), (2, UNKNOWN, 70), (None, NEAR, 0)
        ),
        ach_receipts=payments((1, SURE.upper(), 70), (2, GARBLED, 70), (3, None, 0)),
        entity_master=MASTER,
        model_replies=REPLIES,
    )


@pytest.fixture
def judge(tmp_path):
    """Return a fake judge that picks the first candidate in both reply formats and logs each call to a file."""
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_judge(requests, model):
        call_record = {
            "prompts": list(requests["prompt"]),
            "max_tokens": model.max_tokens,
        }
        (calls_dir / uuid.uuid4().hex).write_text(json.dumps(call_record))
        top_names = [
            candidates[0]["name"] if len(candidates) else "UNMATCHED"
            for candidates in requests["candidates"]
        ]
        return [
            f"MATCHED_NAME: {name}\n[MATCH]: {name} | [REASON]: first"
            for name in top_names
        ]

    fake_judge.calls = lambda: [
        json.loads(path.read_text()) for path in calls_dir.iterdir()
    ]
    return fake_judge


def list_table_files(directory, table):
    return sorted(Path(directory, f"{table}.parquet").iterdir())


def test_config_driven_resolution_writes_one_table_per_source_and_a_report(
    spark, data, output
):
    resolution.resolve_config_driven(spark, data, output)
    assert read_output_rows(spark, output, SENT) == [
        (None, NEAR, SURE, None),
        (1, SURE, SURE, None),
        (2, NEAR, SURE, None),
        (2, UNKNOWN, "Zzyzx Ltd", "a guess"),
    ]
    assert read_output_rows(spark, output, RECEIVED)[2] == (
        3,
        None,
        "No Clear Match",
        None,
    )
    assert read_output_rows(spark, output, "resolution_report") == [(4, 0)]


def test_rerun_overwrites_rows_and_schema(spark, data, output):
    spark.range(50).write.parquet(f"{output}/{SENT}.parquet")
    resolution.resolve_banded(spark, data, output)
    assert read_output_rows(
        spark, output, SENT, "sor_id", "childcompanyname", "match_level"
    ) == [
        (None, SURE, "PARENT"),
        (1, SURE, "CHILD"),
        (2, "No Clear Match", "UNMATCHED"),
        (2, SURE, "PARENT"),
    ]


def test_parent_rollup_reads_and_writes_catalog_tables(spark, data):
    spark.sql("CREATE SCHEMA payments")
    for table in ("ach_originations", "ach_receipts", "entity_master"):
        spark.read.parquet(f"{data}/{table}.parquet").write.saveAsTable(
            f"payments.{table}"
        )
    spark.range(50).write.saveAsTable("payments.entity_resolution_ach_origination")

    resolution.resolve_parent_rollup(spark, "catalog:payments", "catalog:payments")
    stored_df = spark.table("payments.entity_resolution_ach_origination").filter(
        "sor_id = 2"
    )
    assert collect_sorted_rows(stored_df) == [
        (2, NEAR, 3, "Tarnwick Group", "PARENT", "Parent/Legal Entity Roll-up (85-91)"),
        (2, UNKNOWN, None, None, "UNMATCHED", "Unmatched - Review required"),
    ]


@pytest.mark.parametrize("job", [resolution.resolve_added_source])
@pytest.mark.parametrize(
    "source, complaint",
    [
        (Source("wires", "id", "name", "resolved_wires"), "no table wires"),
        (
            Source("customer_metrics", "customer_id", "nm", "out"),
            "customer_metrics has no column nm",
        ),
    ],
)
def test_invalid_source_is_rejected_before_any_write(
    spark, data, output, job, source, complaint
):
    with pytest.raises(InputError, match=complaint):
        job(spark, data, output, Config(sources=(ORIGINATIONS, source)))
    assert not Path(output).exists()


def test_source_supports_arbitrary_columns_in_any_order(spark, data):
    cards_df = spark.createDataFrame(
        [("x", "Orbek", 7)], "note string, payee string, ref int"
    )
    cards_df.write.parquet(f"{data}/cards.parquet")
    config = Config(
        sources=(RECEIPTS, Source("cards", "ref", "payee", "resolved_cards"))
    )
    loaded_df = names.load_sources(spark, data, config).filter("source = 'cards'")
    assert collect_sorted_rows(loaded_df) == [
        ("cards", 7, "Orbek", "resolved_cards", None, None, None, None, "x")
    ]


def test_strict_parsing_quarantines_malformed_replies(spark, data, output):
    resolved_df = resolution.resolve_banded_strict(spark, data, output)
    malformed_df = resolved_df.filter(resolved_df.src_company_name_raw == GARBLED)
    assert collect_sorted_rows(malformed_df, "childcompanyname", "match_level") == [
        (None, "UNMATCHED")
    ]
    assert read_output_rows(spark, output, "unreadable_replies", "reply_id") == [(2,)]


def test_only_uncertain_names_are_sent_to_judge(spark, data, judge):
    resolved_df = resolution.resolve_banded(spark, data, judge=judge)
    prompts = sorted(prompt for call in judge.calls() for prompt in call["prompts"])
    assert [prompt.split("Raw Name: ")[1].split("\n")[0] for prompt in prompts] == [
        GARBLED.upper(),
        NEAR.upper(),
    ]
    assert (GARBLED, "Orbek Optics Holdings") in collect_sorted_rows(
        resolved_df, *resolved_df.columns[2:4]
    )


def test_each_name_is_judged_once_with_configured_batch_size(spark, data, judge):
    config = Config(calls=CallPolicy(parallel=1, batch_size=3))
    judged_df = model_replies.adjudicate_with_hook(spark, data, config, judge)
    assert collect_sorted_rows(judged_df) == collect_sorted_rows(judged_df)
    calls = sorted((len(call["prompts"]), call["max_tokens"]) for call in judge.calls())
    assert calls == [(1, 150), (3, 150)]


def test_failure_on_one_name_does_not_affect_others(spark, data):
    def failing_judge(requests, model):
        if requests["prompt"].str.contains("RAW INPUT: Orbek").any():
            raise ConnectionError("made-up outage")
        return ["fine"] * len(requests)

    judged_df = model_replies.adjudicate_with_hook(
        spark, data, Config(calls=CallPolicy(parallel=1)), failing_judge
    )
    successful_rows = [(name, "fine", False) for name in (NEAR, SURE, UNKNOWN)]
    assert collect_sorted_rows(judged_df) == [(GARBLED, None, True), *successful_rows]


def test_judge_can_be_a_sql_function(spark, data):
    spark.sql(
        "CREATE TEMPORARY FUNCTION ask(model STRING, prompt STRING, options MAP<STRING, STRING>)"
        " RETURN concat_ws(' ', model, options['max_tokens'], options['temperature'])"
    )
    judged_df = model_replies.adjudicate_with_hook(spark, data, judge="ask")
    assert set(collect_sorted_rows(judged_df, "llm_raw")) == {("default 150 0.0",)}


def test_live_resolution_works_with_offline_stubs(spark, data):
    resolved_df = resolution.resolve_with_live_model(spark, data)
    assert dict(
        collect_sorted_rows(resolved_df, "src_company_name_raw", "childcompanyname")
    ) == {
        **dict.fromkeys([SURE, SURE.upper(), NEAR], SURE),
        **dict.fromkeys([UNKNOWN, None], "No Clear Match"),
        GARBLED: "Orbek Optics Holdings",
    }


def test_live_resolution_queries_remote_index(spark, data, output, judge):
    def fake_search_service(texts, k):
        if texts.str.startswith("Orbek").any():
            raise TimeoutError("made-up outage")
        return [[(8, "12345", 0.9), (9, f" {text} Remote ", 0.8)][:k] for text in texts]

    search = remote_search(fake_search_service)
    resolved_df = resolution.resolve_with_live_model(
        spark, data, output, NO_PAUSE_CONFIG, judge, search
    )
    matches = dict(
        collect_sorted_rows(resolved_df, "src_company_name_raw", "childcompanyname")
    )
    assert (matches[UNKNOWN], matches[GARBLED]) == ("Zz Remote", "No Clear Match")
    assert read_output_rows(spark, output, "resolution_report", "failed_calls") == [
        (2,)
    ]


def out_of_order(*_):
    raise ConnectionError("made-up outage")


@pytest.mark.parametrize(
    "hook", [dict(judge=out_of_order), dict(open_search=remote_search(out_of_order))]
)
@pytest.mark.parametrize(
    "job", [resolution.resolve_config_driven, resolution.resolve_banded]
)
def test_nothing_is_published_during_an_outage(spark, data, output, job, hook):
    with pytest.raises(ServiceError, match="failed on"):
        job(spark, data, output, NO_PAUSE_CONFIG, **hook)
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "job", [names.name_registry_basic, totals.entity_payment_totals]
)
def test_two_source_jobs_raise_error_naming_third_source(spark, data, job):
    with pytest.raises(ValueError, match="two sources.*customer_metrics"):
        job(spark, data, resolution.PROFILES_CONFIG)
