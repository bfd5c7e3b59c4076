"""Tests for the assistant's catalog, SQL tool and answers. All chats and customers are synthetic."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from payeelink.cluster import PARALLEL_STATEMENTS
from payeelink.config import DEFAULT
from payeelink.operators.conversations import WAITING_TEXT
from payeelink.operators.statements import run_statements
from payeelink.plans import assistant, catalog, chats
from payeelink.sources.stored import AppendTable
from payeelink.streaming.messages import stream_chat_answers
from tests.support import (
    at,
    get_file_mtimes,
    collect_sorted_rows,
    create_session,
    sql_rows,
    read_output_rows,
    write_rows,
    write_tables,
)

TABLE = "spark_catalog.data_layer.customer_metrics"

NO_STATEMENT_REPLY = "No statement could be written for this message."

CUSTOMERS = [
    (101, "Ana", "Elmford", 1, 5000.0, date(2026, 3, 20)),
    *[(102, "Ben", "Elmford", 0, 1500.0, date(2025, 12, 15))] * 2,
    *((customer_id, None, " port vale", 0, 10.0) for customer_id in range(200, 212)),
]
DESCRIPTIONS = [
    (
        TABLE,
        "Customers by location.",
        "CHURNED is status_code = 0. ACTIVE is status_code = 1.",
    ),
    (
        "hub.sales.invoices",
        "Invoices and their stage.",
        "OVERDUE rows have stage_id = 2.",
    ),
]


def build_chat_messages(*sessions):
    """Build message rows from sessions, each a list of (question, *executed_statements) turns."""
    rows = []
    for session_id, turns in enumerate(sessions):
        for question, *statements in turns:
            rows.append(
                (len(rows), session_id, at(seconds=len(rows)), "user", question)
            )
            tool_calls = [(None, "run_sql", statement) for statement in statements]
            rows.append(
                (
                    len(rows),
                    session_id,
                    at(seconds=len(rows)),
                    "assistant",
                    None,
                    tool_calls,
                )
            )
    return rows


@pytest.fixture
def tables(tmp_path):
    def write_inputs(*sessions):
        base_tables = dict(customer_metrics=CUSTOMERS, table_descriptions=DESCRIPTIONS)
        return write_tables(
            tmp_path / "data",
            chat_messages=build_chat_messages(*sessions),
            **base_tables,
        )

    return write_inputs


def test_bootstrap_reports_catalog_and_is_idempotent(spark, tables):
    first_run = collect_sorted_rows(catalog.catalog_bootstrap(spark, tables()))
    comments = (
        "Business Logic: 0 = Churned, 1 = Active, 2 = Prospect",
        "Contains core customer profiles, spending habits, and status for churn analysis.",
    )
    assert len(first_run) == 9
    assert (
        "data_layer",
        "customer_metrics",
        "status_code",
        4,
        "int",
        *comments,
        True,
        15,
    ) in first_run
    assert first_run[1][:5] == (
        "ai_metadata",
        "table_descriptions",
        "table_name",
        1,
        "string",
    )
    assert first_run[1][5:] == (None, None, True, 2)
    assert collect_sorted_rows(catalog.catalog_bootstrap(spark, tables())) == first_run


def test_waiting_text_replaces_empty_assistant_message_but_not_empty_tool_result(
    spark, tmp_path
):
    tool_calls = [("c1", "run_sql", "SELECT 1")]
    cases = [
        (("assistant", None, None), WAITING_TEXT),
        (("assistant", "", []), WAITING_TEXT),
        (("tool", "", tool_calls), WAITING_TEXT),
        (("assistant", " ", tool_calls), " "),
        (("tool", "", []), ""),
        (("tool", None, None), None),
    ]
    messages = [
        (2 * turn + offset, 1, at(seconds=turn), *message)
        for turn, (last_message, _) in enumerate(cases)
        for offset, message in enumerate([("user", "Anything new?"), last_message])
    ]
    answers = chats.final_answers(spark, write_tables(tmp_path, chat_messages=messages))
    expected = [(2 * turn, answer) for turn, (_, answer) in enumerate(cases)]
    assert collect_sorted_rows(answers, "message_id", "answer") == expected


def test_preview_limits_rows_and_accepts_custom_query(spark, tables):
    data_dir = tables()
    assert (
        collect_sorted_rows(catalog.preview_query_rows(spark, data_dir), "status_code")
        == [(0,)] * 10
    )
    query = "SELECT customer_id FROM {customer_metrics} ORDER BY 1"
    assert collect_sorted_rows(
        catalog.preview_query_rows(spark, data_dir, query, 2)
    ) == [(101,), (102,)]


def test_replay_runs_only_safe_statements_and_records_errors(
    spark, tables, tmp_path, output
):
    (secret_path := tmp_path / "private.txt").write_text("a made-up secret")
    spark.range(3).write.mode("overwrite").saveAsTable("default.other")
    outcomes = {
        f"SELECT value FROM {TABLE} c, text.`{secret_path}`": ("error", None),
        f"SELECT id FROM {TABLE}, default.other": ("error", None),
        f"SELECT 1 FROM {TABLE} WHERE 2 IN (TABLE default.other)": ("error", None),
        f"SELECT customer_metrics.location, {TABLE}.location FROM {TABLE} LIMIT 2": (
            "rows",
            2,
        ),
        f"SELECT 1 FROM {TABLE} JOIN {TABLE.upper()} b WHERE length('{TABLE}') = 41": (
            "rows",
            10,
        ),
        f"select * from {TABLE}": ("rows", 10),
        f"SELECT customer_id, customer_id FROM {TABLE} WHERE location = 'Elmford'": (
            "rows",
            3,
        ),
        f"SELECT '{{x}} :y ?' FROM {TABLE} WHERE status_code = 9": ("empty", 0),
        f"SELECT missing FROM {TABLE}": ("error", None),
        f"SELECT 1 / status_code FROM {TABLE}": ("error", None),
        f"SELECT 1 FROM {TABLE}; DROP TABLE {TABLE}": ("error", None),
        f"SELECT reflect('java.lang.System', 'nanoTime') FROM {TABLE}": ("error", None),
        f"SELECT TRANSFORM(location) USING 'cat' FROM {TABLE}": ("error", None),
        f"DELETE FROM {TABLE}": ("refused", None),
        f"SELECT * FROM {TABLE} JOIN hub.sales.invoices": ("refused", None),
        "SELECT 1": ("refused", None),
        "": ("refused", None),
    }
    data_dir = tables(
        [("a", *outcomes, None), ("b", *(f"```sql\n{sql}\n```" for sql in outcomes))]
    )
    replayed = chats.replay_logged_sql(spark, data_dir, output)
    assert collect_sorted_rows(replayed) == sorted(
        (sql, 2, *outcome) for sql, outcome in outcomes.items()
    )

    errors = dict(
        read_output_rows(spark, output, "statement_previews", "sql_text", "error")
    )
    assert "UNRESOLVED_COLUMN" in errors[f"SELECT missing FROM {TABLE}"]
    assert "secret" not in str(errors.values())


def test_existing_customer_table_is_not_read_or_modified(spark, tables, tmp_path):
    catalog.catalog_bootstrap(spark, tables())
    rows_before = collect_sorted_rows(spark.table(TABLE))
    other_dir = write_tables(
        tmp_path / "other",
        chat_messages=build_chat_messages(
            [("How many customers?", f"SELECT * FROM {TABLE}")]
        ),
        customer_metrics=CUSTOMERS[:1],
        table_descriptions=DESCRIPTIONS,
    )
    assert collect_sorted_rows(
        chats.replay_logged_sql(spark, other_dir), "preview_rows"
    ) == [(1,)]
    assert collect_sorted_rows(
        assistant.answer_chat_questions(spark, other_dir), "value"
    ) == [(1,)]
    assert collect_sorted_rows(spark.table(TABLE)) == rows_before and len(
        rows_before
    ) == len(CUSTOMERS)


def test_statements_share_single_table_scan(spark):
    scan_count = spark.sparkContext.accumulator(0)
    session = create_session(spark, {PARALLEL_STATEMENTS.setting: 1})
    source_df = session.range(0, 5, 1, 1).mapInArrow(
        lambda batches: scan_count.add(1) or batches, "id long"
    )
    statements = [(f"SELECT id + {i} FROM a.b.c",) for i in range(10)]
    results = run_statements(
        session.createDataFrame(statements, ["sql_text"]), {"a.b.c": lambda: source_df}
    )
    assert (
        set(collect_sorted_rows(results, "outcome")) == {("rows",)}
        and scan_count.value == 1
    )


COUNT_SQL = f"SELECT count(*) FROM {TABLE}"
LOGGED_SESSIONS = [
    [("How many clients have left us?", f"{COUNT_SQL} WHERE status_code = 0")],
    [("How many clients are still with us?", f"{COUNT_SQL} WHERE status_code = 1")],
    [
        (
            "How many bills are running late?",
            "SELECT 1 FROM hub.sales.invoices WHERE stage_id = 2",
        )
    ],
]


def test_routes_paraphrase_to_table_and_rule(spark, tables):
    data_dir = tables(
        *LOGGED_SESSIONS,
        [("Which clients have left?",), ("Late bills, please",), ("Zzz",)],
    )
    routed = assistant.route_questions_by_meaning(spark, data_dir).filter(
        "message_id > 5 AND rank = 1"
    )
    assert collect_sorted_rows(
        routed, "message_id", "table_name", "label", "column_name", "code"
    ) == [
        (6, TABLE, "CHURNED", "status_code", 0),
        (8, "hub.sales.invoices", "OVERDUE", "stage_id", 2),
    ]


def test_templates_answer_counts_and_follow_up_questions(spark, tables):
    questions = [
        ("How many customers in Elmford have left us?",),
        ("How many churned customers are in Port Vale?",),
        ("And how many active customers there?",),
        ("Thanks!",),
    ]
    answers = assistant.answer_chat_questions(
        spark, tables(*LOGGED_SESSIONS, questions)
    ).filter("session_id = 3")
    assert [
        row[1:]
        for row in collect_sorted_rows(answers, "message_id", "outcome", "answer")
    ] == [
        ("rows", "n\n1"),
        ("rows", "n\n12"),
        ("rows", "n\n0"),
        ("not_understood", "No statement could be written for this message."),
    ]


def test_conversation_reuses_saved_router_without_chat_log(spark, tables, output):
    data_dir = tables(*LOGGED_SESSIONS)
    assistant.route_questions_by_meaning(spark, data_dir, output)
    router_mtimes = get_file_mtimes(output)
    write_rows(f"{data_dir}/chat_messages.parquet", "chat_messages", [])

    questions = [
        "How many clients in Elmford have left us?",
        "How many there are still with us?",
    ]
    answers = assistant.answer_chat_questions(
        spark, data_dir, output, conversation=questions
    )
    assert collect_sorted_rows(answers, "message_id", "answer") == [
        (1, "n\n1"),
        (2, "n\n1"),
    ]
    assert router_mtimes.items() <= get_file_mtimes(output).items()


def test_partially_parsed_question_returns_no_value(spark, sample_data):
    counts_sql = """SELECT count(*), count(*) FILTER (status_code = 0), mode(location)
                FROM (SELECT DISTINCT * FROM customer_metrics)"""
    ((total_count, churned_count, top_location),) = sql_rows(counts_sql, sample_data)
    expected = {
        "How many active customers live there?": None,
        "How many customers in Nowhereton have stopped using our service?": 0,
        "How many churned customers are in Upper Nowhereton?": 0,
        "How many customers are there?": total_count,
        "How many customers have left us?": churned_count,
        "How many customers are not churned?": None,
        "How many customers haven't left us?": None,
        "How many customers are churned or active?": None,
        "How many customers spent more than 5000?": None,
        "How many customers churned in March?": None,
        "How many customers are not in Nowhereton?": None,
        f"How many customers are in {top_location} or Nowhereton?": None,
        f"How many customers in {top_location} have stopped using our service?": None,
        "How many customers with spend above 5 and with spend above 900?": None,
        "Show the top 3 customers with the highest spend": None,
    }
    answers = assistant.answer_chat_questions(
        spark, sample_data, conversation=list(expected)
    )
    actual = collect_sorted_rows(answers, "question", "value", "outcome")
    assert {question: value for question, value, _ in actual} == expected
    assert all(
        outcome == "not_understood" for _, value, outcome in actual if value is None
    )


def test_question_without_matching_rule_has_null_label(spark, tables):
    questions = [
        "How many clients are there?",
        "Clients not churned",
        "Which clients have us?",
    ]
    routed = assistant.route_questions_by_meaning(
        spark, tables(*LOGGED_SESSIONS, list(zip(questions))), k=1
    )
    assert (
        collect_sorted_rows(routed.filter("message_id > 5"), "table_name", "label")
        == [(TABLE, None)] * 3
    )


def test_embedder_routes_paraphrase_missing_from_chat_log(spark, tables):
    def fake_embedder(texts):
        synonym_patterns = [
            "customer|patron",
            "churned|quit",
            "active|loyal",
            "invoice|bill",
            "overdue|late",
        ]
        return list(
            zip(
                *(
                    texts.str.lower().str.count(pattern).astype(float)
                    for pattern in synonym_patterns
                )
            )
        )

    data_dir = tables([("Which patrons quit?",), ("All patrons",), ("Bills",)])
    config = DEFAULT.updated({"dimensions": 5})
    routed = assistant.route_questions_by_meaning(
        spark, data_dir, None, config, fake_embedder, k=1
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(routed, "message_id", "table_name", "label")
    ] == [
        (TABLE, "CHURNED"),
        (TABLE, None),
        ("hub.sales.invoices", None),
    ]


def test_queries_any_described_table_without_fallback_for_missing_table(
    spark, tmp_path
):
    spark.sql("CREATE SCHEMA IF NOT EXISTS treasury")
    fees = [(1, "Ana", 50.0), (1, "Ana", 1500.5), (1, "Ben", 2000.0), (2, "Ben", 7.0)]
    fees_df = spark.createDataFrame(
        fees, "stage_id int, owner_id string, net_amount double"
    )
    fees_df.write.saveAsTable("treasury.fees")
    fees_description = (
        "spark_catalog.treasury.fees",
        "Treasury fees.",
        "OPEN fees have stage_id = 1.",
    )
    expected = {
        "What is the total net amount of fees that are open?": "total\n3550.5",
        "Show net amount of fees by owner.": "owner_id | total\nBen | 2007.0\nAna | 1550.5",
        "How many fees with a net amount above 1,500.25?": "n\n2",
        "Of all customers, show the one with the highest spend": (
            "customer_id | customer_name | location | status_code | total_spend | last_login_date\n"
            "101 | Ana | Elmford | 1 | 5000.0 | 2026-03-20"
        ),
        "How many sales invoices are from customers?": NO_STATEMENT_REPLY,
        "How many sales invoices are there by location?": (
            "SQL Execution Error: [TABLE_OR_VIEW_NOT_FOUND] hub.sales.invoices"
        ),
    }
    data_dir = write_tables(
        tmp_path,
        chat_messages=build_chat_messages(*([(question,)] for question in expected)),
        customer_metrics=CUSTOMERS,
        table_descriptions=[*DESCRIPTIONS, fees_description],
    )
    answers = assistant.answer_chat_questions(spark, data_dir)
    assert dict(collect_sorted_rows(answers, "question", "answer")) == expected


def test_model_receives_history_and_retries_after_sql_error(spark, tables):
    def fake_model(requests):
        def generate_sql(prompt):
            if "TABLE_OR_VIEW_NOT_FOUND" not in prompt:
                return "SELECT * FROM customers"
            return (
                f"```sql\nSELECT max({prompt.count('Remember me')}) n FROM {TABLE}\n```"
            )

        return requests["prompt"].map(generate_sql)

    data_dir = tables([("Remember me",), ("Customers?",)])
    answers = assistant.answer_chat_questions(spark, data_dir, model=fake_model).filter(
        "message_id = 2"
    )
    assert collect_sorted_rows(answers, "attempts", "outcome", "answer") == [
        (2, "rows", "n\n1")
    ]


def test_conversation_prompt_includes_previous_answers(spark, tables):
    def fake_model(requests):
        answer_counts = requests["prompt"].str.count(r"seen\\n\d")
        return [f"SELECT max({count}) seen FROM {TABLE}" for count in answer_counts]

    answers = assistant.answer_chat_questions(
        spark, tables(), model=fake_model, conversation=["?"] * 3
    )
    assert collect_sorted_rows(answers, "turn", "value") == [(1, 0), (2, 1), (3, 2)]


def test_chat_stream_handles_late_messages_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    base_tables = dict(customer_metrics=CUSTOMERS, table_descriptions=DESCRIPTIONS)
    base_tables["catalog_rows"] = [
        (row_id, "hub.sales.invoices", None, row_id % 3) for row_id in range(9)
    ]
    for table, rows in base_tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)

    def ingest_messages(file_name, *messages):
        rows = [
            (message_id, message_id // 10, at(seconds=message_id), "user", text)
            for message_id, text in messages
        ]
        write_rows(
            data_dir / "chat_messages.parquet" / file_name, "chat_messages", rows
        )
        return stream_chat_answers(spark, str(data_dir), output_dir, embedder=None)

    def fail_on_answers_write(table, batch, number=None):
        if table.path.startswith(f"{output_dir}/chat_answers/answers"):
            raise RuntimeError("made-up crash")
        original_add(table, batch, number)

    elmford_question = "How many customers in Elmford?"
    follow_up = "How many churned customers there?"
    ingest_messages(
        "first",
        (10, elmford_question),
        (12, follow_up),
        (20, "How many overdue invoices?"),
        (22, elmford_question),
    )
    original_add = AppendTable.add
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(AppendTable, "add", fail_on_answers_write)
        ingest_messages(
            "late",
            (11, "How many customers in Port Vale?"),
            (21, "Quit"),
            (10, elmford_question),
        )
    answers = stream_chat_answers(spark, str(data_dir), output_dir, embedder=None)
    assert collect_sorted_rows(
        answers, "message_id", "turn", "value", "previous_answer"
    ) == [
        (10, 1, 2, None),
        (11, 2, 12, "n\n2"),
        (12, 3, 12, "n\n12"),
        (20, 1, 3, None),
    ]
