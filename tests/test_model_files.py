"""Test prompt export and reply file ingestion for batch inference. Replies are synthetic."""

import json
from pathlib import Path

from payeelink.config import BANDED_FORMAT, DEFAULT, TAGGED_FORMAT
from payeelink.plans import model_replies, model_replies_sql, searches_sql
from payeelink.sources.model_files import ReplyStore
from tests.support import collect_sorted_rows, sql_rows


def parse_prompt_candidates(prompt, prefix):
    return json.JSONDecoder().raw_decode(prompt.split(prefix, 1)[1])[0]


def test_review_prompts_contain_uncertain_names_and_their_candidates(spark, odd_data):
    bands = sql_rows(searches_sql.BANDS, odd_data)
    expected = {
        name: (candidates, score)
        for name, candidates, score, band in bands
        if band == "review"
    }
    rendered = model_replies.render_review_prompts(spark, odd_data).collect()
    assert expected and len(rendered) == len(expected)
    for name, score, prompt, *options in rendered:
        assert (
            parse_prompt_candidates(prompt, f"Raw Name: {name}\nCandidates: "),
            score,
        ) == expected[name]
        assert "'Invalid'" in prompt and prompt.endswith(BANDED_FORMAT)
        assert options == [80, 0]


def test_exports_only_pending_requests_and_overwrites_on_rerun(spark, odd_data, output):
    model_replies.export_model_requests(spark, odd_data, output)
    config = DEFAULT.updated(
        {"tagged_model": {"opening": "Who is this? ", "max_tokens": 9}}
    )
    requests = model_replies.export_model_requests(
        spark, odd_data, output, config
    ).collect()

    status = {
        row[0]: row[1] for row in sql_rows(model_replies_sql.REPLY_STATUS, odd_data)
    }
    candidates = {row[0]: row[2] for row in sql_rows(searches_sql.CANDIDATES, odd_data)}
    assert len(requests) == len(candidates)
    for name, prompt, max_tokens, _, pending in requests:
        assert (
            parse_prompt_candidates(
                prompt, f"Who is this? RAW INPUT: {name}\nCANDIDATES: "
            )
            == candidates[name]
        )
        assert prompt.endswith(TAGGED_FORMAT)
        assert (max_tokens, pending) == (9, status[name] != "answered")

    files = Path(output, "model_requests").glob("*.json")
    records = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    exported = sorted((record["name_clean"], record["prompt"]) for record in records)
    assert exported == sorted(
        (row.name_clean, row.prompt) for row in requests if row.pending
    )


def test_ingestion_quarantines_malformed_lines_and_is_idempotent(
    spark, tmp_path, output
):
    def make_reply_line(reply_id, text, second):
        timestamp = f"2026-01-01T00:00:0{second}.000001Z"
        reply = dict(
            reply_id=reply_id,
            prompt_style="tagged",
            name_key=" Velmo",
            replied_at=timestamp,
        )
        return json.dumps(reply | {"llm_raw": text})

    latest_text = ' "Straße"\r\n\N{LINE SEPARATOR} '
    malformed_lines = [
        make_reply_line(4, "cut off", 9)[:-1],
        "not JSON",
        '{"reply_id": 5}',
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        "\n".join([make_reply_line(2, latest_text, 2), "", *malformed_lines])
    )
    (tmp_path / "in/b.json").write_text(
        "\n".join([make_reply_line(3, "old", 1), make_reply_line(6, None, 8)] * 2)
    )

    for _ in range(2):
        stored_df = model_replies.ingest_reply_files(
            spark, str(tmp_path / "in"), output
        )
        assert collect_sorted_rows(stored_df.drop("replied_at")) == [
            ("tagged", " Velmo", 2, latest_text, 2)
        ]
        assert stored_df.first().replied_at.microsecond == 1
        assert collect_sorted_rows(
            ReplyStore(spark, output).quarantine.read()
        ) == sorted(zip(malformed_lines))
