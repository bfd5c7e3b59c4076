"""CLI tests for the corpus jobs. The crawl is synthetic, with one file deliberately truncated."""

import pytest

from payeelink.llm.__main__ import main
from tests.llm.corpora import generate_text, write_corpus
from tests.llm.test_archives import ONE, TWO
from tests.support import collect_sorted_rows, read_output_rows


def test_help_lists_only_corpus_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "toxicity_scores" in help_text and "resolve_banded" not in help_text


def test_writes_requested_shard_count_to_output_path(spark, tmp_path, output):
    data_dir = write_corpus(
        tmp_path / "data", documents=[(n, generate_text(n, 10)) for n in range(9)]
    )
    main(["shuffled_shards", data_dir, "--output", output, "--set", "shards=3"])
    assert collect_sorted_rows(spark.read.parquet(output).groupBy("shard").count()) == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_converts_crawl_and_reports_corruption(spark, tmp_path, output):
    (tmp_path / "one.arc").write_bytes(ONE[:-5])
    (tmp_path / "two.arc").write_bytes(TWO)
    options = (
        "--output",
        output,
        "--set",
        "salvage=true",
        "--save-result",
        str(tmp_path),
    )
    main(["converted_archives", f"{tmp_path}/*.arc", *options])
    report = read_output_rows(
        spark, tmp_path, "converted_archives", "records", "revisits", "damage"
    )
    assert [(*counts, bool(error)) for *counts, error in report] == [
        (3, 0, True),
        (4, 1, False),
    ]
