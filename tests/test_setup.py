"""Test configuration, the checkpoint directory, the CLI and physical query plans."""

import json
import re
from types import SimpleNamespace

import pytest

from payeelink import cli
from payeelink.cluster import (
    BROADCAST_BYTES,
    checkpoint,
    checkpoint_with_size,
    get_checkpoint_dir,
)
from payeelink.config import DEFAULT, Bands, Source
from payeelink.plans import catalog, model_replies, names
from payeelink.plans.run import Run
from tests.support import get_physical_plan, create_session, read_output_rows


def test_config_update_overrides_only_specified_settings():
    source = dict(table="a", id_column="b", name_column="c", output_table="d")
    config = DEFAULT.updated({"bands": {"low": 70}, "sources": [source]})
    assert (config.bands, config.sources) == (Bands(low=70), (Source(**source),))
    assert config.scoring == DEFAULT.scoring


@pytest.mark.parametrize(
    "settings, complaint",
    [
        ({"bands": {"lowest": 1}}, "no setting lowest"),
        ({"bands": {"low": 96}}, "above the high limit"),
        ({"rollup": {"parent": 93}}, "parent limit"),
        ({"calls": {"parallel": 0}}, "at least 1"),
        ({"cleaning": {"noise_words": "LLC"}}, "a list of words"),
        ({"search": "fuzzy"}, "choose one of"),
        ({"sources": []}, "at least one source"),
        ({"sources": [vars(DEFAULT.sources[0])] * 2}, "its own table"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(ValueError, match=complaint):
        DEFAULT.updated(settings)


def test_checkpoint_uses_configured_directory(spark):
    assert checkpoint(spark.range(3)).count() == 3
    assert get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_dir(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_size_estimate_includes_nested_strings_and_arrays(spark):
    rows = [("x" * 1000, [1.0] * 100, [("y" * 500,)]), (None, None, None)]
    df = spark.createDataFrame(
        rows, "a string, b array<double>, c array<struct<d:string>>"
    )
    _, size = checkpoint_with_size(df)
    assert size.rows == 2 and 2300 < size.widest_row < size.bytes < 2500
    assert not size.fits_broadcast(
        create_session(spark, {BROADCAST_BYTES.setting: 2300})
    )
    assert checkpoint_with_size(df.limit(0))[1].rows == 0


def test_cleaning_reads_two_columns_and_never_shuffles(spark, odd_data):
    plan = get_physical_plan(names.clean_names_denoised(spark, odd_data))
    assert "ReadSchema: struct<sor_id0:bigint,originator_company_name:string>" in plan
    assert not re.search("Exchange|Python|Arrow", plan)


def test_filters_are_pushed_down_to_scan(spark, odd_data):
    parsed_df = model_replies.parse_tagged_replies(spark, odd_data)
    assert "EqualTo(prompt_style,tagged)" in get_physical_plan(parsed_df)
    assert "EqualTo(status_code,0)" in get_physical_plan(
        catalog.preview_query_rows(spark, odd_data)
    )


def test_merging_hits_adds_no_shuffle(spark, odd_data):
    plan = get_physical_plan(Run(spark, odd_data, DEFAULT).candidates())
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert "Exchange" not in operators[operators.index("MapInArrow") :]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


def test_cli_runs_job_with_config_file(spark, odd_data, tmp_path, capsys):
    (tmp_path / "config.json").write_text(
        json.dumps({"cleaning": {"min_name_length": 2000}})
    )
    options = [
        "--config",
        str(tmp_path / "config.json"),
        "--save-result",
        str(tmp_path),
    ]
    cli.main(["name_registry_denoised", odd_data, *options])
    output_rows = read_output_rows(
        spark, tmp_path, "name_registry_denoised", "name_clean"
    )
    assert output_rows and all(len(name) >= 2000 for (name,) in output_rows)
    assert "name_keyword" in capsys.readouterr().out


def shrugging_judge(requests, model):
    return ["no idea"] * len(requests)


def test_cli_forwards_parameters_and_hooks(spark, odd_data, output):
    cli.main(
        ["preview_query_rows", odd_data, "--set", "rows=3", "--save-result", output]
    )
    assert len(read_output_rows(spark, output, "preview_query_rows")) == 3
    with pytest.raises(SystemExit):
        cli.main(["preview_query_rows", odd_data, "--set", "lines=3"])

    hook = f"judge={__name__}:shrugging_judge"
    cli.main(
        ["adjudicate_with_hook", odd_data, "--hook", hook, "--save-result", output]
    )
    assert set(read_output_rows(spark, output, "adjudicate_with_hook", "llm_raw")) == {
        ("no idea",)
    }


def test_cli_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["final_answers", "anywhere", "--every", "1 minute"])
    assert "final_answers takes no --every" in capsys.readouterr().err
