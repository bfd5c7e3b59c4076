"""Test that steward verdicts override search results and train a scorer. Names are synthetic."""

from payeelink.config import DEFAULT
from payeelink.plans import learned, resolution_sql, stewards, stewards_sql
from payeelink.plans.common_sql import normalized
from payeelink.plans.run import Run
from tests.support import (
    at,
    collect_sorted_rows,
    run_sql,
    read_output_rows,
    write_tables,
)

VELMO = "Velmo Freight Lines"
ORBEK = "Orbek Optics Holdings"


def test_latest_verdict_confirms_or_rejects_match(spark, tmp_path, output):
    names = [VELMO, "V.F.L.", ORBEK]
    data_dir = write_tables(
        tmp_path / "data",
        ach_receipts=[
            (row_id, name, None, None, None, at()) for row_id, name in enumerate(names)
        ],
        entity_master=[(1, VELMO), (2, ORBEK)],
        match_reviews=[
            (1, "vfl", 2, True, at(1)),
            (2, "VFL", 1, True, at(2)),
            (3, ORBEK, 2, True, at(1)),
            (4, ORBEK, 2, False, at(2)),
            (5, ORBEK, 2, None, at(3)),
            (6, VELMO, 2, False, at(1)),
            (7, VELMO, 99, True, at(1)),
        ],
    )
    resolved_df = stewards.resolve_with_steward_verdicts(spark, data_dir, output)
    assert collect_sorted_rows(resolved_df.drop("source", "src_company_name_raw")) == [
        (0, VELMO, "CHILD", "High confidence direct vector match."),
        (1, VELMO, "CHILD", "Confirmed by a data steward."),
        (2, "No Clear Match", "UNMATCHED", "A data steward rejected the match."),
    ]
    assert read_output_rows(spark, output, "resolution_report") == [(2, 0)]


def test_only_review_band_includes_low_scoring_candidates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        ach_receipts=[
            (1, name, None, None, None, at()) for name in (VELMO, VELMO[:-4], "Velmo")
        ],
        entity_master=[
            (1, VELMO),
            (2, "Velmo Dairy Holdings"),
            (3, "Orbek Freight"),
            (4, ORBEK),
        ],
    )
    run = Run(spark, data_dir, DEFAULT)
    banded_df = run.banding_for_review()(run.normalized.names())
    candidates = collect_sorted_rows(banded_df, "band", "hits.childcompanyid")
    assert candidates == [("auto", [1]), ("reject", []), ("review", [1, 3, 2])]


def test_saved_scorer_outperforms_logged_decisions_on_uncertain_holdout_names(
    spark, large_sample_data, output
):
    learned.learn_match_scorer(spark, large_sample_data, output)
    resolved_df = stewards.resolve_with_learned_scorer(
        spark, large_sample_data, model_path=f"{output}/match_scorer"
    )
    predictions = resolved_df.groupBy(*resolved_df.columns[2:]).count().toPandas()
    baseline_sql = f"""
        SELECT src_company_name_raw, b.childcompanyname AS logged_name, count(*) AS count,
               c.childcompanyname AS true_name, reviewed_at
        FROM ({resolution_sql.BANDED_ROWS}) b LEFT JOIN ({stewards_sql.CONFIRMED_ENTITIES}) c
            ON src_company_name_normalized = {normalized("src_company_name_raw")}
        GROUP BY ALL"""
    baseline = run_sql(baseline_sql, large_sample_data).to_pandas()
    merged = predictions.merge(baseline)
    assert len(merged) == len(predictions) == len(baseline)

    is_uncertain = merged["match_explanation"].str.startswith("Learned", na=False)
    confident = merged[~is_uncertain].fillna(
        {"childcompanyname": "", "logged_name": ""}
    )
    assert (confident["childcompanyname"] == confident["logged_name"]).all()

    holdout = merged[is_uncertain & (merged["reviewed_at"] >= learned.TRAINING_END)]
    accuracy, baseline_accuracy = (
        (holdout[column] == holdout["true_name"]).mean()
        for column in ("childcompanyname", "logged_name")
    )
    assert len(holdout) > 100 and accuracy > max(0.8, baseline_accuracy)
