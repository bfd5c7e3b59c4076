"""Tests that every job expressible in SQL matches its brute-force DuckDB reference query."""

import pytest

from payeelink.plans import (
    catalog,
    catalog_sql,
    chats,
    chats_sql,
    customers,
    customers_sql,
    learned,
    learned_sql,
    model_replies,
    model_replies_sql,
    names,
    names_sql,
    resolution,
    resolution_sql,
    stewards,
    stewards_sql,
    totals,
    totals_sql,
)
from payeelink.streaming import changes, messages, payments, results_sql
from tests.support import TINY_LIMITS, assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    names.load_sources: names_sql.TAGGED_ROWS,
    names.clean_names_basic: names_sql.NORMALIZED_ROWS,
    names.clean_names_denoised: names_sql.CLEANED_ROWS,
    names.name_registry_basic: names_sql.NORMALIZED_REGISTRY,
    names.name_registry_denoised: names_sql.CLEANED_REGISTRY,
    names.source_quality_profile: names_sql.SOURCE_CHECKS,
    names.noise_word_candidates: names_sql.NOISY_WORDS,
    model_replies.adjudicate_with_hook: model_replies_sql.OFFLINE_REPLIES,
    model_replies.attach_replies: model_replies_sql.REPLY_STATUS,
    model_replies.parse_banded_replies: model_replies_sql.PARSED_BANDED_REPLIES,
    model_replies.parse_tagged_replies: model_replies_sql.PARSED_TAGGED_REPLIES,
    model_replies.reply_grounding_check: model_replies_sql.REPLY_GROUNDING,
    model_replies.conflicting_replies: model_replies_sql.CONFLICTING_ANSWERS,
    resolution.resolve_config_driven: resolution_sql.REPLY_FIRST_ROWS,
    resolution.resolve_config_driven_vectors: resolution_sql.REPLY_FIRST_ROWS_BY_VECTORS,
    resolution.resolve_added_source: resolution_sql.REPLY_FIRST_ROWS_WITH_PROFILES,
    resolution.resolve_banded: resolution_sql.BANDED_ROWS,
    resolution.resolve_banded_strict: resolution_sql.STRICTLY_BANDED_ROWS,
    resolution.resolve_banded_vectors: resolution_sql.BANDED_ROWS_BY_VECTORS,
    resolution.resolve_against_stored_index: resolution_sql.BANDED_ROWS_ON_UPDATED_MASTER,
    resolution.resolve_parent_rollup: resolution_sql.ROLLED_UP_ROWS,
    stewards.resolve_with_steward_verdicts: stewards_sql.OVERRIDDEN_ROWS,
    stewards.resolution_accuracy: stewards_sql.GRADED_VARIANTS,
    totals.entity_payment_totals: totals_sql.ENTITY_TOTALS,
    totals.family_payment_totals: totals_sql.FAMILY_TOTALS,
    totals.churned_customers_still_paying: totals_sql.PAYMENTS_AFTER_LAST_LOGIN,
    customers.decode_customer_status: customers_sql.CUSTOMER_STATUSES,
    customers.churn_by_location: customers_sql.LOCATION_CHURN,
    customers.merge_customer_changes: customers_sql.MERGED_CUSTOMERS,
    customers.customer_snapshot_diff: customers_sql.SNAPSHOT_DIFFERENCES,
    customers.customer_status_history: customers_sql.STATUS_PERIODS,
    catalog.extract_business_rules: catalog_sql.RULES,
    catalog.audit_business_rules: catalog_sql.AUDITED_CODES,
    catalog.rule_counts_by_location: catalog_sql.RULE_COUNTS,
    catalog.answer_count_questions: catalog_sql.COUNT_ANSWERS,
    catalog.route_questions: catalog_sql.ROUTES,
    catalog.sync_description_index: catalog_sql.ROUTES_BEFORE_AND_AFTER,
    chats.truncate_sessions: chats_sql.ACTIVE_MESSAGES,
    chats.final_answers: chats_sql.ANSWERS,
    chats.conversation_context: chats_sql.CONTEXTS,
    chats.strip_sql_fences: chats_sql.STATEMENTS,
    chats.check_sql_table_names: chats_sql.TABLE_REFERENCES,
    chats.audit_assistant_rules: chats_sql.RULE_VIOLATIONS,
    learned.review_precision_recall: learned_sql.PRECISION_AND_RECALL,
    learned.calibrate_match_scores: learned_sql.CALIBRATED_SCORES,
    payments.stream_resolve_payments: resolution_sql.BANDED_ROWS,
    payments.stream_name_registry: results_sql.DATED_REGISTRY,
    payments.stream_daily_bands: results_sql.DAILY_BANDS,
    payments.stream_late_replies: results_sql.UNCERTAIN_NAME_RESOLUTIONS,
    changes.stream_master_changes: results_sql.CURRENT_MASTER,
    changes.stream_customer_status_counts: results_sql.STATUS_COUNTS,
    messages.stream_chat_sessions: results_sql.SESSION_STATES,
    messages.stream_tool_outcomes: results_sql.TOOL_OUTCOMES,
}

# Together, these jobs cover every code path for data too large or too skewed for a single task.
SCALE_TEST_JOBS = (
    resolution.resolve_config_driven,
    resolution.resolve_banded_vectors,
    totals.churned_customers_still_paying,
    customers.customer_status_history,
    chats.audit_assistant_rules,
    messages.stream_tool_outcomes,
)


def job_name(job):
    return job.__name__


class TestOnSampleTables:
    data, settings = "sample_data", {}

    @staticmethod
    def compare(spark, data_dir, job):
        assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)

    @pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=job_name)
    def test_result(self, comparisons, job):
        comparisons[type(self), job].result()


class TestOnOddRowsInAFarTimeZone(TestOnSampleTables):
    data, settings = "odd_data", {"spark.sql.session.timeZone": "Pacific/Kiritimati"}


class TestOnEmptyTables(TestOnSampleTables):
    data = "empty_data"


class TestWithTinySizeLimits(TestOnSampleTables):
    data, settings = "odd_data", TINY_LIMITS

    @pytest.mark.parametrize("job", SCALE_TEST_JOBS, ids=job_name)
    def test_result(self, comparisons, job):
        super().test_result(comparisons, job)
