"""Test a task's service calls under transient failures, per-row failures and full outages."""

import pandas as pd
import pytest

from payeelink.config import CallPolicy
from payeelink.operators.model_calls import RetryingCaller

ROWS = pd.DataFrame({"number": range(256)})


@pytest.fixture(autouse=True)
def pauses(monkeypatch):
    delays = []
    monkeypatch.setattr("payeelink.operators.model_calls.sleep", delays.append)
    return delays


def make_fake_service(should_fail):
    """Return a caller for a fake service that doubles numbers, and a list recording its batch sizes."""
    batch_sizes = []

    def double(batch):
        batch_sizes.append(len(batch))
        if should_fail(batch["number"], len(batch_sizes)):
            raise ConnectionError("made-up failure")
        return 2 * batch["number"]

    return RetryingCaller(double, CallPolicy()), batch_sizes


def test_retries_transient_failure_with_backoff(pauses):
    caller, batch_sizes = make_fake_service(lambda numbers, call_count: call_count < 3)
    assert caller.ask(ROWS) == {number: 2 * number for number in range(256)}
    assert (batch_sizes, pauses) == ([256] * 3, [0.5, 1.0])


def test_isolates_permanently_failing_rows():
    caller, _ = make_fake_service(lambda numbers, call_count: (numbers % 3 > 0).any())
    assert caller.ask(ROWS) == {number: 2 * number for number in range(0, 256, 3)}


def test_limits_calls_during_outage_and_detects_recovery():
    is_down = [True]
    caller, batch_sizes = make_fake_service(lambda numbers, call_count: is_down[0])
    assert caller.ask(ROWS) == {} and len(batch_sizes) < 40
    batch_sizes.clear()
    assert caller.ask(ROWS) == {} and batch_sizes == [1, 1, 1]
    is_down[0] = False
    assert len(caller.ask(ROWS)) == 256


def test_treats_response_length_mismatch_as_failure():
    assert RetryingCaller(lambda batch: [], CallPolicy()).ask(ROWS[:2]) == {}
