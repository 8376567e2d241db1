"""Tests for download requests, retries and landing extracts, using a fake transport."""

import io
import urllib.error
import urllib.request
from datetime import date

import pytest

from frostline.operators.requests import (
    RetryPolicy,
    expand_by_run_date,
    build_request_manifest,
    get_pending_requests,
)
from tests.support import stations, table

MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY = (
    date(2025, 1, day) for day in range(6, 11)
)


def test_retry_policy_uses_exponential_backoff():
    assert RetryPolicy().waits == [0, 2, 4]
    assert RetryPolicy(max_attempts=1).waits == [0]
