"""Tests that sharing attendance aggregates across a report pack does not change report results."""

import pytest
from ciranda.reports.attendance import count_monthly_sessions, with_shared_attendance
from ciranda.sources.extracts import open_tables
from tests.support.comparing import index_by_key
from tests.support.one_centre import fill_one_centre

pytestmark = pytest.mark.side_by_side


def test_shared_session_counts_are_reused_only_for_matching_month(spark, extracts):
    tables = with_shared_attendance(
        open_tables(spark, fill_one_centre(extracts).write()), "2025-04"
    )
    assert count_monthly_sessions(tables, "2025-04").isEmpty()
    assert index_by_key(
        count_monthly_sessions(tables, "2025-03"), "fk_matricula", "total_aulas"
    ) == {1: 2, 2: 1, 3: 1, 4: 1}
