"""Rating, view and account jobs against their DuckDB statements."""

import pytest

from tests.conftest import assert_same_rows
from vinca.plans import ratings

CASES = [
    (ratings.validate_ratings, ratings.VALIDATE_RATINGS_SQL),
    (ratings.validate_ratings_digits, ratings.VALIDATE_RATINGS_DIGITS_SQL),
    (ratings.resolve_items, ratings.RESOLVE_ITEMS_SQL),
    (ratings.resolve_users, ratings.RESOLVE_USERS_SQL),
    (ratings.current_ratings, ratings.CURRENT_RATINGS_SQL),
    (ratings.known_rating_counts, ratings.KNOWN_RATING_COUNTS_SQL),
    (ratings.cold_start_users, ratings.COLD_START_USERS_SQL),
    (ratings.rating_history, ratings.RATING_HISTORY_SQL),
    (ratings.import_feedback_sheets, ratings.IMPORT_FEEDBACK_SHEETS_SQL),
    (ratings.log_views, ratings.LOG_VIEWS_SQL),
    (ratings.record_ratings, ratings.RECORD_RATINGS_SQL),
    (ratings.register_accounts, ratings.REGISTER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same_rows(job(spark, tables_dir), sql, duck)
