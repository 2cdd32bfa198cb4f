import pytest

from fleetscope.reports import assets as A
from tests.oracle import assert_same

QUERIES = [
    ("run_empty_datasets", A.EMPTY_DATASETS_SQL),
    ("run_external_datasets", A.EXTERNAL_DATASETS_SQL),
    ("run_buffered_dataset_sizes", A.BUFFERED_DATASET_SIZES_SQL),
    ("run_warehouse_totals", A.WAREHOUSE_TOTALS_SQL),
    ("run_warehouse_totals_history", A.WAREHOUSE_TOTALS_HISTORY_SQL),
    ("run_search_datasets_by_name", A.SEARCH_DATASETS_BY_NAME_SQL),
    ("run_recently_updated_datasets", A.RECENTLY_UPDATED_DATASETS_SQL),
    ("run_newest_datasets_per_instance", A.NEWEST_DATASETS_PER_INSTANCE_SQL),
    ("run_datasets_by_keywords", A.DATASETS_BY_KEYWORDS_SQL),
    ("run_unowned_datasets", A.UNOWNED_DATASETS_SQL),
    ("run_dataset_card_counts", A.DATASET_CARD_COUNTS_SQL),
    ("run_card_usage", A.CARD_USAGE_SQL),
    ("run_cards_never_viewed", A.CARDS_NEVER_VIEWED_SQL),
    ("run_unmigrated_hosts", A.UNMIGRATED_HOSTS_SQL),
    ("run_quarantine_unusable_rows", A.QUARANTINE_UNUSABLE_ROWS_SQL),
    ("run_instance_asset_summary", A.INSTANCE_ASSET_SUMMARY_SQL),
    ("run_dataset_freshness_by_instance", A.DATASET_FRESHNESS_BY_INSTANCE_SQL),
    ("run_cards_without_active_creator", A.CARDS_WITHOUT_ACTIVE_CREATOR_SQL),
    ("run_unprotected_member_datasets", A.UNPROTECTED_MEMBER_DATASETS_SQL),
    ("run_duplicate_dataset_names", A.DUPLICATE_DATASET_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", QUERIES, ids=[q[0][4:] for q in QUERIES])
def test_matches_sql(spark, medium, job, sql):
    assert assert_same(getattr(A, job)(spark, medium), medium, sql) > 0
