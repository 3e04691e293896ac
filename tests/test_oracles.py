"""Jobs compared with DuckDB statements that state what they return."""

import pytest

from folio.plans import films, library, snapshot, stored, wide_lines
from tests.oracle import assert_same, duck

CASES = {
    "latest_state_readings": (snapshot.latest_state_readings, snapshot.LATEST_READINGS_SQL),
    "current_snapshot": (snapshot.current_snapshot, snapshot.CURRENT_SNAPSHOT_SQL),
    "profile_columns": (snapshot.profile_columns, snapshot.PROFILE_COLUMNS_SQL),
    "extreme_holders": (snapshot.extreme_holders, snapshot.EXTREME_HOLDERS_SQL),
    "filter_quality": (snapshot.filter_quality, snapshot.FILTER_QUALITY_SQL),
    "risk_ratio": (snapshot.risk_ratio, snapshot.RISK_RATIO_SQL),
    "lowest_risk_region": (snapshot.lowest_risk_region, snapshot.LOWEST_RISK_REGION_SQL),
    "snapshot_report": (snapshot.snapshot_report, snapshot.SNAPSHOT_REPORT_SQL),
    "state_snapshot_report": (snapshot.state_snapshot_report, snapshot.STATE_SNAPSHOT_REPORT_SQL),
    "daily_snapshot_profile": (snapshot.daily_snapshot_profile, snapshot.DAILY_SNAPSHOT_PROFILE_SQL),
    "write_csv": (snapshot.write_csv, snapshot.WRITE_CSV_SQL),
    "region_daily_increase": (snapshot.region_daily_increase, snapshot.REGION_DAILY_INCREASE_SQL),
    "daily_totals": (snapshot.daily_totals, snapshot.DAILY_TOTALS_SQL),
    "reading_revisions": (snapshot.reading_revisions, snapshot.READING_REVISIONS_SQL),
    "genre_report": (films.genre_report, films.GENRE_REPORT_SQL),
    "clean_ratings": (films.clean_ratings, films.CLEAN_RATINGS_SQL),
    "user_ratings": (films.user_ratings, films.USER_RATINGS_SQL),
    "ratings_for_items": (films.ratings_for_items, films.RATINGS_FOR_ITEMS_SQL),
    "other_users": (films.other_users, films.OTHER_USERS_SQL),
    "co_ratings": (films.co_ratings, films.CO_RATINGS_SQL),
    "common_items": (films.common_items, films.COMMON_ITEMS_SQL),
    "exclusive_items": (films.exclusive_items, films.EXCLUSIVE_ITEMS_SQL),
    "user_similarity": (films.user_similarity, films.USER_SIMILARITY_SQL),
    "best_match": (films.best_match, films.BEST_MATCH_SQL),
    "unseen_items": (films.unseen_items, films.UNSEEN_ITEMS_SQL),
    "recommend": (films.recommend, films.RECOMMEND_SQL),
    "catalog_latest": (films.catalog_latest, films.CATALOG_LATEST_SQL),
    "enrich_recommendations": (films.enrich_recommendations, films.ENRICH_RECOMMENDATIONS_SQL),
    "film_recommendation_report": (films.film_recommendation_report, films.FILM_RECOMMENDATION_REPORT_SQL),
    "recommend_for_target": (films.recommend_for_target, films.RECOMMEND_FOR_TARGET_SQL),
    "recommend_active_users": (films.recommend_active_users, films.RECOMMEND_ACTIVE_USERS_SQL),
    "title_cooccurrence": (films.title_cooccurrence, films.TITLE_COOCCURRENCE_SQL),
    "title_popularity": (films.title_popularity, films.TITLE_POPULARITY_SQL),
    "user_activity_profile": (films.user_activity_profile, films.USER_ACTIVITY_PROFILE_SQL),
    "crawl_latest_pages": (library.crawl_latest_pages, library.CRAWL_LATEST_PAGES_SQL),
    "crawl_fetch_quarantine": (library.crawl_fetch_quarantine, library.CRAWL_FETCH_QUARANTINE_SQL),
    "noun_lexicon": (library.noun_lexicon, library.NOUN_LEXICON_SQL),
    "scan_text_corpus": (stored.scan_text_corpus, stored.SCAN_TEXT_CORPUS_SQL),
    "skip_header_lines": (stored.skip_header_lines, stored.SKIP_HEADER_LINES_SQL),
    "tokenize": (stored.tokenize, stored.TOKENIZE_SQL),
    "drop_tokens_containing": (stored.drop_tokens_containing, stored.DROP_TOKENS_CONTAINING_SQL),
    "doc_word_count": (stored.doc_word_count, stored.DOC_WORD_COUNT_SQL),
    "scan_paged_documents": (stored.scan_paged_documents, stored.SCAN_PAGED_DOCUMENTS_SQL),
    "scan_ragged_csv": (wide_lines.scan_ragged_csv, wide_lines.SCAN_RAGGED_CSV_SQL),
    "rating_line_validation": (wide_lines.rating_line_validation, wide_lines.RATING_LINE_VALIDATION_SQL),
    "unpivot_pairs": (wide_lines.unpivot_pairs, wide_lines.UNPIVOT_PAIRS_SQL),
    "wide_ratings_conversion": (wide_lines.wide_ratings_conversion, wide_lines.WIDE_RATINGS_CONVERSION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)
