"""Every job with reference SQL gives the same rows as DuckDB on that SQL."""

import pytest

from compare import assert_same_rows, duck
from sieve.plans import erasure, labels, labels_sql, posts, posts_sql, sms, sms_sql, text

CASES = {
    "parse_messages": (sms.parse_messages, sms_sql.PARSE_MESSAGES_SQL),
    "fingerprint_messages": (sms.fingerprint_messages, sms_sql.FINGERPRINT_MESSAGES_SQL),
    "derive_file_no": (sms.derive_file_no, sms_sql.DERIVE_FILE_NO_SQL),
    "format_event_time": (sms.format_event_time, sms_sql.FORMAT_EVENT_TIME_SQL),
    "malformed_lines": (sms.malformed_lines, sms_sql.MALFORMED_LINES_SQL),
    "dedup_first_seen": (sms.dedup_first_seen, sms_sql.DEDUP_FIRST_SEEN_SQL),
    "dedup_with_ttl": (sms.dedup_with_ttl, sms_sql.DEDUP_WITH_TTL_SQL),
    "unseen_messages": (sms.unseen_messages, sms_sql.UNSEEN_MESSAGES_SQL),
    "classify": (sms.classify, sms_sql.CLASSIFIED_LINES_SQL),
    "sms_dedup_batch": (sms.sms_dedup_batch, sms_sql.CLASSIFIED_LINES_SQL),
    "incremental_sms_load": (sms.incremental_sms_load, sms_sql.WRITE_MESSAGES_SQL),
    "ledger_compaction": (sms.ledger_compaction, sms_sql.LEDGER_COMPACTION_SQL),
    "withdraw_deliveries": (sms.withdraw_deliveries, sms_sql.WITHDRAW_DELIVERIES_SQL),
    "create_time_quality": (sms.create_time_quality, sms_sql.CREATE_TIME_QUALITY_SQL),
    "duplicate_report": (sms.duplicate_report, sms_sql.DUPLICATE_REPORT_SQL),
    "file_ingest_audit": (sms.file_ingest_audit, sms_sql.FILE_INGEST_AUDIT_SQL),
    "daily_dedup_summary": (sms.daily_dedup_summary, sms_sql.DAILY_DEDUP_SUMMARY_SQL),
    "sender_daily_volume": (sms.sender_daily_volume, sms_sql.SENDER_DAILY_VOLUME_SQL),
    "message_partition_counts": (sms.message_partition_counts, sms_sql.MESSAGE_PARTITION_COUNTS_SQL),
    "phone_accepted_counts": (sms.phone_accepted_counts, sms_sql.PHONE_ACCEPTED_COUNTS_SQL),
    "write_messages": (sms.write_messages, sms_sql.WRITE_MESSAGES_SQL),
    "resent_files": (sms.resent_files, sms_sql.RESENT_FILES_SQL),
    "identical_files": (sms.identical_files, sms_sql.IDENTICAL_FILES_SQL),
    "message_templates": (sms.message_templates, sms_sql.MESSAGE_TEMPLATES_SQL),
    "label_phones_from_messages": (labels.label_phones_from_messages, sms_sql.LABEL_PHONES_SQL),
    "label_changes": (labels.label_changes, labels_sql.LABEL_CHANGES_SQL),
    "entity_search_index": (labels.entity_search_index, labels_sql.ENTITY_SEARCH_INDEX_SQL),
    "app_audience_overlap": (sms.app_audience_overlap, sms_sql.APP_AUDIENCE_OVERLAP_SQL),
    "phone_message_peaks": (sms.phone_message_peaks, sms_sql.PHONE_MESSAGE_PEAKS_SQL),
    "messages_with_labels": (sms.messages_with_labels, sms_sql.MESSAGES_WITH_LABELS_SQL),
    "erase_phones": (erasure.erase_phones, sms_sql.ERASE_PHONES_SQL),
    "ledger_expire": (sms.ledger_expire, sms_sql.LEDGER_EXPIRE_SQL),
    "ledger_update": (sms.ledger_update, sms_sql.LEDGER_UPDATE_SQL),
    "scan_cells": (labels.scan_cells, labels_sql.SCAN_CELLS_SQL),
    "get_row_history": (labels.get_row_history, labels_sql.GET_ROW_HISTORY_SQL),
    "get_latest_column": (labels.get_latest_column, labels_sql.GET_LATEST_COLUMN_SQL),
    "select_cell_columns": (labels.select_cell_columns, labels_sql.SELECT_CELL_COLUMNS_SQL),
    "scan_row_range": (labels.scan_row_range, labels_sql.SCAN_ROW_RANGE_SQL),
    "scan_at_version": (labels.scan_at_version, labels_sql.SCAN_AT_VERSION_SQL),
    "scan_version_range": (labels.scan_version_range, labels_sql.SCAN_VERSION_RANGE_SQL),
    "cells_to_entities": (labels.cells_to_entities, labels_sql.CELLS_TO_ENTITIES_SQL),
    "keys_exist": (labels.keys_exist, labels_sql.KEYS_EXIST_SQL),
    "multi_get": (labels.multi_get, labels_sql.MULTI_GET_SQL),
    "search_entities": (labels.search_entities, labels_sql.SEARCH_ENTITIES_SQL),
    "page_by_key": (labels.page_by_key, labels_sql.PAGE_BY_KEY_SQL),
    "page_search_hits": (labels.page_search_hits, labels_sql.PAGE_SEARCH_HITS_SQL),
    "term_counts": (labels.term_counts, labels_sql.TERM_COUNTS_SQL),
    "latest_labels": (labels.latest_labels, labels_sql.LATEST_LABELS_SQL),
    "pairs_to_cells": (labels.pairs_to_cells, labels_sql.PAIRS_TO_CELLS_SQL),
    "entities_to_cells": (labels.entities_to_cells, labels_sql.ENTITIES_TO_CELLS_SQL),
    "delete_version": (labels.delete_version, labels_sql.DELETE_VERSION_SQL),
    "upsert_cells": (labels.upsert_cells, labels_sql.UPSERT_CELLS_SQL),
    "table_to_cells": (labels.table_to_cells, labels_sql.TABLE_TO_CELLS_SQL),
    "profile_label_sync": (labels.profile_label_sync, labels_sql.PROFILE_LABEL_SYNC_SQL),
    "label_to_cells": (labels.label_to_cells, labels_sql.LABEL_TO_CELLS_SQL),
    "sets_to_cells": (labels.sets_to_cells, labels_sql.SETS_TO_CELLS_SQL),
    "rewrite_family": (labels.rewrite_family, labels_sql.REWRITE_FAMILY_SQL),
    "expire_cells": (labels.expire_cells, labels_sql.EXPIRE_CELLS_SQL),
    "retain_versions": (labels.retain_versions, labels_sql.RETAIN_VERSIONS_SQL),
    "compact_label_store": (labels.compact_label_store, labels_sql.COMPACT_LABEL_STORE_SQL),
    "extract_hashtags": (posts.extract_hashtags, posts_sql.EXTRACT_HASHTAGS_SQL),
    "hashtag_counts": (posts.hashtag_counts, posts_sql.HASHTAG_COUNTS_SQL),
    "top_hashtags": (posts.top_hashtags, posts_sql.TOP_HASHTAGS_SQL),
    "hashtag_index": (posts.hashtag_index, posts_sql.HASHTAG_INDEX_SQL),
    "extract_mentions": (posts.extract_mentions, posts_sql.EXTRACT_MENTIONS_SQL),
    "mention_counts": (posts.mention_counts, posts_sql.MENTION_COUNTS_SQL),
    "top_mentions": (posts.top_mentions, posts_sql.TOP_MENTIONS_SQL),
    "posts_by_user": (posts.posts_by_user, posts_sql.POSTS_BY_USER_SQL),
    "post_counts": (posts.post_counts, posts_sql.POST_COUNTS_SQL),
    "most_active_user": (posts.most_active_user, posts_sql.MOST_ACTIVE_USER_SQL),
    "users_in_place": (posts.users_in_place, posts_sql.USERS_IN_PLACE_SQL),
    "read_json_posts": (posts.read_json_posts, posts_sql.READ_JSON_POSTS_SQL),
    "word_count": (text.word_count, posts_sql.WORD_COUNT_SQL),
    "scan_table": (text.scan_table, posts_sql.SCAN_TABLE_SQL),
    "count_rows": (text.count_rows, posts_sql.COUNT_ROWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    job, sql = CASES[name]
    assert_same_rows(job(spark, data), duck(data), sql)
