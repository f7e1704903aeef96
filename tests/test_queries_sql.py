"""Every query with a DuckDB statement returns the statement's rows over the same Parquet tables."""

import pytest

from compare import assert_matches_sql, scale_dir
from linetally.plans import articles, audit, costs, keyvalue, streams, words

CASES = [
    (words.word_count_job, words.WORD_COUNT_JOB_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.word_count_exactly_once, words.WORD_COUNT_EXACTLY_ONCE_SQL),
    (words.word_count_per_file, words.WORD_COUNT_PER_FILE_SQL),
    (words.word_files, words.WORD_FILE_FREQUENCY_SQL),
    (words.daily_word_count, words.DAILY_WORD_COUNT_SQL),
    (words.top_words_with_ties, words.TOP_WORDS_WITH_TIES_SQL),
    (words.daily_top_words_with_ties, words.DAILY_TOP_WORDS_WITH_TIES_SQL),
    (words.word_frequency_ranking, words.WORD_FREQUENCY_RANKING_SQL),
    (words.text_line_replays, words.TEXT_LINE_REPLAYS_SQL),
    (words.sort_words, words.SORT_WORDS_SQL),
    (words.corpus_tokens, words.TOKENS_ONLY_SQL),
    (articles.parse_article_lines, articles.PARSE_ARTICLE_LINES_SQL),
    (articles.article_user_counts, articles.ARTICLE_USER_COUNTS_SQL),
    (articles.article_ranking, articles.ARTICLE_RANKING_SQL),
    (articles.top_articles_job, articles.TOP_ARTICLES_JOB_SQL),
    (articles.top_articles_large_n, articles.TOP_ARTICLES_LARGE_N_SQL),
    (articles.top_articles_per_prefix, articles.TOP_ARTICLES_PER_PREFIX_SQL),
    (articles.article_distinct_users, articles.ARTICLE_DISTINCT_USERS_SQL),
    (articles.user_article_counts, articles.USER_ARTICLE_COUNTS_SQL),
    (articles.top_users_with_ties, articles.TOP_USERS_WITH_TIES_SQL),
    (articles.user_articles_index, articles.USER_ARTICLES_INDEX_SQL),
    (articles.article_user_pairs, articles.ARTICLE_USER_PAIRS_SQL),
    (articles.payload_export_overwrite, articles.PAYLOAD_EXPORT_OVERWRITE_SQL),
    (articles.top_n_with_ties_query, articles.TOP_N_WITH_TIES_SQL),
    (costs.cost_lines_quarantine, costs.COST_LINES_QUARANTINE_SQL),
    (costs.sorted_costs_with_quarantine, costs.SORTED_COSTS_SQL),
    (costs.account_cost_totals, costs.ACCOUNT_COST_TOTALS_SQL),
    (costs.account_sorted_costs, costs.ACCOUNT_SORTED_COSTS_SQL),
    (costs.account_cost_summary, costs.ACCOUNT_COST_SUMMARY_SQL),
    (costs.account_cost_median, costs.ACCOUNT_COST_MEDIAN_SQL),
    (costs.lowest_costs_per_account, costs.LOWEST_COSTS_PER_ACCOUNT_SQL),
    (costs.top_accounts_by_total_with_ties, costs.TOP_ACCOUNTS_BY_TOTAL_WITH_TIES_SQL),
    (costs.daily_account_totals, costs.DAILY_ACCOUNT_TOTALS_SQL),
    (costs.account_cost_totals_exactly_once, costs.ACCOUNT_COST_TOTALS_EXACTLY_ONCE_SQL),
    (costs.cluster_costs_by_account, costs.CLUSTER_COSTS_BY_ACCOUNT_SQL),
    (keyvalue.kv_put_job, keyvalue.KV_PUT_SQL),
    (keyvalue.kv_get_job, keyvalue.KV_GET_SQL),
    (keyvalue.kv_put_then_get, keyvalue.KV_PUT_THEN_GET_SQL),
    (keyvalue.export_kv_text, keyvalue.EXPORT_KV_TEXT_SQL),
    (keyvalue.kv_latest_writes, keyvalue.KV_LATEST_WRITES_SQL),
    (keyvalue.kv_changed_keys, keyvalue.KV_CHANGED_KEYS_SQL),
    (keyvalue.kv_stale_writes, keyvalue.KV_STALE_WRITES_SQL),
    (keyvalue.kv_conflicting_writes, keyvalue.KV_CONFLICTING_WRITES_SQL),
    (keyvalue.kv_hot_keys, keyvalue.KV_HOT_KEYS_SQL),
    (keyvalue.kv_lookup_daily_hits, keyvalue.KV_LOOKUP_DAILY_HITS_SQL),
    (words.word_weights_per_file, words.WORD_WEIGHTS_PER_FILE_SQL),
    (words.word_collocations, words.WORD_COLLOCATIONS_SQL),
    (words.text_search_index, words.TEXT_SEARCH_INDEX_SQL),
    (articles.sort_by_metric_desc_query, articles.SORT_BY_METRIC_DESC_SQL),
    (articles.similar_audiences, articles.SIMILAR_AUDIENCES_SQL),
    (articles.article_audience_changes, articles.ARTICLE_AUDIENCE_CHANGES_SQL),
    (articles.user_retention, articles.USER_RETENTION_SQL),
    (costs.account_running_totals, costs.ACCOUNT_RUNNING_TOTALS_SQL),
    (costs.account_cost_quantiles_exact, costs.ACCOUNT_COST_QUANTILES_EXACT_SQL),
    (costs.unusual_costs, costs.UNUSUAL_COSTS_SQL),
    (keyvalue.kv_get_as_of, keyvalue.KV_GET_AS_OF_SQL),
    (keyvalue.kv_value_history, keyvalue.KV_VALUE_HISTORY_SQL),
    (keyvalue.kv_store_versions, keyvalue.KV_STORE_VERSIONS_SQL),
    (audit.source_file_coverage, audit.SOURCE_FILE_COVERAGE_SQL),
    (streams.streaming_word_count_late_report, streams.LATE_REPORT_SQL),
    (streams.streaming_word_count, words.WORD_COUNT_SQL),
    (streams.streaming_daily_word_count, words.DAILY_WORD_COUNT_SQL),
    (streams.streaming_top_articles, articles.TOP_ARTICLES_JOB_SQL),
    (streams.streaming_cost_ingest, costs.GOOD_RECORDS_SQL),
    (streams.streaming_account_totals, costs.ACCOUNT_COST_TOTALS_SQL),
    (streams.streaming_kv_upsert, keyvalue.KV_PUT_SQL),
    (streams.streaming_kv_get, keyvalue.KV_GET_SQL),
    (streams.incremental_text_load, words.DISTINCT_LINES_SQL),
    (streams.word_totals_merge, words.WORD_COUNT_SQL),
    (streams.streaming_windowed_word_count_with_watermark, streams.WINDOWED_WORD_COUNT_ONE_BATCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_statement(spark, query, sql, scale):
    folder = scale_dir(scale)
    assert_matches_sql(query(spark, folder), folder, sql, digits=9)


@pytest.mark.parametrize("query", [costs.parse_cost_lines, costs.secondary_sort_job])
def test_strict_cost_queries_fail_on_bad_lines(spark, query):
    with pytest.raises(Exception, match="Invalid cost record"):
        query(spark, scale_dir("sf0.01")).count()
