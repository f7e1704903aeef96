"""DataFrame-to-DataFrame operators, usable with ``DataFrame.transform``."""

from linetally.operators.aggregate import (
    count_and_total,
    exact_quantiles,
    expand_counts,
    group_sorted_values,
    join_totals,
    sum_by_key,
    value_summary,
)
from linetally.operators.coverage import greedy_cover
from linetally.operators.graph import connected_components
from linetally.operators.history import kv_get_as_of, kv_value_history
from linetally.operators.keyed import (
    changed_keys,
    conflicting_writes,
    distinct_writes,
    kv_get,
    kv_put,
    latest_per_key,
    latest_writes,
    lookup_hits,
    stale_writes,
    write_counts,
)
from linetally.operators.lines import distinct_lines, file_coverage, line_replays
from linetally.operators.ordering import (
    sort_by_metric_desc,
    top_n_with_ties,
    with_position,
)
from linetally.operators.records import (
    article_user_pairs,
    article_users,
    bad_cost_lines,
    list_size,
    parse_cost_lines,
    scan_id_lists,
    scan_key_amounts,
    strict_costs,
    valid_costs,
    with_members,
)
from linetally.operators.recommend import recommend_by_walks
from linetally.operators.running import with_number, with_running
from linetally.operators.similarity import similar_sets
from linetally.operators.sketches import approx_distinct, approx_distinct_by, approx_quantiles_by, frequent_items
from linetally.operators.tokenize import tokenize_with_position, tokenize_words, word_count, word_file_frequency, word_positions

__all__ = [
    "approx_distinct",
    "approx_distinct_by",
    "approx_quantiles_by",
    "article_user_pairs",
    "article_users",
    "bad_cost_lines",
    "changed_keys",
    "conflicting_writes",
    "connected_components",
    "count_and_total",
    "distinct_lines",
    "distinct_writes",
    "exact_quantiles",
    "expand_counts",
    "file_coverage",
    "frequent_items",
    "greedy_cover",
    "group_sorted_values",
    "join_totals",
    "kv_get",
    "kv_get_as_of",
    "kv_put",
    "kv_value_history",
    "latest_per_key",
    "latest_writes",
    "line_replays",
    "list_size",
    "lookup_hits",
    "parse_cost_lines",
    "recommend_by_walks",
    "scan_id_lists",
    "scan_key_amounts",
    "similar_sets",
    "sort_by_metric_desc",
    "stale_writes",
    "strict_costs",
    "sum_by_key",
    "tokenize_with_position",
    "tokenize_words",
    "top_n_with_ties",
    "valid_costs",
    "value_summary",
    "with_members",
    "with_number",
    "with_position",
    "with_running",
    "word_count",
    "word_file_frequency",
    "word_positions",
    "write_counts",
]
