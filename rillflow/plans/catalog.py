"""Every ready-made job by name, with the reference SQL that states its result where one
exists (DuckDB dialect over the tables as views). Used by the command line and tests."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rillflow.plans import cells, continuous, live, order_events, orders, reports, streams, topics, trades, visits


class Job(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None
    tables: tuple[str, ...]


_C = ("cell_reports",)
_O = ("shop_orders",)
_V = ("page_visits",)
_VL = ("page_visits", "user_locations")
_T = ("topic_messages",)
_E = ("order_events",)
_TR = ("trade_events",)

JOBS: dict[str, Job] = {
    # subscriber location reports
    "dwell_current": Job(cells.dwell_current, cells.DWELL_CURRENT_SQL, _C),
    "dwell_total": Job(cells.dwell_total, cells.DWELL_TOTAL_SQL, _C),
    "visit_number": Job(cells.visit_number, cells.VISIT_NUMBER_SQL, _C),
    "area_switches": Job(cells.area_switches, cells.AREA_SWITCHES_SQL, _C),
    "dwell_compounded": Job(cells.dwell_compounded, cells.DWELL_COMPOUNDED_SQL, _C),
    "subscriber_area_visits": Job(cells.subscriber_area_visits,
                                  cells.SUBSCRIBER_AREA_VISITS_SQL, _C),
    "approx_subscribers_per_lac_hour": Job(cells.approx_subscribers_per_lac_hour, None, _C),
    "report_watermark": Job(cells.report_watermark, cells.REPORT_WATERMARK_SQL, _C),
    "lac_minute_count_drop_late": Job(cells.lac_minute_count_drop_late,
                                      cells.LAC_MINUTE_COUNT_DROP_LATE_SQL, _C),
    "imsi_allowed_lateness_labels": Job(cells.imsi_allowed_lateness_labels,
                                        cells.IMSI_ALLOWED_LATENESS_LABELS_SQL, _C),
    "imsi_cell_count": Job(cells.imsi_cell_count, cells.IMSI_CELL_COUNT_SQL, _C),
    "imsi_every_third_report": Job(cells.imsi_every_third_report,
                                   cells.IMSI_EVERY_THIRD_REPORT_SQL, _C),
    "imsi_pairwise_signal_avg": Job(cells.imsi_pairwise_signal_avg,
                                    cells.IMSI_PAIRWISE_SIGNAL_AVG_SQL, _C),
    "imsi_sessions_fixed_gap": Job(cells.imsi_sessions_fixed_gap,
                                   cells.IMSI_SESSIONS_FIXED_GAP_SQL, _C),
    "imsi_sessions_dynamic_gap": Job(cells.imsi_sessions_dynamic_gap,
                                     cells.IMSI_SESSIONS_DYNAMIC_GAP_SQL, _C),
    "imsi_signal_mean_udaf": Job(cells.imsi_signal_mean_udaf,
                                 cells.IMSI_SIGNAL_MEAN_UDAF_SQL, _C),
    "imsi_window_collect": Job(cells.imsi_window_collect, cells.IMSI_WINDOW_COLLECT_SQL, _C),
    "imsi_window_reduce": Job(cells.imsi_window_reduce, cells.IMSI_WINDOW_REDUCE_SQL, _C),
    "lac_arrival_time_window": Job(cells.lac_arrival_time_window,
                                   cells.LAC_ARRIVAL_TIME_WINDOW_SQL, _C),
    "lac_window_apply": Job(cells.lac_window_apply, cells.LAC_WINDOW_APPLY_SQL, _C),
    "reports_key_by_imsi": Job(cells.reports_key_by_imsi, cells.REPORTS_KEY_BY_IMSI_SQL, _C),
    # marketplace orders
    "buyer_rolling_sum": Job(orders.buyer_rolling_sum, orders.BUYER_ROLLING_SUM_SQL, _O),
    "buyer_rolling_min": Job(orders.buyer_rolling_min, orders.BUYER_ROLLING_MIN_SQL, _O),
    "buyer_rolling_max": Job(orders.buyer_rolling_max, orders.BUYER_ROLLING_MAX_SQL, _O),
    "buyer_rolling_min_by": Job(orders.buyer_rolling_min_by, orders.BUYER_ROLLING_MIN_BY_SQL,
                                _O),
    "buyer_rolling_max_by": Job(orders.buyer_rolling_max_by, orders.BUYER_ROLLING_MAX_BY_SQL,
                                _O),
    "buyer_rolling_avg": Job(orders.buyer_rolling_avg, orders.BUYER_ROLLING_AVG_SQL, _O),
    "buyer_unit_balance": Job(orders.buyer_unit_balance, orders.BUYER_UNIT_BALANCE_SQL, _O),
    "category_rolling_reduce": Job(orders.category_rolling_reduce,
                                   orders.CATEGORY_ROLLING_REDUCE_SQL, _O),
    "shop_integer_avg": Job(orders.shop_integer_avg, orders.SHOP_INTEGER_AVG_SQL, _O),
    "category_top3_shops_by_avg": Job(orders.category_top3_shops_by_avg,
                                      orders.CATEGORY_TOP3_SHOPS_BY_AVG_SQL, _O),
    "category_shop_rank_all": Job(orders.category_shop_rank_all,
                                  orders.CATEGORY_SHOP_RANK_ALL_SQL, _O),
    "category_top3_orders": Job(orders.category_top3_orders, orders.CATEGORY_TOP3_ORDERS_SQL,
                                _O),
    "category_top3_shop_totals": Job(orders.category_top3_shop_totals,
                                     orders.CATEGORY_TOP3_SHOP_TOTALS_SQL, _O),
    "smallest3_orders": Job(orders.smallest3_orders, orders.SMALLEST3_ORDERS_SQL, _O),
    "hourly_category_top3_shops": Job(orders.hourly_category_top3_shops,
                                      orders.HOURLY_CATEGORY_TOP3_SHOPS_SQL, _O),
    "user_amount_5s_window_sql": Job(orders.user_amount_5s_window_sql,
                                     orders.USER_AMOUNT_5S_WINDOW_SQL, _O),
    "user_product_running_sum": Job(orders.user_product_running_sum,
                                    orders.USER_PRODUCT_RUNNING_SUM_SQL, _O),
    "even_amount_side_output": Job(orders.even_amount_side_output,
                                   orders.EVEN_AMOUNT_SIDE_OUTPUT_SQL, _O),
    "amount_iterate_decrement": Job(orders.amount_iterate_decrement,
                                    orders.AMOUNT_ITERATE_DECREMENT_SQL, _O),
    "amount_numeric_functions": Job(orders.amount_numeric_functions,
                                    orders.AMOUNT_NUMERIC_FUNCTIONS_SQL, _O),
    # web visits, locations and profiles
    "visit_count_retract_changelog": Job(visits.visit_count_retract_changelog,
                                         visits.VISIT_COUNT_RETRACT_CHANGELOG_SQL, _V),
    "visit_count_upsert_changelog": Job(visits.visit_count_upsert_changelog,
                                        visits.VISIT_COUNT_UPSERT_CHANGELOG_SQL, _V),
    "retract_table_from_changelog": Job(visits.retract_table_from_changelog,
                                        visits.RETRACT_TABLE_FROM_CHANGELOG_SQL, _V),
    "visit_count_upsert_table": Job(streams.visit_count_upsert_table_stream,
                                    visits.VISIT_COUNT_UPSERT_TABLE_SQL, _V),
    "fewest_visit_users": Job(visits.fewest_visit_users, visits.FEWEST_VISIT_USERS_SQL, _V),
    "url_lateral_split": Job(visits.url_lateral_split, visits.URL_LATERAL_SPLIT_SQL, _V),
    "url_left_lateral_split": Job(visits.url_left_lateral_split,
                                  visits.URL_LEFT_LATERAL_SPLIT_SQL, _V),
    "url_split_udtf": Job(visits.url_split_udtf, visits.URL_SPLIT_UDTF_SQL, _V),
    "url_string_functions": Job(visits.url_string_functions, visits.URL_STRING_FUNCTIONS_SQL,
                                _V),
    "visit_location_interval_join": Job(streams.visit_location_interval_join_stream,
                                        visits.VISIT_LOCATION_INTERVAL_JOIN_SQL, _VL),
    "visit_location_sql_interval_join": Job(visits.visit_location_sql_interval_join,
                                            visits.VISIT_LOCATION_SQL_INTERVAL_JOIN_SQL, _VL),
    "visit_profile_join": Job(visits.visit_profile_join, visits.VISIT_PROFILE_JOIN_SQL,
                              ("page_visits", "user_profiles")),
    "async_profile_enrich": Job(visits.async_profile_enrich, visits.ASYNC_PROFILE_ENRICH_SQL,
                                ("page_visits", "user_profiles")),
    "visit_location_window_join": Job(visits.visit_location_window_join,
                                      visits.VISIT_LOCATION_WINDOW_JOIN_SQL, _VL),
    "visit_location_window_cogroup": Job(visits.visit_location_window_cogroup,
                                         visits.VISIT_LOCATION_WINDOW_COGROUP_SQL, _VL),
    "visit_location_union": Job(visits.visit_location_union, visits.VISIT_LOCATION_UNION_SQL,
                                _VL),
    "visit_location_connect": Job(visits.visit_location_connect, None, _VL),
    "user_row_function_with_setup": Job(visits.user_row_function_with_setup, None, _V),
    # trade events and ticks
    "trade_low_high_alerts": Job(trades.trade_low_high_alerts,
                                 trades.TRADE_LOW_HIGH_ALERTS_SQL, _TR),
    "trade_low_high_within_10s": Job(trades.trade_low_high_within_10s,
                                     trades.TRADE_LOW_HIGH_WITHIN_10S_SQL, _TR),
    "trade_low_then_high_per_account": Job(trades.trade_low_then_high_per_account,
                                           trades.TRADE_LOW_THEN_HIGH_PER_ACCOUNT_SQL, _TR),
    "trade_date_parse": Job(trades.trade_date_parse, trades.TRADE_DATE_PARSE_SQL, _TR),
    "tick_dip_spike_matches": Job(trades.tick_dip_spike_matches,
                                  trades.TICK_DIP_SPIKE_MATCHES_SQL, ("ticks",)),
    "ticker_price_pattern_alerts": Job(trades.ticker_price_pattern_alerts,
                                       trades.TICKER_PRICE_PATTERN_ALERTS_SQL, _T),
    "ticker_table_scan": Job(trades.ticker_table_scan, trades.TICKER_TABLE_SCAN_SQL, _T),
    # order lifecycle events
    "order_activation_timeout": Job(order_events.order_activation_timeout,
                                    order_events.ORDER_ACTIVATION_TIMEOUT_SQL, _E),
    "scheduled_reminder_emit": Job(order_events.scheduled_reminder_emit,
                                   order_events.SCHEDULED_REMINDER_EMIT_SQL, _E),
    "order_time_format": Job(order_events.order_time_format,
                             order_events.ORDER_TIME_FORMAT_SQL, _E),
    # broker topics
    "readings_window_sum_to_topic": Job(topics.readings_window_sum_to_topic,
                                        topics.READINGS_WINDOW_SUM_TO_TOPIC_SQL, _T),
    "readings_window_sum_allowed_lateness": Job(
        topics.readings_window_sum_allowed_lateness,
        topics.READINGS_WINDOW_SUM_ALLOWED_LATENESS_SQL, _T),
    "readings_unkeyed_minute_sum": Job(topics.readings_unkeyed_minute_sum,
                                       topics.READINGS_UNKEYED_MINUTE_SUM_SQL, _T),
    "declared_readings_insert_select": Job(streams.declared_readings_insert_select,
                                           topics.DECLARED_READINGS_INSERT_SELECT_SQL, _T),
    "word_frequency_sum": Job(topics.word_frequency_sum, topics.WORD_FREQUENCY_SUM_SQL, _T),
    "word_frequency_having": Job(topics.word_frequency_having,
                                 topics.WORD_FREQUENCY_HAVING_SQL, _T),
    "word_count_stream_upsert": Job(streams.word_count_stream_upsert,
                                    topics.WORD_COUNT_STREAM_UPSERT_SQL,
                                    _T),
    "word_increment_exactly_once": Job(streams.word_increment_exactly_once_stream,
                                       topics.WORD_INCREMENT_EXACTLY_ONCE_SQL, _T),
    "signal_filter_to_topic": Job(streams.signal_filter_to_topic_stream,
                                  topics.SIGNAL_FILTER_TO_TOPIC_SQL, _T),
    "signal_like_filter_query": Job(topics.signal_like_filter_query,
                                    topics.SIGNAL_LIKE_FILTER_QUERY_SQL, _T),
    "signal_fan_out_two_topics": Job(streams.signal_fan_out_two_topics_stream,
                                     topics.SIGNAL_FAN_OUT_TWO_TOPICS_SQL, _T),
    "keyed_signal_batches": Job(topics.keyed_signal_batches, topics.KEYED_SIGNAL_BATCHES_SQL,
                                _T),
    "signal_cell_sliding_count": Job(topics.signal_cell_sliding_count,
                                     topics.SIGNAL_CELL_SLIDING_COUNT_SQL, _T),
    "signal_topic_ingest": Job(streams.signal_topic_ingest_stream,
                               topics.SIGNAL_TOPIC_INGEST_SQL, _T),
    "message_field_tokens": Job(topics.message_field_tokens, topics.MESSAGE_FIELD_TOKENS_SQL,
                                _T),
    "reading_fields_increment_filter": Job(topics.reading_fields_increment_filter,
                                           topics.READING_FIELDS_INCREMENT_FILTER_SQL, _T),
    # stateful streams
    "streaming_category_avg_top3": Job(streams.streaming_category_avg_top3,
                                       streams.STREAMING_CATEGORY_AVG_TOP3_SQL, _O),
    "keyed_user_process": Job(streams.keyed_user_process, None, _E),
    # side outputs and quarantines
    "lac_minute_dropped_reports": Job(cells.lac_minute_dropped_reports, None, _C),
    "trade_date_quarantine": Job(trades.trade_date_quarantine, None, _TR),
    "readings_quarantine": Job(topics.readings_quarantine, None, _T),
    "category_top3_shops_by_avg_unranked": Job(orders.category_top3_shops_by_avg_unranked,
                                               None, _O),
    # streams that follow event order
    "subscriber_stay_stream": Job(live.subscriber_stay_stream, live.SUBSCRIBER_STAY_SQL, _C),
    "subscriber_sessions_stream": Job(live.subscriber_sessions_stream, cells.IMSI_SESSIONS_FIXED_GAP_SQL, _C),
    "buyer_running_stats_stream": Job(live.buyer_running_stats_stream, live.BUYER_RUNNING_STATS_SQL, _O),
    "account_alerts_stream": Job(live.account_alerts_stream, trades.TRADE_LOW_THEN_HIGH_PER_ACCOUNT_SQL, _TR),
    "ticker_pattern_stream": Job(live.ticker_pattern_stream, trades.TICKER_PATTERN_SQL, _T),
    "visit_count_changes_stream": Job(live.visit_count_changes_stream, visits.VISIT_COUNT_RETRACT_CHANGELOG_SQL, _V),
    "signal_batches_stream": Job(live.signal_batches_stream, topics.SIGNAL_BATCHES_SQL, _T),
    "reminder_timers_stream": Job(live.reminder_timers_stream, live.REMINDER_TIMERS_SQL, _E),
    # presence, lateness and last known places
    "area_hour_presence": Job(cells.area_hour_presence, cells.AREA_HOUR_PRESENCE_SQL, _C),
    "report_lateness_hourly": Job(cells.report_lateness_hourly, cells.REPORT_LATENESS_HOURLY_SQL, _C),
    "visit_last_known_location": Job(visits.visit_last_known_location, visits.VISIT_LAST_KNOWN_LOCATION_SQL, ("page_visits", "user_locations", "user_profiles")),
    "signal_topic_quarantine": Job(topics.signal_topic_quarantine, None, _T),
    # streams that keep windows, counts and clocks
    "readings_stream_window_sums": Job(continuous.readings_stream_window_sums, continuous.READINGS_STREAM_WINDOW_SUMS_SQL, _T),
    "subscriber_window_firings_stream": Job(continuous.subscriber_window_firings_stream,
                                            continuous.SUBSCRIBER_WINDOW_FIRINGS_SQL, _C),
    "smallest_orders_changes_stream": Job(continuous.smallest_orders_changes_stream,
                                          continuous.SMALLEST_ORDERS_CHANGES_SQL, _O),
    "area_upload_batches_stream": Job(continuous.area_upload_batches_stream, None, _C),
    "silent_areas_stream": Job(continuous.silent_areas_stream, continuous.SILENT_AREAS_SQL, _C),
    "subscriber_position_table": Job(continuous.subscriber_position_table, continuous.SUBSCRIBER_POSITION_SQL, _C),
    "price_feeds_compare_stream": Job(continuous.price_feeds_compare_stream, continuous.PRICE_FEEDS_COMPARE_SQL,
                                      ("topic_messages", "ticks")),
    "city_traffic_stream": Job(continuous.city_traffic_stream, continuous.CITY_TRAFFIC_SQL, ("page_visits", "user_profiles")),
    "contact_tracing_stream": Job(continuous.contact_tracing_stream, continuous.CONTACT_TRACING_SQL, _C),
    # summaries for planning, shops, charts and operations
    "area_flow_daily": Job(reports.area_flow_daily, reports.AREA_FLOW_DAILY_SQL, _C),
    "product_checkout_funnel": Job(reports.product_checkout_funnel, reports.PRODUCT_CHECKOUT_FUNNEL_SQL, _V),
    "symbol_hour_candles": Job(reports.symbol_hour_candles, reports.SYMBOL_HOUR_CANDLES_SQL, ("ticks",)),
    "topic_health_hourly": Job(reports.topic_health_hourly, None, _T),
}
