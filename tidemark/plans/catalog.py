"""Catalog of the ready-made jobs and their reference SQL.

``JOBS`` maps each job name to its function of ``(spark, base_dir)``;
``REFERENCE_SQL`` maps a job to DuckDB SQL stating the same result over the
raw tables (registered as views under their own names), where the result
is exact.  Used by the command line and by the tests.
"""

from __future__ import annotations

from tidemark.plans import journeys, shop, sensors, lateness, ads, logins, marketing, text, orders, feed, weblog, sinks, udfs, folds, streams, shoppers

JOBS = {
    "hot_items": shop.hot_items,
    "hot_items_stream": shop.hot_items_stream,
    "hourly_unique_visitors_approx": shop.hourly_unique_visitors_approx,
    "window_tagged_count": shop.window_tagged_count,
    "page_views_running": shop.page_views_running,
    "page_views": shop.page_views,
    "unique_visitors": shop.unique_visitors,
    "hourly_page_views": shop.hourly_page_views,
    "hourly_unique_visitors": shop.hourly_unique_visitors,
    "running_distinct": shop.running_distinct,
    "remove_redeliveries": journeys.remove_redeliveries,
    "purchase_funnel": journeys.purchase_funnel,
    "purchase_attribution": journeys.purchase_attribution,
    "keyed_counter": sensors.keyed_counter,
    "keyed_list_state": sensors.keyed_list_state,
    "keyed_map_state": sensors.keyed_map_state,
    "processing_time_timer": sensors.processing_time_timer,
    "resumable_count": sensors.resumable_count,
    "label_split": sensors.label_split,
    "label_select": sensors.label_select,
    "threshold_route": sensors.threshold_route,
    "partition_by_key": sensors.partition_by_key,
    "shuffle_rows": sensors.shuffle_rows,
    "stream_as_table": sensors.stream_as_table,
    "running_sum": sensors.running_sum,
    "running_min": sensors.running_min,
    "running_max": sensors.running_max,
    "running_reduce": sensors.running_reduce,
    "tumbling_event": sensors.tumbling_event,
    "sliding_event": sensors.sliding_event,
    "session_event": sensors.session_event,
    "tumbling_processing": sensors.tumbling_processing,
    "sliding_processing": sensors.sliding_processing,
    "session_processing": sensors.session_processing,
    "count_tumbling": sensors.count_tumbling,
    "count_sliding": sensors.count_sliding,
    "window_all": sensors.window_all,
    "window_reduce": sensors.window_reduce,
    "window_aggregate": sensors.window_aggregate,
    "window_process": sensors.window_process,
    "rising_level_alert": lateness.rising_level_alert,
    "watermark_ascending": lateness.watermark_ascending,
    "watermark_bounded": lateness.watermark_bounded,
    "watermark_trace": lateness.watermark_trace,
    "allowed_lateness": lateness.allowed_lateness,
    "late_side_output": lateness.late_side_output,
    "event_time_timer": lateness.event_time_timer,
    "hot_ads": ads.hot_ads,
    "click_blacklist": ads.click_blacklist,
    "clean_click_counts": ads.clean_click_counts,
    "window_distinct": ads.window_distinct,
    "ad_clicks_by_province_running": ads.ad_clicks_by_province_running,
    "ad_clicks_by_province": ads.ad_clicks_by_province,
    "login_failures": logins.login_failures,
    "login_failures_reset": logins.login_failures_reset,
    "downloads_by_channel_running": marketing.downloads_by_channel_running,
    "downloads_by_channel": marketing.downloads_by_channel,
    "behavior_by_channel": marketing.behavior_by_channel,
    "behavior_totals": marketing.behavior_totals,
    "word_count": text.word_count,
    "word_count_stream": text.word_count_stream,
    "order_timeout": orders.order_timeout,
    "reconcile_matched": orders.reconcile_matched,
    "reconcile_unmatched": orders.reconcile_unmatched,
    "order_payment_audit": orders.order_payment_audit,
    "co_map": orders.co_map,
    "ingest_delimited": feed.ingest_delimited,
    "kafka_source": feed.kafka_source,
    "sink_kafka": feed.sink_kafka,
    "union_all": feed.union_all,
    "ingest_access_log": weblog.ingest_access_log,
    "hot_pages": weblog.hot_pages,
    "sink_redis_hash": sinks.sink_redis_hash,
    "sink_search_index": sinks.sink_search_index,
    "sink_jdbc": sinks.sink_jdbc,
    "udf_map": udfs.udf_map,
    "udf_rich_map": udfs.udf_rich_map,
    "udtf_flat_map": udfs.udtf_flat_map,
    "udaf_aggregate": udfs.udaf_aggregate,
    "keyed_process": streams.keyed_process,
    "co_process": folds.co_process,
    "rising_level_alert_stream": streams.rising_level_alert_stream,
    "login_failures_stream": streams.login_failures_stream,
    "order_timeout_stream": streams.order_timeout_stream,
    "reconcile_stream": streams.reconcile_stream,
    "flush_bounded": streams.flush_bounded,
    "running_fold": folds.running_fold,
    "window_apply": folds.window_apply,
    "also_bought": shoppers.also_bought,
    "linked_accounts": shoppers.linked_accounts,
    "entry_items": shoppers.entry_items,
    "user_retention": shoppers.user_retention,
    "user_profile": shoppers.user_profile,
    "hourly_levels": sensors.hourly_levels,
}

REFERENCE_SQL = {
    "hot_items": shop.HOT_ITEMS_SQL,
    "hot_items_stream": shop.HOT_ITEMS_STREAM_SQL,
    "window_tagged_count": shop.WINDOW_TAGGED_COUNT_SQL,
    "page_views_running": shop.PAGE_VIEWS_RUNNING_SQL,
    "page_views": shop.PAGE_VIEWS_SQL,
    "unique_visitors": shop.UNIQUE_VISITORS_SQL,
    "hourly_page_views": shop.HOURLY_PAGE_VIEWS_SQL,
    "hourly_unique_visitors": shop.HOURLY_UNIQUE_VISITORS_SQL,
    "running_distinct": shop.RUNNING_DISTINCT_SQL,
    "remove_redeliveries": journeys.REMOVE_REDELIVERIES_SQL,
    "purchase_funnel": journeys.PURCHASE_FUNNEL_SQL,
    "purchase_attribution": journeys.PURCHASE_ATTRIBUTION_SQL,
    "keyed_counter": sensors.KEYED_COUNTER_SQL,
    "keyed_list_state": sensors.KEYED_LIST_STATE_SQL,
    "keyed_map_state": sensors.KEYED_MAP_STATE_SQL,
    "processing_time_timer": sensors.PROCESSING_TIME_TIMER_SQL,
    "resumable_count": sensors.RESUMABLE_COUNT_SQL,
    "label_split": sensors.LABEL_SPLIT_SQL,
    "label_select": sensors.LABEL_SELECT_SQL,
    "threshold_route": sensors.THRESHOLD_ROUTE_SQL,
    "partition_by_key": sensors.PARTITION_BY_KEY_SQL,
    "shuffle_rows": sensors.SHUFFLE_ROWS_SQL,
    "stream_as_table": sensors.STREAM_AS_TABLE_SQL,
    "running_sum": sensors.RUNNING_SUM_SQL,
    "running_min": sensors.RUNNING_MIN_SQL,
    "running_max": sensors.RUNNING_MAX_SQL,
    "running_reduce": sensors.RUNNING_REDUCE_SQL,
    "tumbling_event": sensors.TUMBLING_EVENT_SQL,
    "sliding_event": sensors.SLIDING_EVENT_SQL,
    "session_event": sensors.SESSION_EVENT_SQL,
    "tumbling_processing": sensors.TUMBLING_PROCESSING_SQL,
    "sliding_processing": sensors.SLIDING_PROCESSING_SQL,
    "session_processing": sensors.SESSION_PROCESSING_SQL,
    "count_tumbling": sensors.COUNT_TUMBLING_SQL,
    "count_sliding": sensors.COUNT_SLIDING_SQL,
    "window_all": sensors.WINDOW_ALL_SQL,
    "window_reduce": sensors.WINDOW_REDUCE_SQL,
    "window_aggregate": sensors.WINDOW_AGGREGATE_SQL,
    "window_process": sensors.WINDOW_PROCESS_SQL,
    "rising_level_alert": lateness.RISING_LEVEL_ALERT_SQL,
    "watermark_ascending": lateness.WATERMARK_ASCENDING_SQL,
    "watermark_bounded": lateness.WATERMARK_BOUNDED_SQL,
    "watermark_trace": lateness.WATERMARK_TRACE_SQL,
    "allowed_lateness": lateness.ALLOWED_LATENESS_SQL,
    "late_side_output": lateness.LATE_SIDE_OUTPUT_SQL,
    "event_time_timer": lateness.EVENT_TIME_TIMER_SQL,
    "hot_ads": ads.HOT_ADS_SQL,
    "click_blacklist": ads.CLICK_BLACKLIST_SQL,
    "clean_click_counts": ads.CLEAN_CLICK_COUNTS_SQL,
    "window_distinct": ads.WINDOW_DISTINCT_SQL,
    "ad_clicks_by_province_running": ads.AD_CLICKS_BY_PROVINCE_RUNNING_SQL,
    "ad_clicks_by_province": ads.AD_CLICKS_BY_PROVINCE_SQL,
    "login_failures": logins.LOGIN_FAILURES_SQL,
    "login_failures_reset": logins.LOGIN_FAILURES_RESET_SQL,
    "downloads_by_channel_running": marketing.DOWNLOADS_BY_CHANNEL_RUNNING_SQL,
    "downloads_by_channel": marketing.DOWNLOADS_BY_CHANNEL_SQL,
    "behavior_by_channel": marketing.BEHAVIOR_BY_CHANNEL_SQL,
    "behavior_totals": marketing.BEHAVIOR_TOTALS_SQL,
    "word_count": text.WORD_COUNT_SQL,
    "word_count_stream": text.WORD_COUNT_STREAM_SQL,
    "order_timeout": orders.ORDER_TIMEOUT_SQL,
    "reconcile_matched": orders.RECONCILE_MATCHED_SQL,
    "reconcile_unmatched": orders.RECONCILE_UNMATCHED_SQL,
    "order_payment_audit": orders.ORDER_PAYMENT_AUDIT_SQL,
    "co_map": orders.CO_MAP_SQL,
    "ingest_delimited": feed.INGEST_DELIMITED_SQL,
    "kafka_source": feed.KAFKA_SOURCE_SQL,
    "sink_kafka": feed.SINK_KAFKA_SQL,
    "union_all": feed.UNION_ALL_SQL,
    "ingest_access_log": weblog.INGEST_ACCESS_LOG_SQL,
    "hot_pages": weblog.HOT_PAGES_SQL,
    "sink_redis_hash": sinks.SINK_REDIS_HASH_SQL,
    "sink_search_index": sinks.SINK_SEARCH_INDEX_SQL,
    "sink_jdbc": sinks.SINK_JDBC_SQL,
    "udtf_flat_map": udfs.UDTF_FLAT_MAP_SQL,
    "udaf_aggregate": udfs.UDAF_AGGREGATE_SQL,
    "rising_level_alert_stream": lateness.RISING_LEVEL_ALERT_SQL,
    "login_failures_stream": streams.LOGIN_FAILURES_STREAM_SQL,
    "order_timeout_stream": streams.ORDER_TIMEOUT_STREAM_SQL,
    "flush_bounded": streams.FLUSH_BOUNDED_SQL,
    "window_apply": folds.WINDOW_APPLY_SQL,
    "also_bought": shoppers.ALSO_BOUGHT_SQL,
    "linked_accounts": shoppers.LINKED_ACCOUNTS_SQL,
    "entry_items": shoppers.ENTRY_ITEMS_SQL,
    "user_retention": shoppers.USER_RETENTION_SQL,
    "user_profile": shoppers.USER_PROFILE_SQL,
    "hourly_levels": sensors.HOURLY_LEVELS_SQL,
}
