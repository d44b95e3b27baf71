"""Expected output schemas of the named queries, which downstream consumers rely on."""

EXPECTED_SCHEMAS = {
    "json_decode": "topic string, seq bigint, doc string, reason string",
    "node_extract": "seq bigint, sent_at timestamp, node_id string, parent_id string, is_root boolean, doc string",
    "product_explode": "product_seq bigint, pos int, product_id string, parent_id string, parent_count int, doc string",
    "message_quarantine": (
        "topic string, seq bigint, topic_partition int, topic_offset bigint, reason string, value_bytes int"
    ),
    "topic_offset_audit": (
        "topic string, topic_partition int, messages bigint, first_offset bigint, next_offset bigint,"
        " missing_offsets bigint, null_values bigint, out_of_order bigint"
    ),
    "payload_key_profile": (
        "topic string, key_name string, json_type string, records bigint, share double, first_seq bigint"
    ),
    "product_link_changes": "product_seq bigint, parent_id string, product_id string, action string",
    "json_encode": "product_id string, message string",
    "node_replay_export": "node_id string, parent_id string, depth int, replay_no bigint, message string",
    "hierarchy_resolve": "node_id string, parent_id string, root_id string, depth int, lineage string",
    "hierarchy_nest": "node_id string, depth int, parent_name string, root_name string, nested_doc string",
    "hierarchy_closure": "ancestor_id string, node_id string, distance int, ancestor_depth int",
    "hierarchy_subtree_sizes": "node_id string, children bigint, descendants bigint, leaves bigint, height int",
    "hierarchy_level_table": (
        "node_id string, depth int, level_0 string, level_1 string, level_2 string, level_3 string, level_4 string,"
        " is_leaf boolean, breadcrumb string"
    ),
    "hierarchy_inherited_values": "node_id string, tax_code string, tax_from_id string, visible boolean",
    "hierarchy_preorder_ranges": "node_id string, root_id string, first_no bigint, last_no bigint",
    "hierarchy_cycles": "node_id string, cycle_id string, cycle_length int, distance int",
    "hierarchy_missing_parents": "missing_id string, children bigint, blocked_nodes bigint, blocked_products bigint",
    "missing_parent_matches": "missing_id string, candidates bigint, match_id string, edits int",
    "hierarchy_repair_preview": "node_id string, parent_id string, root_id string, repairs int, lineage string",
    "hierarchy_versions": (
        "seq bigint, node_id string, parent_id string, resolved_seq bigint, parent_seq bigint, depth int"
    ),
    "hierarchy_pending": (
        "seq bigint, node_id string, parent_id string, sent_at timestamp, reason string, id_resolved boolean"
    ),
    "hierarchy_lineage": "seq bigint, node_id string, root_id string, depth int, lineage string, display string",
    "hierarchy_stale_chains": "node_id string, seq bigint, stale_ancestors int, nearest_stale_id string, distance int",
    "node_upsert": "node_id string, parent_id string, doc string, written_at timestamp, last_seq bigint, action string",
    "node_parent_history": (
        "node_id string, period_no int, parent_id string, from_seq bigint, to_seq bigint, from_time timestamp,"
        " records bigint"
    ),
    "hierarchy_daily_snapshots": (
        "snapshot_date date, node_id string, seq bigint, parent_id string, root_id string, depth int"
    ),
    "hierarchy_refresh": "node_id string, action string, old_lineage string, new_lineage string, inherited boolean",
    "enrich_batch_job": (
        "product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string, lineage string,"
        " message string"
    ),
    "join_changelog": (
        "change_kind string, product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string,"
        " at_seq bigint"
    ),
    "changelog_inserts": (
        "at_seq bigint, product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string,"
        " lineage string, message string"
    ),
    "join_project": (
        "product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string, parent_ids array<string>,"
        " doc string, parent_doc string"
    ),
    "published_unnest": (
        "product_seq bigint, pos int, node_seq bigint, hop int, product_id string, ancestor_id string,"
        " ancestor_name string"
    ),
    "published_latest": (
        "product_id string, parent_id string, at_seq bigint, product_seq bigint, node_seq bigint, messages bigint,"
        " null_messages bigint"
    ),
    "correction_delay_hourly": (
        "hour_start timestamp, at_once bigint, corrected bigint, unmatched bigint, avg_delay double, max_delay double"
    ),
    "published_fan_out": (
        "parent_id string, versions bigint, links bigint, null_messages bigint, repeated bigint, messages bigint"
    ),
    "enrich_refresh": "product_id string, parent_id string, action string, old_lineage string, new_lineage string",
    "product_left_join": "product_id string, pos int, parent_id string, root_id string, lineage string, message string",
    "product_embed": "product_seq bigint, pos int, product_id string, parent_id string, message string",
    "topic_sink": "product_id string, pos int, message string",
    "product_parents_document": "product_id string, placements int, lineages string, message string",
    "product_ancestor_facets": "product_id string, ancestor_id string, distance int, placements int",
    "node_product_rollup": (
        "node_id string, direct_products bigint, subtree_products bigint, priced_products bigint, min_price double,"
        " max_price double, avg_price double"
    ),
    "approx_subtree_products": "node_id string, depth int, products bigint",
    "product_common_ancestor": "product_id string, root_id string, placements int, common_id string, common_depth int",
    "product_redundant_links": "product_id string, pos int, parent_id string, reason string, covered_by_pos int",
    "unplaced_products": "product_id string, reason string, waiting_parents int, unknown_parents int",
    "node_pair_overlap": (
        "node_a string, node_b string, shared_products bigint, products_a bigint, products_b bigint, jaccard double"
    ),
    "click_parse": (
        "line_id bigint, logged_at timestamp, user_id string, network_name string, user_ip string,"
        " user_country string, website string, time_spent int"
    ),
    "click_quarantine": "line_id bigint, log_name string, raw_line string, reason string, copies bigint",
    "click_filter": (
        "line_id bigint, logged_at timestamp, user_id string, network_name string, user_ip string,"
        " user_country string, website string, time_spent int"
    ),
    "text_sink": "out_line string",
    "clicks_per_site": "window_start timestamp, website string, clicks bigint",
    "click_count_job": "window_start timestamp, website string, clicks bigint, out_line string",
    "top_site": "window_start timestamp, website string, clicks bigint",
    "bottom_site": "window_start timestamp, website string, clicks bigint",
    "users_per_site": "window_start timestamp, website string, users bigint",
    "avg_time_per_site": "window_start timestamp, website string, clicks bigint, total_time bigint, avg_time double",
    "site_traffic_spikes": "window_start timestamp, website string, clicks bigint, prior_clicks bigint",
    "click_lateness_profile": (
        "log_name string, line_count bigint, over_10s bigint, over_2min bigint, over_10min bigint,"
        " max_late_micros bigint"
    ),
    "click_counts_merge": (
        "minute_start timestamp, user_country string, website string, clicks bigint, total_time bigint,"
        " last_click_at timestamp"
    ),
    "click_traffic_totals": (
        "user_country string, network_name string, website string, clicks bigint, users bigint, total_time bigint"
    ),
    "country_top_sites": (
        "hour_start timestamp, user_country string, place int, website string, clicks bigint, share double"
    ),
    "user_sessions": (
        "user_id string, session_start timestamp, session_end timestamp, entry_site string, exit_site string,"
        " clicks bigint, websites bigint, total_time bigint"
    ),
    "site_transitions": "from_site string, to_site string, moves bigint, users bigint, share double",
    "site_rank": "website string, score double",
    "user_ip_clusters": "user_id string, cluster_id string, cluster_users bigint, cluster_ips bigint",
    "node_click_rollup": "node_id string, websites bigint, clicks bigint, users bigint",
    "approx_users_rollup": "grain string, period_start timestamp, website string, users bigint",
    "approx_time_quantiles": "website string, clicks bigint, p50 int, p90 int, p99 int",
    "approx_heavy_ips": "user_ip string, clicks bigint, all_clicks bigint",
    "approx_similar_sites": "site_a string, site_b string, users_a bigint, users_b bigint, similarity double",
    "enrich_stream_job": (
        "product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string, lineage string,"
        " message string"
    ),
    "enrich_restart_job": (
        "product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string, lineage string,"
        " message string"
    ),
    "topic_source": (
        "topic string, seq bigint, topic_partition int, topic_offset bigint, sent_at timestamp, value_bytes int"
    ),
    "stream_resolve": "seq bigint, node_id string, resolved_seq bigint, parent_seq bigint, lineage string",
    "stream_left_join": (
        "change_kind string, product_seq bigint, pos int, node_seq bigint, product_id string, parent_id string,"
        " at_seq bigint"
    ),
    "stream_pending_alerts": (
        "seq bigint, node_id string, parent_id string, waiting_since timestamp, resolved_seq bigint"
    ),
    "stream_latest_ttl": "node_id string, seq bigint, parent_id string, doc string, expires_at timestamp",
    "stream_current_tree": "node_id string, parent_id string, root_id string, depth int, lineage string",
    "stream_product_upsert": "product_id string, parent_count int, doc string, written_at timestamp, last_seq bigint",
    "stream_static_enrich": (
        "product_seq bigint, pos int, product_id string, parent_id string, root_id string, depth int, lineage string"
    ),
    "stream_node_product_counts": "parent_id string, products bigint, former_products bigint",
    "click_count_stream_job": "window_start timestamp, website string, clicks bigint",
    "stream_tumbling_count": "window_start timestamp, website string, clicks bigint",
    "stream_sliding_counts": "window_start timestamp, website string, clicks bigint",
    "stream_counts_late_cutoff": "window_start timestamp, website string, clicks bigint",
    "stream_click_reports": (
        "window_start timestamp, website string, clicks bigint, users bigint, avg_time double, is_top boolean,"
        " is_bottom boolean"
    ),
    "stream_click_dedup": (
        "line_id bigint, logged_at timestamp, user_id string, network_name string, user_ip string,"
        " user_country string, website string, time_spent int"
    ),
    "stream_site_visits": (
        "user_id string, website string, visit_start timestamp, visit_end timestamp, clicks bigint, total_time bigint"
    ),
    "learn_product_root": "product_id string, actual_root string, predicted_root string",
    "learn_orphan_parents": (
        "node_id string, missing_id string, proposed_parent_id string, proposed_root_id string, confidence double"
    ),
    "learn_time_spent": "line_id bigint, actual double, predicted double",
    "learn_user_segments": "user_id string, clicks bigint, websites bigint, pace double, segment int",
    "learn_site_recommendations": "user_id string, place int, website string, held_out_site string",
    "learn_traffic_forecast": "website string, slope double, intercept double, last_clicks bigint, forecast double",
}
