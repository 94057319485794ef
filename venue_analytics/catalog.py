"""Every named query of the library, by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from venue_analytics.plans import (analytics, approximate, exports, graphs, insights, job, merges,
                                   quality, reports)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    # The daily job's building blocks and its three reports.
    "business_table_profile": reports.business_table_profile,
    "business_dimension": reports.business_dimension,
    "business_attribute_entries": reports.business_attribute_entries,
    "business_attribute_labels": reports.business_attribute_labels,
    "business_opening_hours": reports.business_opening_hours,
    "business_weekly_hours": reports.business_weekly_hours,
    "business_category_lists": reports.business_category_lists,
    "open_full_time_businesses": reports.open_full_time_businesses,
    "user_profile": reports.user_profile,
    "member_elite_years": reports.member_elite_years,
    "user_review_totals": reports.user_review_totals,
    "business_review_totals": reports.business_review_totals,
    "checkin_events": reports.checkin_events,
    "checkin_stats": reports.checkin_stats,
    "checkin_leaderboard": reports.checkin_leaderboard,
    "top_users_by_friends": reports.top_users_by_friends,
    "top_users_by_friends_ignoring_placeholders":
        reports.top_users_by_friends_ignoring_placeholders,
    "top_businesses_by_checkins": reports.top_businesses_by_checkins,
    "top_businesses_by_checkins_wrapped_hours": reports.top_businesses_by_checkins_wrapped_hours,
    "top_businesses_by_reviews": reports.top_businesses_by_reviews,
    # Readers and the report sink.
    "read_business_export": exports.read_business_export,
    "read_reviewer_export": exports.read_reviewer_export,
    "read_review_export": exports.read_review_export,
    "read_checkin_export": exports.read_checkin_export,
    "read_tip_export": exports.read_tip_export,
    "write_report_csv": exports.write_report_csv,
    # Data-quality audits.
    "input_key_audit": quality.input_key_audit,
    "business_rejects": quality.business_rejects,
    "business_drop_summary": quality.business_drop_summary,
    "orphan_reviews": quality.orphan_reviews,
    "duplicate_review_ids": quality.duplicate_review_ids,
    "hours_parse_failures": quality.hours_parse_failures,
    "attribute_dict_parse_failures": quality.attribute_dict_parse_failures,
    "checkin_time_parse_failures": quality.checkin_time_parse_failures,
    # Analytic summaries.
    "businesses_by_city": analytics.businesses_by_city,
    "category_business_counts": analytics.category_business_counts,
    "attribute_label_counts": analytics.attribute_label_counts,
    "business_star_histogram": analytics.business_star_histogram,
    "monthly_review_volume": analytics.monthly_review_volume,
    "checkins_by_weekday_hour": analytics.checkins_by_weekday_hour,
    "business_engagement_summary": analytics.business_engagement_summary,
    "tip_totals_by_business": analytics.tip_totals_by_business,
    "elite_members_per_year": analytics.elite_members_per_year,
    "member_cohorts_by_join_year": analytics.member_cohorts_by_join_year,
    "most_useful_reviews": analytics.most_useful_reviews,
    "business_rating_gap": analytics.business_rating_gap,
    "member_activity_span": analytics.member_activity_span,
    "top_businesses_per_city": analytics.top_businesses_per_city,
    "category_rating_summary": analytics.category_rating_summary,
    "business_monthly_rating_trend": analytics.business_monthly_rating_trend,
    "checkin_visit_sessions": analytics.checkin_visit_sessions,
    "repeat_reviewers": analytics.repeat_reviewers,
    "opening_hours_by_weekday": analytics.opening_hours_by_weekday,
    "review_length_by_stars": analytics.review_length_by_stars,
    # Approximate summaries and sampling.
    "approx_distinct_reviewers_per_business": approximate.approx_distinct_reviewers_per_business,
    "approx_business_profile": approximate.approx_business_profile,
    "approx_star_quantiles_by_city": approximate.approx_star_quantiles_by_city,
    "approx_heavy_hitter_businesses": approximate.approx_heavy_hitter_businesses,
    "stratified_review_sample": approximate.stratified_review_sample,
    # The daily job.
    "run_daily_reports": job.run_daily_reports,
    # Graph measures.
    "friend_degree_distribution": graphs.friend_degree_distribution,
    "friend_graph_components": graphs.friend_graph_components,
    "friend_pagerank": graphs.friend_pagerank,
    "friend_triangle_counts": graphs.friend_triangle_counts,
    "friend_suggestions": graphs.friend_suggestions,
    "friend_reach_two_hops": graphs.friend_reach_two_hops,
    "co_reviewed_business_pairs": graphs.co_reviewed_business_pairs,
    "reviewer_business_components": graphs.reviewer_business_components,
    # Histories, neighbours, words, friends, and clean tables.
    "review_history_features": insights.review_history_features,
    "business_listing_history": insights.business_listing_history,
    "author_retention_by_month": insights.author_retention_by_month,
    "nearest_competitors": insights.nearest_competitors,
    "business_distinctive_words": insights.business_distinctive_words,
    "reviews_following_friends": insights.reviews_following_friends,
    "publish_clean_exports": insights.publish_clean_exports,
    "activity_by_city_and_week": insights.activity_by_city_and_week,
    "coordinated_reviewer_groups": insights.coordinated_reviewer_groups,
    "bring_exports_up_to_date": insights.bring_exports_up_to_date,
    "forget_inactive_members": insights.forget_inactive_members,
    # Keyed merges.
    "upsert_business_listings": merges.upsert_business_listings,
}
