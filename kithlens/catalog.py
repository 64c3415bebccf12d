"""Registry of CLI jobs, keyed by name."""

from collections.abc import Callable

from kithlens.generation import jobs as generation
from kithlens.graph import (
    communities,
    components,
    cores,
    influence,
    neighbours,
    paths,
    spread,
    triangles,
)
from kithlens.learning import (
    behaviour,
    embeddings,
    forecast,
    inactivity,
    nationality,
    recommendations,
    ties,
)
from kithlens.loads import friendships as friendship_loads
from kithlens.loads import intake, releases
from kithlens.loads import profiles as profile_loads
from kithlens.loads import visits as visit_loads
from kithlens.plans import (
    activity,
    extracts,
    friendships,
    pages,
    people,
    privacy,
    quality,
    report_jobs,
    reports,
)
from kithlens.sketches import estimates
from kithlens.streaming import reports as live_reports
from kithlens.streaming import visits as live_visits

JOBS: dict[str, Callable] = {
    # Reports from CSV input
    "run_all_reports": report_jobs.run_all_reports,
    "sorted_reports": report_jobs.write_sorted_reports,
    "profiles_by_nationality": report_jobs.write_profiles_by_nationality,
    "top_pages": report_jobs.write_top_pages,
    "nationality_counts": report_jobs.write_nationality_counts,
    "friend_counts": report_jobs.write_friend_counts,
    "access_summary": report_jobs.write_access_summary,
    "unvisited_friends": report_jobs.write_unvisited_friends,
    "inactive_users": report_jobs.write_inactive_users,
    "popular_users": report_jobs.write_popular_users,
    # Dataset-level operations
    "generate_profiles": generation.write_profiles,
    "generate_friendships": generation.write_friendships,
    "generate_access_log": generation.write_access_log,
    "import_tables_csv": extracts.import_tables_csv,
    "export_tables_csv": extracts.export_tables_csv,
    "sample_test_network": extracts.export_sample,
    "purge_inactive_users": extracts.purge_inactive_users,
    "export_user_archives": privacy.export_user_archives,
    "pseudonymize_network": privacy.pseudonymize_network,
    # Ingestion and loads
    "receive_files": intake.receive_files,
    "read_access_files": intake.read_access_files,
    "quarantine_bad_lines": intake.quarantine_bad_lines,
    "upsert_profiles": profile_loads.upsert_profiles,
    "profile_history": profile_loads.load_profile_history,
    "merge_friendships": friendship_loads.merge_friendships,
    "append_access_log": visit_loads.append_access_log,
    "refresh_access_summary": visit_loads.refresh_access_summary,
    "load_and_report_changes": releases.load_and_report_changes,
    # Data quality
    "table_audit": quality.table_audit,
    "clean_profiles": quality.clean_profiles,
    "flag_self_references": quality.self_references,
    "dedupe_undirected": friendships.distinct_friendships,
    "friendship_dates": friendships.friendship_dates,
    # Users
    "user_overview": people.user_overview,
    "outdated_pages": people.outdated_pages,
    "save_counts": people.save_counts,
    "join_saved_counts": people.join_saved_counts,
    "order_by_key": people.directory_positions,
    "write_directory": people.write_directory,
    "hobby_type_lookup": people.hobby_type_lookup,
    "top_hobbies_per_nationality": people.top_hobbies_per_nationality,
    # Visits
    "visit_sessions": activity.visit_sessions,
    "returning_users": activity.returning_users,
    "rolling_active_users": activity.rolling_active_users,
    "retention_cohorts": activity.retention_cohorts,
    "activity_cube": activity.activity_cube,
    "page_audience": pages.page_audience,
    "top_pages_per_nationality": pages.top_pages_per_nationality,
    "engagement_funnel": pages.engagement_funnel,
    "trending_pages": pages.trending_pages,
    "co_visited_pages": pages.co_visited_pages,
    "next_pages": pages.next_pages,
    # Friendships
    "mean_friend_count": reports.mean_friend_count,
    "friendship_growth": friendships.friendship_growth,
    "nationality_ties": friendships.nationality_ties,
    "friendship_upkeep": friendships.friendship_upkeep,
    "unconfirmed_friend_adds": friendships.unconfirmed_friend_adds,
    "page_traffic_sources": friendships.page_traffic_sources,
    # Graph analytics
    "popular_among_friends": neighbours.popular_among_friends,
    "friend_suggestions": neighbours.friend_suggestions,
    "similar_users": neighbours.similar_users,
    "mutual_friends": triangles.mutual_friends,
    "clustering_coefficients": triangles.clustering_coefficients,
    "friend_components": components.friend_components,
    "duplicate_accounts": components.duplicate_accounts,
    "visit_strong_components": components.visit_strong_components,
    "page_influence": influence.page_influence,
    "degrees_of_separation": paths.degrees_of_separation,
    "friendship_brokers": paths.friendship_brokers,
    "friend_core_numbers": cores.friend_core_numbers,
    "friend_communities": communities.friend_communities,
    "friend_activity_feed": spread.friend_activity_feed,
    "like_cascades": spread.like_cascades,
    # Approximate aggregations
    "approx_distinct_pages": estimates.approx_distinct_pages,
    "approx_reach_rollup": estimates.approx_reach_rollup,
    "approx_heavy_pages": estimates.approx_heavy_pages,
    "approx_activity_quantiles": estimates.approx_activity_quantiles,
    "approx_audience_overlap": estimates.approx_audience_overlap,
    "approx_hop_reach": estimates.approx_hop_reach,
    # Machine learning
    "predict_inactivity": inactivity.predict_inactivity,
    "recommend_pages": recommendations.recommend_pages,
    "predict_friendships": ties.predict_friendships,
    "classify_friendships": ties.classify_friendships,
    "infer_nationality": nationality.infer_nationality,
    "segment_users": behaviour.segment_users,
    "score_unusual_visitors": behaviour.score_unusual_visitors,
    "forecast_daily_visits": forecast.forecast_daily_visits,
    "embed_users": embeddings.embed_users,
    # Streaming
    "stream_access_ingest": live_visits.AccessIngest,
    "stream_top_pages": live_reports.TopPages,
    "stream_access_summary": live_reports.AccessSummary,
    "stream_inactive_users": live_reports.InactiveUsers,
    "stream_popular_users": live_reports.PopularUsers,
    "stream_unvisited_friends": live_reports.UnvisitedFriends,
    "stream_nationality_counts": live_reports.NationalityCounts,
    "stream_traffic_windows": live_visits.TrafficWindows,
    "stream_visit_sessions": live_visits.VisitSessions,
    "stream_visit_bursts": live_visits.VisitBursts,
    "stream_return_visits": live_visits.ReturnVisits,
}
