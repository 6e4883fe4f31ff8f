"""Every query that has reference SQL returns exactly the rows the SQL
states, on the small tables and on the tables with nulls and repeats."""

import os

import pytest
from table_rows import duck_rows, rows

from cinegrid.plans import graph, graph_sql, matrix, matrix_sql, rating_log, rating_log_sql, ratings, ratings_sql
from cinegrid.streaming import events as stream_events
from cinegrid.streaming import rating_log as stream_log

CASES = [
    (rating_log.rating_histogram, rating_log_sql.RATING_HISTOGRAM_SQL),
    (rating_log.ratings_scan, rating_log_sql.RATINGS_SCAN_SQL),
    (rating_log.rating_lines_filter, rating_log_sql.RATING_LINES_FILTER_SQL),
    (rating_log.user_rating_score, rating_log_sql.USER_RATING_SCORE_SQL),
    (rating_log.score_histogram, rating_log_sql.RATING_HISTOGRAM_SQL),
    (rating_log.rating_histogram_resume, rating_log_sql.RATING_HISTOGRAM_SQL),
    (rating_log.user_scores_scan, rating_log_sql.USER_RATING_SCORE_SQL),
    (rating_log.tsv_sink, rating_log_sql.TSV_SINK_SQL),
    (rating_log.sorted_by_key, rating_log_sql.RATING_HISTOGRAM_SQL),
    (rating_log.rating_log_ingest, rating_log_sql.RATING_LOG_INGEST_SQL),
    (rating_log.rating_log_validation_report, rating_log_sql.RATING_LOG_VALIDATION_REPORT_SQL),
    (matrix.matrix_scan, matrix_sql.MATRIX_SCAN_SQL),
    (matrix.matrix_last_write_wins, matrix_sql.MATRIX_LAST_WRITE_WINS_SQL),
    (matrix.matrix_block_coords, matrix_sql.MATRIX_BLOCK_COORDS_SQL),
    (matrix.matrix_add_outer, matrix_sql.MATRIX_ADD_OUTER_SQL),
    (matrix.matrix_add_inner, matrix_sql.MATRIX_ADD_INNER_SQL),
    (matrix.matrix_add_sparse, matrix_sql.MATRIX_ADD_SPARSE_SQL),
    (matrix.matrix_multiply, matrix_sql.MATRIX_MULTIPLY_SQL),
    (matrix.matrix_to_blocks, matrix_sql.MATRIX_TO_BLOCKS_SQL),
    (matrix.block_matrix_store, matrix_sql.BLOCK_MATRIX_STORE_SQL),
    (matrix.block_add_outer, matrix_sql.BLOCK_ADD_OUTER_SQL),
    (matrix.block_add_inner, matrix_sql.BLOCK_ADD_INNER_SQL),
    (matrix.matrix_block_stats, matrix_sql.MATRIX_BLOCK_STATS_SQL),
    (matrix.matrix_dimensions, matrix_sql.MATRIX_DIMENSIONS_SQL),
    (matrix.matrix_validation_report, matrix_sql.MATRIX_VALIDATION_REPORT_SQL),
    (graph.adjacency_scan, graph_sql.ADJACENCY_SCAN_SQL),
    (graph.graph_init_labels, graph_sql.GRAPH_INIT_LABELS_SQL),
    (graph.graph_label_candidates, graph_sql.GRAPH_LABEL_CANDIDATES_SQL),
    (graph.graph_min_label, graph_sql.GRAPH_MIN_LABEL_SQL),
    (graph.graph_step_keep_dangling, graph_sql.GRAPH_STEP_KEEP_DANGLING_SQL),
    (graph.graph_step_drop_dangling, graph_sql.GRAPH_STEP_DROP_DANGLING_SQL),
    (graph.graph_label_propagation, graph_sql.GRAPH_LABEL_PROPAGATION_SQL),
    (graph.graph_group_sizes, graph_sql.GRAPH_GROUP_SIZES_SQL),
    (graph.component_sizes_keep_dangling, graph_sql.COMPONENT_SIZES_KEEP_DANGLING_SQL),
    (graph.component_sizes_drop_dangling, graph_sql.COMPONENT_SIZES_DROP_DANGLING_SQL),
    (graph.tuple_sink, graph_sql.TUPLE_SINK_SQL),
    (graph.graph_snapshot_store, graph_sql.GRAPH_SNAPSHOT_STORE_SQL),
    (graph.label_propagation_resume, graph_sql.LABEL_PROPAGATION_RESUME_SQL),
    (graph.directed_label_fixpoint, graph_sql.DIRECTED_LABEL_FIXPOINT_SQL),
    (graph.weakly_connected_components, graph_sql.WEAKLY_CONNECTED_COMPONENTS_SQL),
    (graph.connected_component_sizes, graph_sql.CONNECTED_COMPONENT_SIZES_SQL),
    (graph.graph_degree_stats, graph_sql.GRAPH_DEGREE_STATS_SQL),
    (graph.dangling_vertices, graph_sql.DANGLING_VERTICES_SQL),
    (graph.graph_edge_list, graph_sql.GRAPH_EDGE_LIST_SQL),
    (graph.graph_symmetrize, graph_sql.GRAPH_SYMMETRIZE_SQL),
    (graph.graph_validation_report, graph_sql.GRAPH_VALIDATION_REPORT_SQL),
    (ratings.ratings_dedup, ratings_sql.RATINGS_DEDUP_SQL),
    (ratings.ratings_quarantine, ratings_sql.RATINGS_QUARANTINE_SQL),
    (ratings.current_ratings_upsert, ratings_sql.CURRENT_RATINGS_UPSERT_SQL),
    (ratings.rating_histogram_events, ratings_sql.RATING_HISTOGRAM_EVENTS_SQL),
    (ratings.movie_catalog_clean, ratings_sql.MOVIE_CATALOG_CLEAN_SQL),
    (ratings.ratings_with_titles, ratings_sql.RATINGS_WITH_TITLES_SQL),
    (ratings.movie_pair_correlation, ratings_sql.MOVIE_PAIR_CORRELATION_SQL),
    (ratings.most_active_users, ratings_sql.MOST_ACTIVE_USERS_SQL),
    (ratings.movie_rating_stats, ratings_sql.MOVIE_RATING_STATS_SQL),
    (ratings.top_rated_movies, ratings_sql.TOP_RATED_MOVIES_SQL),
    (ratings.genre_popularity, ratings_sql.GENRE_POPULARITY_SQL),
    (ratings.release_year_distribution, ratings_sql.RELEASE_YEAR_DISTRIBUTION_SQL),
    (ratings.user_activity_distribution, ratings_sql.USER_ACTIVITY_DISTRIBUTION_SQL),
    (ratings.monthly_rating_trend, ratings_sql.MONTHLY_RATING_TREND_SQL),
    (ratings.source_breakdown, ratings_sql.SOURCE_BREAKDOWN_SQL),
    (ratings.popular_movies_by_year, ratings_sql.POPULAR_MOVIES_BY_YEAR_SQL),
    (ratings.user_rating_span, ratings_sql.USER_RATING_SPAN_SQL),
    (ratings.monthly_cohort_retention, ratings_sql.MONTHLY_COHORT_RETENTION_SQL),
    (ratings.late_arrival_report, ratings_sql.LATE_ARRIVAL_REPORT_SQL),
    (ratings.user_genre_profile, ratings_sql.USER_GENRE_PROFILE_SQL),
    (ratings.genre_demand_trend, ratings_sql.GENRE_DEMAND_TREND_SQL),
    (ratings.genre_pair_correlation, ratings_sql.GENRE_PAIR_CORRELATION_SQL),
    (ratings.user_rating_streaks, ratings_sql.USER_RATING_STREAKS_SQL),
    (ratings.movie_mean_before_rating, ratings_sql.MOVIE_MEAN_BEFORE_RATING_SQL),
    (ratings.rating_history, ratings_sql.RATING_HISTORY_SQL),
    (ratings.title_word_ratings, ratings_sql.TITLE_WORD_RATINGS_SQL),
    (rating_log.rating_log_duplicate_lines, rating_log_sql.RATING_LOG_DUPLICATE_LINES_SQL),
    (stream_events.streaming_user_scores, ratings_sql.STREAMING_USER_SCORES_SQL),
    (stream_events.streaming_rating_histogram, ratings_sql.RATING_HISTOGRAM_EVENTS_SQL),
    (stream_events.streaming_current_ratings, ratings_sql.CURRENT_RATINGS_UPSERT_SQL),
    (stream_events.streaming_daily_movie_ratings, ratings_sql.STREAMING_DAILY_MOVIE_RATINGS_SQL),
    (stream_log.rating_log_incremental_ingest, rating_log_sql.RATING_LOG_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, query, sql):
    tables = os.path.join(data_root, folder)
    assert rows(query(spark, tables)) == duck_rows(tables, sql)
