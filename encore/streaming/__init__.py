"""Incremental versions of the analyses, fed by Structured Streaming."""

from encore.streaming.jobs import (
    AVAILABLE_NOW,
    incremental_results,
    read_clean_listens,
    read_favorite_genres,
    read_genre_loyalty_scores,
    read_hourly_histogram,
    read_hourly_window_counts,
    read_night_owl_alerts,
    read_night_play_counts,
    read_play_stream,
    read_quarantine,
    read_song_stats,
    read_user_genre_counts,
    read_user_night_profile,
    start_clean_listens,
    start_genre_taste,
    start_hourly_histogram,
    start_hourly_window_counts,
    start_incremental_report,
    start_night_owl_alerts,
    start_night_play_counts,
    start_song_stats,
    start_user_night_profile,
)
from encore.streaming.keyed_table import KeyedTable, add_counts

__all__ = [
    "AVAILABLE_NOW",
    "KeyedTable",
    "add_counts",
    "incremental_results",
    "read_clean_listens",
    "read_favorite_genres",
    "read_genre_loyalty_scores",
    "read_hourly_histogram",
    "read_hourly_window_counts",
    "read_night_owl_alerts",
    "read_night_play_counts",
    "read_play_stream",
    "read_quarantine",
    "read_song_stats",
    "read_user_genre_counts",
    "read_user_night_profile",
    "start_clean_listens",
    "start_genre_taste",
    "start_hourly_histogram",
    "start_hourly_window_counts",
    "start_incremental_report",
    "start_night_owl_alerts",
    "start_night_play_counts",
    "start_song_stats",
    "start_user_night_profile",
]
