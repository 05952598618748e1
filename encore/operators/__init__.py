"""The analyses, as lazy functions from input DataFrames to a result DataFrame.

Inputs are the play log ``listens`` (user_id, song_id, timestamp, duration_sec,
received_at) and the catalog ``tracks`` (song_id, title, artist, genre, mood),
read with :mod:`encore.sources`.  Nothing here collects rows, creates sessions
or changes settings, except where a function documents one small action.
"""

from encore.operators.activity import (
    genre_counts_of,
    listener_profile_of,
    night_profile_of,
    night_stats_of,
    play_activity,
    song_stats_of,
)
from encore.operators.catalog import duplicate_catalog_keys, orphan_song_plays, unified_catalog, with_catalog
from encore.operators.charts import (
    daily_listening_counts,
    hourly_histogram,
    loyalty_score_histogram,
    loyalty_vs_night,
    loyalty_vs_night_of,
    night_count_histogram,
    night_share_histogram,
    top_by_count,
    top_night_owls,
    unit_histogram,
    user_hour_profile,
)
from encore.operators.cube import listening_cube
from encore.operators.deliveries import deduplicated_plays, overlapping_plays
from encore.operators.groups import listener_groups
from encore.operators.night import (
    night_owl_favorite_genres,
    night_owl_favorite_genres_of,
    night_owls_both_rules,
    night_owls_by_count,
    night_owls_by_proportion,
    night_play_counts,
    night_play_proportions,
    night_plays,
    night_profile_from_saved,
    night_stats,
    proportions_from_stats,
    user_night_profile,
)
from encore.operators.prepare import (
    bad_timestamp_count,
    dataset_counts,
    enrich_listens,
    late_arrival_counts,
    parse_listens,
    timed_listens,
    user_play_totals,
    valid_listens,
    warn_bad_timestamps,
    with_play_hour,
)
from encore.operators.previews import (
    preview_favorite_genres,
    preview_most_loyal,
    preview_night_owls_by_count,
    preview_night_owls_by_proportion,
    preview_top_songs,
    show_rows,
    top_rows,
)
from encore.operators.recommendations import song_recommendations
from encore.operators.sessions import listening_sessions, play_gaps
from encore.operators.songs import (
    avg_listen_time_per_song,
    song_listener_counts,
    song_night_share,
    song_skip_rates,
    song_stats,
    user_skip_rates,
    with_title_artist,
)
from encore.operators.summary import user_listening_summary
from encore.operators.survival import listener_survival
from encore.operators.taste import (
    artist_loyalty_scores,
    artist_play_stats,
    favorite_genre_changes,
    favorite_genre_distribution,
    favorite_song_per_user,
    favorites_from_counts,
    genre_hour_matrix,
    genre_loyalty_scores,
    genre_summary,
    genre_weekly_plays,
    loyal_users,
    loyalty_by_top_genre,
    loyalty_from_counts,
    loyalty_from_favorites,
    loyalty_from_totals,
    top_songs_per_genre,
    user_favorite_genres,
    user_genre_counts,
)
from encore.operators.history import favorite_genre_history
from encore.operators.payouts import artist_payout_shares
from encore.operators.recordings import similar_catalog_songs
from encore.operators.trends import song_trend_breaks
from encore.operators.weekly import listener_retention, weekly_song_chart

__all__ = [
    "artist_loyalty_scores",
    "artist_play_stats",
    "avg_listen_time_per_song",
    "bad_timestamp_count",
    "daily_listening_counts",
    "dataset_counts",
    "deduplicated_plays",
    "duplicate_catalog_keys",
    "enrich_listens",
    "favorite_genre_changes",
    "favorite_genre_distribution",
    "favorite_song_per_user",
    "favorites_from_counts",
    "genre_counts_of",
    "genre_hour_matrix",
    "genre_loyalty_scores",
    "genre_summary",
    "genre_weekly_plays",
    "hourly_histogram",
    "late_arrival_counts",
    "listener_profile_of",
    "listener_retention",
    "listening_cube",
    "listening_sessions",
    "listener_groups",
    "listener_survival",
    "loyal_users",
    "loyalty_by_top_genre",
    "loyalty_from_counts",
    "loyalty_from_favorites",
    "loyalty_from_totals",
    "loyalty_score_histogram",
    "loyalty_vs_night",
    "loyalty_vs_night_of",
    "night_count_histogram",
    "night_owl_favorite_genres",
    "night_owl_favorite_genres_of",
    "night_owls_both_rules",
    "night_owls_by_count",
    "night_owls_by_proportion",
    "night_play_counts",
    "night_play_proportions",
    "night_plays",
    "night_profile_from_saved",
    "night_profile_of",
    "night_share_histogram",
    "night_stats",
    "night_stats_of",
    "orphan_song_plays",
    "overlapping_plays",
    "parse_listens",
    "play_activity",
    "play_gaps",
    "preview_favorite_genres",
    "preview_most_loyal",
    "preview_night_owls_by_count",
    "preview_night_owls_by_proportion",
    "preview_top_songs",
    "proportions_from_stats",
    "show_rows",
    "song_listener_counts",
    "song_night_share",
    "song_recommendations",
    "song_skip_rates",
    "song_stats",
    "song_stats_of",
    "artist_payout_shares",
    "favorite_genre_history",
    "similar_catalog_songs",
    "song_trend_breaks",
    "timed_listens",
    "top_by_count",
    "top_night_owls",
    "top_rows",
    "top_songs_per_genre",
    "unified_catalog",
    "unit_histogram",
    "user_favorite_genres",
    "user_genre_counts",
    "user_hour_profile",
    "user_listening_summary",
    "user_night_profile",
    "user_play_totals",
    "user_skip_rates",
    "valid_listens",
    "warn_bad_timestamps",
    "weekly_song_chart",
    "with_catalog",
    "with_play_hour",
    "with_title_artist",
]
