"""One job per named analysis, over a folder of Parquet tables.

Each job takes a session and a folder holding ``listens.parquet``,
``tracks.parquet``, ``fav_genre_saved.parquet`` and ``night_owl_saved.parquet``
and returns the result DataFrame, lazily unless its documentation says
otherwise.  Jobs that write files put them in a fresh folder under the shared
checkpoint folder (see :mod:`encore.plans.shared`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore import operators as op
from encore.params import DEFAULTS
from encore.plans import reports
from encore.plans.shared import run_folder
from encore import sources
from encore.sources import load, table_path


def _plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "listens")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "tracks")


def _saved_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sources.conform_saved_favorites(load(spark, tables_dir, "fav_genre_saved"))


def _saved_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    return op.night_profile_from_saved(
        sources.conform_saved_night(load(spark, tables_dir, "night_owl_saved"))
    )


# Preparation and enrichment


def parse_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play, unchanged, plus ``ts``: its valid play time, or NULL."""
    return op.parse_listens(_plays(spark, tables_dir))


def enrich_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with title, artist, genre and mood of each catalog row of its song."""
    return op.enrich_listens(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def dataset_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``total_logs`` and ``total_songs``, the row counts of both inputs."""
    return op.dataset_counts(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def valid_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with a valid time, columns unchanged plus ``hour`` and ``is_night``."""
    return op.valid_listens(_plays(spark, tables_dir))


def bad_timestamp_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts plays without a valid time, warning when there are any."""
    bad = op.warn_bad_timestamps(_plays(spark, tables_dir))
    return spark.createDataFrame([(bad,)], "bad_timestamps bigint")


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: plays received, those without a valid time, and those that arrived more
    than an hour after their play time."""
    return op.late_arrival_counts(_plays(spark, tables_dir))


def orphan_song_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Played song ids that match no catalog row, with plays and distinct listeners."""
    return op.orphan_song_plays(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def duplicate_catalog_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song ids found on two or more catalog rows: how many rows, how many distinct non-null
    genres, and whether all rows are identical (NULLs equal)."""
    return op.duplicate_catalog_keys(_catalog(spark, tables_dir))


# Genre taste


def user_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched plays per ``(user_id, genre)``; unknown songs fall under a NULL genre."""
    return op.user_genre_counts(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def user_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most-played genre and its enriched plays (a NULL user is one user)."""
    return op.user_favorite_genres(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def genre_loyalty_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: favourite genre, its plays, all enriched plays and their ratio."""
    return op.genre_loyalty_scores(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def loyal_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loyalty rows whose score is strictly above ``threshold``; NULL never qualifies."""
    return op.loyal_users(genre_loyalty_scores(spark, tables_dir), DEFAULTS.loyalty_min)


def user_play_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw log per user id (a NULL user is one user), bad timestamps included."""
    return op.user_play_totals(_plays(spark, tables_dir))


def favorite_genre_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners (non-null users) per favourite genre."""
    return op.favorite_genre_distribution(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def loyalty_by_top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and mean loyalty score per favourite genre, over non-null scores."""
    return op.loyalty_by_top_genre(genre_loyalty_scores(spark, tables_dir))


def genre_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: enriched plays, distinct listeners, mean listen time and fans."""
    return op.genre_summary(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def artist_play_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist (non-null, exact text): enriched plays, distinct listeners, distinct songs
    and mean listen time."""
    return op.artist_play_stats(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def artist_loyalty_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null user: the most played artist among enriched plays with a known artist (ties
    to the greatest name), its plays, the user's enriched plays with a known artist, and their
    ratio."""
    return op.artist_loyalty_scores(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def genre_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched plays with a valid time per ``(genre, hour)``; empty pairs are absent."""
    return op.genre_hour_matrix(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def top_songs_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten songs with most enriched plays in each non-null genre, ranked 1 to 10."""
    return op.top_songs_per_genre(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def favorite_song_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most played song (ties to the greatest song id) and its plays."""
    return op.favorite_song_per_user(_plays(spark, tables_dir))


def conform_saved_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved favourites with canonical columns ``user_id, genre, plays``."""
    return _saved_favorites(spark, tables_dir)


def loyalty_from_favorites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild loyalty from saved favourites (``user_id, genre, plays``) and valid plays."""
    return op.loyalty_from_favorites(_saved_favorites(spark, tables_dir), _plays(spark, tables_dir))


def favorite_genre_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved favourite genre against the one computed from the current log."""
    return op.favorite_genre_changes(
        _saved_favorites(spark, tables_dir), _plays(spark, tables_dir), _catalog(spark, tables_dir)
    )


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null user: plays, valid plays, night plays and share, favourite genre with its
    plays, and loyalty (favourite plays / enriched plays)."""
    return op.user_listening_summary(_plays(spark, tables_dir), _catalog(spark, tables_dir))


# Songs


def avg_listen_time_per_song(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean listen time and play count per played song, with title and artist, most played first."""
    return op.avg_listen_time_per_song(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def song_night_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null song id: plays, plays with a valid time, night plays and night share."""
    return op.song_night_share(_plays(spark, tables_dir))


def song_skip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null song id: plays with a usable duration, skips among them and the skip share."""
    return op.song_skip_rates(_plays(spark, tables_dir))


def user_skip_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null user id: plays with a usable duration, skips among them and the skip share."""
    return op.user_skip_rates(_plays(spark, tables_dir))


def genre_weekly_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched plays with a valid time per genre (NULL is one genre) and week."""
    return op.genre_weekly_plays(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def listening_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null user with a valid play: ``sessions`` and ``mean_session_sec``, the mean
    time from a session's first to its last play (0 for one-play sessions)."""
    return op.listening_sessions(_plays(spark, tables_dir))


def song_listener_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null song id: plays and the exact number of distinct non-null listeners."""
    return op.song_listener_counts(_plays(spark, tables_dir))


# Night listening


def night_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays in the night window, columns unchanged plus ``ts`` and ``hour_of_day``."""
    return op.night_plays(_plays(spark, tables_dir))


def night_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night plays per user (a NULL user is one user); users without one are absent."""
    return op.night_play_counts(_plays(spark, tables_dir))


def night_owls_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night counts of at least ``minimum``, most first (ties by user id)."""
    return op.night_owls_by_count(night_play_counts(spark, tables_dir))


def night_play_proportions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Night share of all plays for each user with a night play."""
    return op.night_play_proportions(_plays(spark, tables_dir))


def night_owls_by_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of at least ``minimum``, highest first (ties by user id); NULL never qualifies."""
    return op.night_owls_by_proportion(night_play_proportions(spark, tables_dir))


def night_owls_both_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users meeting both the count rule and the share rule."""
    return op.night_owls_both_rules(night_play_proportions(spark, tables_dir))


def night_owl_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """night_owl_favorite_genres of the log, with favourites and night counts from one chain of
    aggregates over one scan."""
    return op.night_owl_favorite_genres_of(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def user_night_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every non-null user with a valid play: valid plays, night plays and night share."""
    return op.user_night_profile(_plays(spark, tables_dir))


def night_profile_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved night table repaired: integer night counts and filled-in shares."""
    return _saved_night(spark, tables_dir)


# Charts


def hourly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays with a valid time per hour of day; always 24 rows, zero-filled."""
    return op.hourly_histogram(_plays(spark, tables_dir))


def night_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per night-play count in unit bins from 0, empty bins included.

    Runs one small job to find the largest night count.
    """
    return op.night_count_histogram(user_night_profile(spark, tables_dir))


def night_count_histogram_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per night-play count of the repaired saved night table, in unit bins from 0.

    Runs one small job to find the largest night count.
    """
    return op.night_count_histogram(_saved_night(spark, tables_dir))


def top_night_owls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with the most night plays (ties by user id); no minimum applies."""
    return op.top_night_owls(user_night_profile(spark, tables_dir))


def top_night_owls_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty users with the most night plays in the repaired saved night table."""
    return op.top_night_owls(_saved_night(spark, tables_dir))


def loyalty_vs_night(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point per loyalty row: loyalty score and night share, missing values as 0.0.

    Both come from one chain of aggregates over one scan of the log.
    """
    return op.loyalty_vs_night_of(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def loyalty_score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per tenth of the loyalty score, over rows with a non-null score."""
    return op.loyalty_score_histogram(genre_loyalty_scores(spark, tables_dir))


def night_share_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per tenth of the night share of the night profile."""
    return op.night_share_histogram(user_night_profile(spark, tables_dir))


def user_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid plays per non-null user and hour of day; empty hours are absent."""
    return op.user_hour_profile(_plays(spark, tables_dir))


def daily_listening_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day of a valid play time: plays, distinct listeners and night plays."""
    return op.daily_listening_counts(_plays(spark, tables_dir))


# Numbered plays, weeks and the unified catalog


def deduplicated_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per numbered play: the delivery received last."""
    return op.deduplicated_plays(load(spark, tables_dir, "play_deliveries"))


def overlapping_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listener: plays, those that overlap another, and the most at one moment."""
    return op.overlapping_plays(load(spark, tables_dir, "play_deliveries"))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first play and later week: how many of its listeners play then."""
    return op.listener_retention(_plays(spark, tables_dir))


def weekly_song_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most played songs of each week with their rank in the week before."""
    return op.weekly_song_chart(_plays(spark, tables_dir))


def unified_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog with one row per song and one spelling per genre."""
    return op.unified_catalog(_catalog(spark, tables_dir))


# What listeners may like, how long they stay, and when songs rise or fall


def song_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten songs for every listener, from plays before the log's last week."""
    return op.song_recommendations(_plays(spark, tables_dir), _catalog(spark, tables_dir), "2025-03-25")


def listener_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of night owls and of other listeners who still play after so many days."""
    return op.listener_survival(_plays(spark, tables_dir))


def song_trend_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song, the stretches of days in which its share of all plays stayed level."""
    return op.song_trend_breaks(_plays(spark, tables_dir))


def listener_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight groups of listeners with like taste and hours; writes a table that describes them."""
    found, described = op.listener_groups(_plays(spark, tables_dir), _catalog(spark, tables_dir))
    described.write.parquet(run_folder(spark, "listener_groups"))
    return found


def listening_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and estimated listeners by every subset of genre, mood, day and hour."""
    return op.listening_cube(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def artist_payout_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each artist's share of the fees, by pooled plays and by each listener's own plays."""
    return op.artist_payout_shares(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def favorite_genre_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each listener's favourite genre stayed the same."""
    return op.favorite_genre_history(_plays(spark, tables_dir), _catalog(spark, tables_dir))


def similar_catalog_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One recording id for all catalog songs that are the same but for misspellings."""
    return op.similar_catalog_songs(_catalog(spark, tables_dir))


# Previews: each prints its rows untruncated, then returns them.


def preview_favorite_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the ten favourite-genre rows with the smallest user ids."""
    return op.show_rows(op.preview_favorite_genres(user_favorite_genres(spark, tables_dir)))


def preview_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the ten most played songs with their titles and artists."""
    plays, catalog = _plays(spark, tables_dir), _catalog(spark, tables_dir)
    table = op.with_title_artist(op.song_stats(plays), catalog)
    return op.show_rows(op.preview_top_songs(table))


def preview_most_loyal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the ten highest loyalty scores."""
    return op.show_rows(op.preview_most_loyal(genre_loyalty_scores(spark, tables_dir)))


def preview_night_owls_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the ten night owls with the most night plays."""
    return op.show_rows(op.preview_night_owls_by_count(night_owls_by_count(spark, tables_dir)))


def preview_night_owls_by_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print and return the ten night owls with the highest night share."""
    return op.show_rows(
        op.preview_night_owls_by_proportion(night_owls_by_proportion(spark, tables_dir))
    )


# Approximate statistics


def approx_song_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null song id: exact plays and approximate distinct non-null listeners."""
    return op.approx_song_listeners(_plays(spark, tables_dir))


def approx_song_duration_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song: a duration whose rank is within ``1 / accuracy`` of the median rank."""
    return op.approx_song_duration_median(_plays(spark, tables_dir))


def approx_top_night_owls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the twenty non-null users with most night plays, with estimated counts."""
    return op.approx_top_night_owls(_plays(spark, tables_dir))


# Jobs with side effects: they run when called and write under the shared folder.


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the batch analysis now; returns rows written per folder."""
    return reports.analysis_report(
        spark,
        table_path(tables_dir, "listens"),
        table_path(tables_dir, "tracks"),
        run_folder(spark, "analysis_report"),
    )


def chart_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the chart tables now; returns rows written per chart."""
    return reports.chart_data_report(
        spark,
        table_path(tables_dir, "listens"),
        load(spark, tables_dir, "fav_genre_saved"),
        run_folder(spark, "chart_data_report"),
    )


def clean_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits the log now; returns the written table of valid plays."""
    return reports.clean_listens(
        spark, table_path(tables_dir, "listens"), run_folder(spark, "clean_listens")
    )


def chart_data_from_saved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the chart tables that need no play log now; returns loyalty against night share."""
    loyalty, night = load(spark, tables_dir, "loyalty_saved"), load(spark, tables_dir, "night_owl_saved")
    return reports.chart_data_from_saved(spark, loyalty, night, run_folder(spark, "chart_data_from_saved"))
