-- Reference result of the deduplicated_plays analysis, in DuckDB SQL over the view play_deliveries.
SELECT play_id, user_id, song_id, "timestamp", duration_sec, received_at
FROM play_deliveries
QUALIFY row_number() OVER (
    PARTITION BY play_id
    ORDER BY received_at DESC, duration_sec DESC NULLS LAST, "timestamp" DESC NULLS LAST,
             song_id DESC NULLS LAST, user_id DESC NULLS LAST
) = 1
