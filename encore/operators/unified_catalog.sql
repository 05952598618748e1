-- Reference result of the unified_catalog analysis, in DuckDB SQL over the view tracks.
WITH keyed AS (
    SELECT *, regexp_replace(lower(strip_accents(translate(
               genre,
               'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ０１２３４５６７８９',
               'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789'))), '[^\p{L}\p{N}]', '', 'g') AS key
    FROM tracks
),
spellings AS (
    SELECT key, genre, count(DISTINCT song_id) AS songs
    FROM keyed WHERE key <> '' GROUP BY ALL
),
names AS (
    SELECT key, genre AS name
    FROM spellings
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY songs DESC, genre DESC) = 1
)
SELECT song_id, max(title) AS title, max(artist) AS artist, max(name) AS genre, max(mood) AS mood
FROM keyed LEFT JOIN names USING (key)
GROUP BY song_id
