"""Reference SQL (DuckDB dialect) for the game-log jobs, used as test oracles.

Each constant states what the job of the same name returns over views named
after the input tables.
"""

VALID_GAMES = """
SELECT file_name, dataset_name, game_length,
       CASE WHEN winner IN ('black', 'white') THEN winner ELSE 'none' END AS winner,
       event_time
FROM game_log
WHERE dataset_name IS NOT NULL AND game_length IS NOT NULL AND game_length >= 0
"""

GAME_TABLE_TEXT = f"""
SELECT file_name,
       '(' || file_name || ',' || dataset_name || ',' || CAST(game_length AS VARCHAR) || ',' || winner || ','
           || strftime(timezone('UTC', event_time), '%Y-%m-%d %H:%M:%S') || ')' AS line,
       CAST(epoch_ms(date_trunc('second', event_time)) AS BIGINT) AS event_millis
FROM ({VALID_GAMES}) g
"""

LENGTH_STATS = f"""
WITH g AS ({VALID_GAMES}),
a AS (SELECT dataset_name, count(*) AS n, max(game_length) AS mx, min(game_length) AS mn,
             CAST(sum(game_length) AS BIGINT) AS s FROM g GROUP BY dataset_name)
SELECT dataset_name, stat, value FROM (
  SELECT dataset_name, 'count' AS stat, CAST(n AS BIGINT) AS value FROM a
  UNION ALL SELECT dataset_name, 'max', CAST(mx AS BIGINT) FROM a
  UNION ALL SELECT dataset_name, 'mean', CAST(s // n AS BIGINT) FROM a
  UNION ALL SELECT dataset_name, 'min', CAST(mn AS BIGINT) FROM a)
ORDER BY dataset_name, stat
"""

OUTCOME_COUNTS = f"""
WITH g AS ({VALID_GAMES})
SELECT dataset_name, winner, CAST(count(*) AS BIGINT) AS games,
       CAST(sum(count(*)) OVER (PARTITION BY dataset_name) AS BIGINT) AS total
FROM g GROUP BY dataset_name, winner
"""

WIN_SHARES = f"""
SELECT dataset_name, winner, CAST(CAST(games AS DOUBLE) / total AS FLOAT) AS share
FROM ({OUTCOME_COUNTS}) c ORDER BY dataset_name, winner
"""

HOURLY_PARTIALS = f"""
WITH g AS ({VALID_GAMES})
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
       dataset_name,
       CAST(count(*) AS BIGINT) AS n,
       CAST(sum(game_length) AS BIGINT) AS length_sum,
       CAST(min(game_length) AS BIGINT) AS length_min,
       CAST(max(game_length) AS BIGINT) AS length_max,
       CAST(count(*) FILTER (WHERE winner = 'black') AS BIGINT) AS black,
       CAST(count(*) FILTER (WHERE winner = 'white') AS BIGINT) AS white,
       CAST(count(*) FILTER (WHERE winner = 'none') AS BIGINT) AS none
FROM g GROUP BY 1, 2, 3
"""

HOURLY_LENGTH_STATS = f"""
WITH p AS ({HOURLY_PARTIALS})
SELECT window_start, window_end, dataset_name, 'count' AS stat, n AS value FROM p
UNION ALL SELECT window_start, window_end, dataset_name, 'max', length_max FROM p
UNION ALL SELECT window_start, window_end, dataset_name, 'mean', length_sum // n FROM p
UNION ALL SELECT window_start, window_end, dataset_name, 'min', length_min FROM p
"""

HOURLY_WIN_SHARES = f"""
WITH p AS ({HOURLY_PARTIALS})
SELECT window_start, window_end, dataset_name, 'black' AS winner, CAST(CAST(black AS DOUBLE) / n AS FLOAT) AS share FROM p
UNION ALL SELECT window_start, window_end, dataset_name, 'white', CAST(CAST(white AS DOUBLE) / n AS FLOAT) FROM p
UNION ALL SELECT window_start, window_end, dataset_name, 'none', CAST(CAST(none AS DOUBLE) / n AS FLOAT) FROM p
"""

HOURLY_OUTCOME_COUNTS = f"""
SELECT window_start, window_end, dataset_name, black, white, none, n FROM ({HOURLY_PARTIALS}) p
"""

LENGTH_BASELINE = """
SELECT regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 1) AS dataset_name,
       regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 2) AS stat,
       CAST(regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 3) AS BIGINT) AS value
FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM stat_lines WHERE report = 'lengths')
WHERE t <> ''
"""

SHARE_BASELINE = """
SELECT regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 1) AS dataset_name,
       regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 2) AS winner,
       CAST(regexp_extract(t, '^\\(([^,]*),([^,]*),([^,]*)\\)$', 3) AS FLOAT) AS share
FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM stat_lines WHERE report = 'shares')
WHERE t <> ''
"""

COMPARE_LENGTHS = f"""
SELECT h.window_start, h.window_end, h.dataset_name, h.stat,
       h.value AS stream_value, b.value AS batch_value, abs(h.value - b.value) AS diff
FROM ({HOURLY_LENGTH_STATS}) h JOIN ({LENGTH_BASELINE}) b USING (dataset_name, stat)
"""

COMPARE_SHARES = f"""
SELECT h.window_start, h.window_end, h.dataset_name, h.winner,
       h.share AS stream_share, b.share AS batch_share, CAST(abs(h.share - b.share) AS FLOAT) AS diff
FROM ({HOURLY_WIN_SHARES}) h JOIN ({SHARE_BASELINE}) b USING (dataset_name, winner)
"""

RUNNING_TOTALS = f"""
SELECT dataset_name, window_end AS forecast_start,
       sum(n) OVER w AS tn, sum(length_sum) OVER w AS ts,
       sum(black) OVER w AS tb, sum(white) OVER w AS tw, sum(none) OVER w AS tnone
FROM ({HOURLY_PARTIALS}) p
WHERE dataset_name IN ('KGS', 'GoGoD')
WINDOW w AS (PARTITION BY dataset_name ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FORECAST_MEAN = f"""
SELECT dataset_name, forecast_start, CAST(ts // tn AS BIGINT) AS predicted_mean FROM ({RUNNING_TOTALS}) t
"""

FORECAST_SHARES = f"""
WITH t AS ({RUNNING_TOTALS})
SELECT dataset_name, forecast_start, 'black' AS winner, CAST(CAST(tb AS DOUBLE) / tn AS FLOAT) AS predicted_share FROM t
UNION ALL SELECT dataset_name, forecast_start, 'white', CAST(CAST(tw AS DOUBLE) / tn AS FLOAT) FROM t
UNION ALL SELECT dataset_name, forecast_start, 'none', CAST(CAST(tnone AS DOUBLE) / tn AS FLOAT) FROM t
"""

REPORT_LINES = f"""
SELECT window_start, dataset_name, 'compare' AS kind, stat,
       'stream-1h-stat: ' || rpad(s, CAST(greatest(length(s), 20) AS INTEGER), ' ') || ', batch-stat: '
         || rpad(b, CAST(greatest(length(b), 20) AS INTEGER), ' ') || ', diff: ' || CAST(diff AS VARCHAR) AS line
FROM (SELECT *, '(' || dataset_name || ',' || stat || ',' || CAST(stream_value AS VARCHAR) || ')' AS s,
                '(' || dataset_name || ',' || stat || ',' || CAST(batch_value AS VARCHAR) || ')' AS b
      FROM ({COMPARE_LENGTHS}) c)
UNION ALL
SELECT forecast_start - INTERVAL 1 HOUR, dataset_name, 'forecast', 'mean',
       'Predicted ' || dataset_name || ' mean game length for the next hour: ' || CAST(predicted_mean AS VARCHAR)
FROM ({FORECAST_MEAN}) f
"""

GAME_LOG_REJECTS = """
SELECT file_name, dataset_name, game_length, winner, event_time, received_at,
       CASE WHEN dataset_name IS NULL THEN 'null_dataset'
            WHEN game_length IS NULL THEN 'null_length'
            ELSE 'negative_length' END AS reason
FROM game_log
WHERE dataset_name IS NULL OR game_length IS NULL OR game_length < 0
"""

GAME_LOG_LOAD = VALID_GAMES

GAME_LOG_RESENDS = """
WITH r AS (
  SELECT dataset_name, file_name, count(*) AS n,
         count(DISTINCT (game_length, winner, event_time, received_at)) AS versions
  FROM game_log GROUP BY ALL
)
SELECT dataset_name, count(*) AS records, count(*) FILTER (n > 1) AS redelivered,
       sum(n - versions)::BIGINT AS exact_repeats, sum(versions - 1)::BIGINT AS resends
FROM r GROUP BY ALL
"""

CURRENT_GAMES = """
SELECT file_name, dataset_name, game_length, CASE WHEN winner IN ('black', 'white') THEN winner ELSE 'none' END AS winner,
       event_time, received_at
FROM game_log
WHERE dataset_name IS NOT NULL AND game_length >= 0
QUALIFY row_number() OVER (
  PARTITION BY file_name
  ORDER BY received_at DESC, event_time DESC, game_length DESC, dataset_name DESC,
           CASE WHEN winner IN ('black', 'white') THEN winner ELSE 'none' END DESC) = 1
"""

FORECAST_BACKTEST = f"""
WITH f AS (
  SELECT dataset_name, forecast_start, 'mean' AS stat, predicted_mean::DOUBLE AS predicted FROM ({FORECAST_MEAN})
  UNION ALL
  SELECT dataset_name, forecast_start, winner, predicted_share::DOUBLE FROM ({FORECAST_SHARES})
), o AS (
  SELECT dataset_name, window_start AS forecast_start, stat, value::DOUBLE AS observed FROM ({HOURLY_LENGTH_STATS}) WHERE stat = 'mean'
  UNION ALL
  SELECT dataset_name, window_start, winner, share::DOUBLE FROM ({HOURLY_WIN_SHARES})
)
SELECT dataset_name, forecast_start, stat, predicted, observed, abs(predicted - observed) AS error
FROM f JOIN o USING (dataset_name, forecast_start, stat)
"""
