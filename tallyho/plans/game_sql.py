"""Expected-result SQL (DuckDB dialect) stating what each batch game job returns.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare bags of rows with the Spark jobs. They are
written the straightforward way (one global sort per user or team where the
Spark jobs split work into slices), which makes them an independent check.
"""

# Typed, valid events of game_messages: split on every comma, trim characters
# up to U+0020, strict integers, timestamps inside years 0001..9999.
def valid_events_cte(table: str, carry: str) -> str:
    return rf"""
parts AS (
  SELECT {carry}, string_split(value, ',') AS p FROM {table}
), fields AS (
  SELECT {carry}, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS "user",
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS score_s,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts_s
  FROM parts
), typed AS (
  SELECT {carry}, n, "user", team,
         CASE WHEN regexp_full_match(score_s, '[+-]?[0-9]+') THEN TRY_CAST(score_s AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(ts_s, '[+-]?[0-9]+') THEN TRY_CAST(ts_s AS BIGINT) END AS timestamp_ms
  FROM fields
), events AS (
  SELECT {carry}, "user", team, score, timestamp_ms, epoch_ms(timestamp_ms) AS event_time
  FROM typed
  WHERE n >= 4 AND score IS NOT NULL AND timestamp_ms IS NOT NULL
    AND timestamp_ms BETWEEN -62135596800000 AND 253402300799999
)
"""


VALID_EVENTS_CTE = valid_events_cte("game_messages", "message_id, publish_time")

PARSED_GAME_EVENTS_SQL = "WITH " + VALID_EVENTS_CTE + "SELECT * FROM events"

PARSE_COUNTS_SQL = (
    "WITH " + VALID_EVENTS_CTE + """
SELECT (SELECT count(*) FROM game_messages) AS lines,
       (SELECT count(*) FROM events) AS valid,
       (SELECT count(*) FROM game_messages) - (SELECT count(*) FROM events) AS dropped
"""
)

USER_TOTALS_SQL = (
    "WITH " + VALID_EVENTS_CTE + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score,
       'user: ' || "user" || ', total_score: ' || CAST(CAST(sum(score) AS BIGINT) AS VARCHAR) AS text
FROM events GROUP BY "user"
"""
)

TEAM_TOTALS_SQL = (
    "WITH " + VALID_EVENTS_CTE + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY team
"""
)


def _hourly_team_totals(start_ms: int, stop_ms: int) -> str:
    return (
        "WITH " + VALID_EVENTS_CTE + f""", w AS (
  SELECT team, score,
         epoch_ms(timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) AS window_start
  FROM events WHERE timestamp_ms > {start_ms} AND timestamp_ms < {stop_ms}
)
SELECT team, window_start,
       strftime((window_start AT TIME ZONE 'UTC') AT TIME ZONE 'America/Los_Angeles', '%Y-%m-%d %H:%M:%S.%g') AS window_label,
       CAST(sum(score) AS BIGINT) AS total_score
FROM w GROUP BY team, window_start
"""
    )


# Defaults 1970-01-01 00:00 and 2100-01-01 00:00 Los Angeles time.
HOURLY_TEAM_TOTALS_SQL = _hourly_team_totals(28800000, 4102473600000)
# 2026-10-31 22:00 and 2026-11-01 02:30 Los Angeles time (05:00 and 10:30 UTC).
HOURLY_TEAM_TOTALS_IN_RANGE_SQL = _hourly_team_totals(1793509200000, 1793529000000)

SPAMMY_USERS_SQL = (
    "WITH " + VALID_EVENTS_CTE + """, t AS (
  SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY "user"
)
SELECT "user", total_score, (SELECT avg(total_score) FROM t) AS mean_total
FROM t WHERE total_score > 2.5 * (SELECT avg(total_score) FROM t)
"""
)

_WINDOW_FLAGS_CTE = """, we AS (
  SELECT *, epoch_ms(timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) AS window_start FROM events
), ut AS (
  SELECT window_start, "user", CAST(sum(score) AS BIGINT) AS total_score FROM we GROUP BY window_start, "user"
), m AS (
  SELECT window_start, avg(total_score) AS mean_total FROM ut GROUP BY window_start
), flagged AS (
  SELECT ut.window_start, ut."user", ut.total_score, m.mean_total
  FROM ut JOIN m USING (window_start) WHERE ut.total_score > 2.5 * m.mean_total
)
"""

SPAMMY_USERS_PER_WINDOW_SQL = "WITH " + VALID_EVENTS_CTE + _WINDOW_FLAGS_CTE + "SELECT * FROM flagged"

EVENTS_WITHOUT_SPAMMERS_SQL = (
    "WITH " + VALID_EVENTS_CTE + _WINDOW_FLAGS_CTE + """
SELECT message_id, "user", team, score, window_start FROM we
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.window_start = we.window_start AND f."user" = we."user")
"""
)

HOURLY_CLEAN_TEAM_TOTALS_SQL = (
    "WITH " + VALID_EVENTS_CTE + _WINDOW_FLAGS_CTE + """
SELECT team, window_start, CAST(sum(score) AS BIGINT) AS total_score FROM we
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.window_start = we.window_start AND f."user" = we."user")
GROUP BY team, window_start
"""
)

_SESSIONS_CTE = """, o AS (
  SELECT "user", timestamp_ms AS t,
         CASE WHEN lag(timestamp_ms) OVER (PARTITION BY "user" ORDER BY timestamp_ms) IS NULL
                OR timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY "user" ORDER BY timestamp_ms) >= 300000
              THEN 1 ELSE 0 END AS is_new
  FROM events
), s AS (
  SELECT *, sum(is_new) OVER (PARTITION BY "user" ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o
), sessions AS (
  SELECT "user", epoch_ms(min(t)) AS session_start, epoch_ms(max(t) + 300000) AS session_end,
         count(*) AS events, CAST(floor((max(t) + 300000 - min(t)) / 60000) AS BIGINT) AS duration_minutes,
         max(t) + 300000 AS end_ms
  FROM s GROUP BY "user", sid
)
"""

USER_SESSIONS_SQL = (
    "WITH " + VALID_EVENTS_CTE + _SESSIONS_CTE
    + 'SELECT "user", session_start, session_end, events, duration_minutes FROM sessions'
)

MEAN_SESSION_DURATION_SQL = (
    "WITH " + VALID_EVENTS_CTE + _SESSIONS_CTE + """
SELECT epoch_ms((end_ms - 1) - ((((end_ms - 1) % 1800000) + 1800000) % 1800000)) AS window_start,
       avg(duration_minutes) AS mean_duration, count(*) AS sessions
FROM sessions GROUP BY 1
"""
)


def _crossings(keys: str, threshold: int = 5000) -> str:
    return f"""
, r AS (
  SELECT {keys}, timestamp_ms, message_id, score,
         sum(score) OVER (PARTITION BY {keys} ORDER BY timestamp_ms, message_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM ev
), lv AS (
  SELECT *, total - score AS old,
         CASE WHEN total >= 0 THEN total // {threshold} ELSE -((-total) // {threshold}) END AS new_level,
         CASE WHEN total - score >= 0 THEN (total - score) // {threshold}
              ELSE -((score - total) // {threshold}) END AS old_level
  FROM r
)
SELECT {keys},
       row_number() OVER (PARTITION BY {keys} ORDER BY timestamp_ms, message_id, total) AS crossing_no,
       CAST(total AS BIGINT) AS total_score
FROM lv WHERE old_level < new_level
"""


THRESHOLD_CROSSINGS_SQL = "WITH " + VALID_EVENTS_CTE + ", ev AS (SELECT * FROM events)" + _crossings("team")

THRESHOLD_CROSSINGS_PER_WINDOW_SQL = (
    "WITH " + VALID_EVENTS_CTE
    + ", ev AS (SELECT *, epoch_ms(timestamp_ms - (((timestamp_ms % 3600000) + 3600000) % 3600000)) AS window_start FROM events)"
    + _crossings("window_start, team")
)

USER_SESSION_SUMMARY_SQL = (
    "WITH " + VALID_EVENTS_CTE + _SESSIONS_CTE + """
SELECT "user", count(*) AS sessions, CAST(sum(events) AS BIGINT) AS events,
       avg(duration_minutes) AS mean_duration, max(duration_minutes) AS longest_minutes
FROM sessions GROUP BY "user"
"""
)

FLAGGED_USER_COUNTS_SQL = (
    "WITH " + VALID_EVENTS_CTE + _WINDOW_FLAGS_CTE + """
, totals AS (SELECT window_start, "user", sum(score) AS total FROM we GROUP BY ALL)
SELECT window_start, count(*) AS users, avg(CAST(total AS DOUBLE)) AS mean_total,
       (SELECT count(*) FROM flagged f WHERE f.window_start = t.window_start) AS flagged_users
FROM totals t GROUP BY window_start
"""
)

LEAGUE_TABLE_SQL = (
    "WITH clean AS (" + HOURLY_CLEAN_TEAM_TOTALS_SQL + """)
, listed AS (
  SELECT h.window_start, c.team, CAST(sum(c.total_score) AS BIGINT) AS season_score,
         CAST(coalesce(sum(c.total_score) FILTER (c.window_start = h.window_start), 0) AS BIGINT) AS hour_score
  FROM (SELECT DISTINCT window_start FROM clean) h JOIN clean c ON c.window_start <= h.window_start
  GROUP BY h.window_start, c.team)
SELECT *, rank() OVER (PARTITION BY window_start ORDER BY season_score DESC) AS place FROM listed
"""
)

# Hourly lateness of valid events, with a two-hour allowed lateness.
LATENESS_REPORT_SQL = (
    "WITH " + VALID_EVENTS_CTE + """
, timed AS (
  SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS window_start, score,
         epoch_us(publish_time) - epoch_us(event_time) AS delay_us,
         epoch_us(publish_time) - epoch_us(time_bucket(INTERVAL 1 HOUR, event_time)) - 3600000000 AS past_end_us
  FROM events
)
SELECT window_start, count(*) AS messages,
       count(*) FILTER (past_end_us >= 0) AS after_end,
       count(*) FILTER (past_end_us >= 7200000000) AS too_late,
       coalesce(sum(score) FILTER (past_end_us >= 7200000000), 0)::BIGINT AS lost_score,
       quantile_disc(delay_us, 0.99) AS p99_delay_us
FROM timed GROUP BY window_start
"""
)

PLAYER_RETENTION_SQL = (
    "WITH " + VALID_EVENTS_CTE + """, days AS (
  SELECT DISTINCT "user", CAST(timezone('America/Los_Angeles', timezone('UTC', event_time)) AS DATE) AS day FROM events
), firsts AS (
  SELECT "user", min(day) AS first_day FROM days GROUP BY "user"
), sizes AS (
  SELECT first_day, count(*) AS new_users FROM firsts GROUP BY first_day
)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_later, new_users,
       count(*) AS active_users, count(*) / new_users AS retention
FROM days JOIN firsts USING ("user") JOIN sizes USING (first_day)
GROUP BY first_day, day, new_users
"""
)

HOURLY_TOTALS_UPKEEP_SQL = (
    "WITH " + valid_events_cte("scripted_messages", "batch_no, attributes") + """, dated AS (
  SELECT *, CASE WHEN regexp_full_match(attributes['timestamp_ms'], '[+-]?[0-9]+')
                 THEN TRY_CAST(attributes['timestamp_ms'] AS BIGINT) END AS sent_ms
  FROM events
)
SELECT team, timezone('UTC', time_bucket(INTERVAL 1 HOUR, epoch_ms(sent_ms))) AS window_start, CAST(sum(score) AS BIGINT) AS total_score,
       count(DISTINCT batch_no) AS deliveries, max(batch_no) AS last_batch
FROM dated WHERE sent_ms BETWEEN -62135596800000 AND 253402300799999
GROUP BY team, window_start
"""
)
