"""Expected-result SQL (DuckDB dialect) stating what each text job returns.

Words are found with ``regexp_extract_all`` on runs of letters (``\\p{L}+``),
an independent formulation of the Spark jobs' split on non-letters.
"""

WORDS_CTE = r"""
w AS (
  SELECT path, line_no, unnest(regexp_extract_all(value, '\p{L}+')) AS word,
         generate_subscripts(regexp_extract_all(value, '\p{L}+'), 1) AS position
  FROM corpus_lines
)
"""

EXTRACTED_WORDS_SQL = "WITH " + WORDS_CTE + "SELECT path, line_no, CAST(position AS INTEGER) AS position, word FROM w"

WORD_COUNTS_SQL = (
    "WITH " + WORDS_CTE
    + "SELECT word, count(*) AS count, word || ': ' || CAST(count(*) AS VARCHAR) AS text FROM w GROUP BY word"
)

LINE_VALUE_COUNTS_SQL = "SELECT value, count(*) AS count FROM corpus_lines GROUP BY value"

LINE_METRICS_SQL = r"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '') AS empty_lines,
       CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS length_sum,
       CAST(min(length(value)) AS BIGINT) AS length_min,
       CAST(max(length(value)) AS BIGINT) AS length_max
FROM corpus_lines
"""

FILTERED_WORD_COUNTS_SQL = (
    "WITH " + WORDS_CTE
    + "SELECT word, count(*) AS count FROM w WHERE regexp_full_match(word, 'Flourish|stomach') GROUP BY word"
)

WORD_FILTER_COUNTERS_SQL = (
    "WITH " + WORDS_CTE + """, d AS (SELECT DISTINCT word FROM w)
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'Flourish|stomach')) AS matched,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'Flourish|stomach')) AS unmatched
FROM d
"""
)

# lo = 2026-10-30 00:00:00 UTC = 1793318400000 ms; span one hour.
SPREAD_TIMES_SQL = """
SELECT path, line_no,
       epoch_ms(1793318400000 + CAST(('0x' || substr(md5(path || ':' || CAST(line_no AS VARCHAR)), 1, 12)) AS BIGINT) % 3600000) AS event_time
FROM corpus_lines
"""

WINDOWED_WORD_COUNTS_SQL = (
    "WITH " + WORDS_CTE + """, t AS (
  SELECT path, line_no,
         1793318400000 + CAST(('0x' || substr(md5(path || ':' || CAST(line_no AS VARCHAR)), 1, 12)) AS BIGINT) % 3600000 AS ms
  FROM corpus_lines
)
SELECT epoch_ms(t.ms - t.ms % 600000) AS window_start, w.word, count(*) AS count
FROM w JOIN t USING (path, line_no) GROUP BY 1, 2
"""
)

FORMATTED_WORD_COUNTS_SQL = (
    "WITH " + WORDS_CTE + "SELECT word, word || ': ' || CAST(count(*) AS VARCHAR) AS text FROM w GROUP BY word"
)

DISTINCTIVE_WORDS_SQL = "WITH " + WORDS_CTE + """
, counts AS (SELECT path, word, count(*) AS count FROM w GROUP BY path, word)
SELECT path, word, count, count(*) OVER (PARTITION BY word) AS files,
       count / sum(count) OVER (PARTITION BY path)
         * ln((SELECT count(DISTINCT path) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM counts
"""
