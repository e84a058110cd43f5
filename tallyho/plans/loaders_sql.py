"""Expected-result SQL (DuckDB dialect) for the loader and record-shaping jobs."""

STORED_BIDS_SQL = "SELECT auction_id, seq, buyer_id, price, time FROM auction_bids"

RUNTIME_SCHEMA_PEOPLE_SQL = r"""
SELECT string_split(value, ',')[1] AS name,
       CASE WHEN len(string_split(value, ',')) >= 2
            THEN regexp_replace(string_split(value, ',')[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END AS age
FROM people_lines
"""

PEOPLE_NAME_TEXT_SQL = "SELECT 'Name: ' || string_split(value, ',')[1] AS text FROM people_lines"

NESTED_METRICS_SQL = "SELECT d1, d2, d3, {'m1': m1, 'm2': m2, 'm3': m3} AS metric FROM dimension_rows"
