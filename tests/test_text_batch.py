"""Text jobs over the data folders, checked against expected-result SQL."""

import os

import pytest

from tallyho.plans import text, text_sql
from tests.helpers import assert_same_bag

CASES = [
    (text.extract_words, text_sql.EXTRACTED_WORDS_SQL),
    (text.udtf_flat_map, text_sql.EXTRACTED_WORDS_SQL),
    (text.word_count, text_sql.WORD_COUNTS_SQL),
    (text.count_per_element, text_sql.LINE_VALUE_COUNTS_SQL),
    (text.line_metrics, text_sql.LINE_METRICS_SQL),
    (text.filtered_word_count, text_sql.FILTERED_WORD_COUNTS_SQL),
    (text.word_filter_counters, text_sql.WORD_FILTER_COUNTERS_SQL),
    (text.spread_timestamps, text_sql.SPREAD_TIMES_SQL),
    (text.windowed_word_count, text_sql.WINDOWED_WORD_COUNTS_SQL),
    (text.distinctive_words, text_sql.DISTINCTIVE_WORDS_SQL),
    (text.udf_column, text_sql.FORMATTED_WORD_COUNTS_SQL),
    (text.udf_sql, text_sql.FORMATTED_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} folder")
    assert_same_bag(job(spark, tables), tables, sql)
