"""Company-name text reports against reference SQL, plus hand-made title-case cases."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import clean_text, title_case
from ledgerline.plans import text_reports as T, text_sql as S
from tests.compare import assert_same_rows

CASES = [
    (T.title_case_names_report, S.TITLE_CASE_NAMES_SQL),
    (T.company_name_text_profile_report, S.COMPANY_NAME_TEXT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_title_case_words_break_at_any_non_alphanumeric(spark):
    rows = [("web-based front-end", "Web-Based Front-End"), ("kalo’s trust", "Kalo’S Trust"),
            ("  two  SPACES ", "  Two  Spaces "), ("", ""), (None, None), ("o'neil 3m", "O'Neil 3m"),
            ("modern-day data science ", "Modern-Day Data Science ")]
    df = spark.createDataFrame(rows, "s string, want string")
    got = df.select(title_case(F.col("s")).alias("t"), title_case(title_case(F.col("s"))).alias("tt"), "want").collect()
    for r in got:
        assert r.t == r.want and r.tt == r.want


def test_clean_text_replaces_each_line_break_and_cuts(spark):
    text = "a\r\nb" + "x" * 600
    df = spark.createDataFrame([(text,), (None,)], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got[0] == ("a  b" + "x" * 600)[:500]
    assert got[1] == ""
