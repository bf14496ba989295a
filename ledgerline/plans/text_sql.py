"""Reference SQL (DuckDB dialect) for the company-name text reports."""

TITLE_CASE_NAMES_SQL = r"""
SELECT ticker, company_name,
       CASE WHEN company_name IS NOT NULL THEN array_to_string(list_transform(
         regexp_extract_all(company_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
         lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END
       AS title_name
FROM securities"""

COMPANY_NAME_TEXT_PROFILE_SQL = """
SELECT ticker, CAST(length(company_name) AS INTEGER) AS name_length, left(company_name, 3) AS first3,
       right(company_name, 3) AS last3, CAST(instr(company_name, ' ') AS INTEGER) AS space_at,
       upper(company_name) AS upper_name, lower(company_name) AS lower_name,
       trim(replace(company_name, '’', '''')) AS clean_name
FROM securities"""
