"""Equivalent DuckDB SQL queries for the chart jobs."""

from cohortlake import sql
from cohortlake.cohorts.sql import HIGH_RISK_PATIENTS, UNIFIED_PATIENT_RECORDS
from cohortlake.diagnoses.sql import DIAGNOSIS_FREQUENCY
from cohortlake.patients.sql import PATIENT_SUMMARY, QUALITY_COUNTS

CHART_AGE = f"""
SELECT category, count FROM ({PATIENT_SUMMARY}) WHERE type = 'age_group' AND category IS NOT NULL
"""

CHART_GENDER = f"SELECT category, count FROM ({PATIENT_SUMMARY}) WHERE type = 'gender'"

CHART_DIAGNOSES = f"""
SELECT row_number() OVER (ORDER BY patient_count, chapter_name)::INT AS position, *
FROM ({DIAGNOSIS_FREQUENCY})
"""

CHART_LAB_SERIES = f"""
SELECT lower(test_name) AS test_name, collected_at, avg(test_value) AS mean_value
FROM {sql.LABS} WHERE lower(test_name) IN ('hba1c', 'creatinine') AND collected_at IS NOT NULL
GROUP BY ALL
"""

CHART_VARIANT_POINTS = f"""
SELECT series, read_depth, allele_frequency
FROM variants
JOIN (VALUES ('Pathogenic'), ('Likely Pathogenic'), ('Uncertain Significance'), ('Benign'))
    AS shown(series) ON lower(series) = {sql.label("clinical_significance")}
WHERE read_depth IS NOT NULL AND NOT isnan(allele_frequency)
"""

CHART_HIGH_RISK = f"""
WITH cohort AS (
    SELECT patient_id, coalesce(sex, 'Unknown') AS sex, coalesce(site_x, 'Unknown') AS site
    FROM ({UNIFIED_PATIENT_RECORDS}) WHERE patient_id IN ({HIGH_RISK_PATIENTS}))
SELECT 'sex' AS panel, sex AS category, count(*) AS row_count,
       count(DISTINCT patient_id) AS patient_count
FROM cohort GROUP BY sex
UNION ALL (SELECT 'site', site, count(*), count(DISTINCT patient_id) FROM cohort
           GROUP BY site ORDER BY count(*) DESC, site LIMIT 10)
UNION ALL SELECT 'total', 'all', count(*), count(DISTINCT patient_id) FROM cohort
"""

CHART_DATA_QUALITY = f"""
SELECT source, file_no, dataset, unnest(['Duplicates Removed', 'Nulls Handled']) AS series,
       unnest([duplicates_removed, nulls_handled]) AS count,
       unnest([0, duplicates_removed]) AS bottom
FROM ({QUALITY_COUNTS})
"""
