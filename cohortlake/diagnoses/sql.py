"""DuckDB reference queries defining the expected output of each diagnosis job."""

from cohortlake import sql

ICD_CHAPTER_LOOKUP = f"""
SELECT diagnosis_id, patient_id, icd10_code, {sql.chapter("icd10_code")} AS chapter_name,
       {sql.chapter("icd10_code[1:3]")} AS category_chapter_name
FROM diagnoses
"""

_REGISTERED_PATIENT_DIAGNOSES = f"""(
    SELECT patient_id, {sql.chapter("icd10_code")} AS chapter_name,
           {sql.day_first("diagnosis_date")} AS diagnosed
    FROM diagnoses WHERE diagnosis_id IS NOT NULL AND patient_id {sql.IS_REGISTERED})"""

DIAGNOSIS_FREQUENCY = f"""
SELECT chapter_name, count(DISTINCT patient_id) AS patient_count
FROM {_REGISTERED_PATIENT_DIAGNOSES} GROUP BY chapter_name ORDER BY patient_count DESC, chapter_name LIMIT 15
"""

CHAPTER_MONTHLY_INCIDENCE = f"""
SELECT chapter_name, month, count(*) AS new_patients,
       sum(count(*)) OVER (PARTITION BY chapter_name ORDER BY month)::BIGINT AS cumulative_patients
FROM (SELECT chapter_name, date_trunc('month', min(diagnosed))::DATE AS month
      FROM {_REGISTERED_PATIENT_DIAGNOSES} WHERE diagnosed IS NOT NULL GROUP BY patient_id, chapter_name)
GROUP BY chapter_name, month
"""

COMORBIDITY_PAIRS = f"""
WITH affected AS (
    SELECT *, count(*) OVER (PARTITION BY chapter_name) AS total
    FROM (SELECT DISTINCT patient_id, chapter_name FROM {_REGISTERED_PATIENT_DIAGNOSES}
          WHERE chapter_name <> 'Unknown'))
SELECT a.chapter_name AS chapter_a, b.chapter_name AS chapter_b, count(*) AS patient_count,
       a.total AS count_a, b.total AS count_b,
       count(*) * (SELECT count(DISTINCT patient_id) FROM affected) / (a.total * b.total) AS lift
FROM affected a JOIN affected b ON a.patient_id = b.patient_id AND a.chapter_name < b.chapter_name
GROUP BY a.chapter_name, b.chapter_name, a.total, b.total
"""

TOP_CODES_PER_SITE = f"""
SELECT site, row_number() OVER (PARTITION BY site ORDER BY patient_count DESC, category)::INT
           AS position,
       category, patient_count
FROM (SELECT coalesce(site, 'Unknown') AS site,
             upper({sql.stripped("icd10_code")})[1:3] AS category,
             count(DISTINCT patient_id) AS patient_count
      FROM diagnoses WHERE patient_id IS NOT NULL AND category <> '' GROUP BY ALL)
QUALIFY position <= 10
"""

# Exact counts that the sketches approximate.
EXACT_CHAPTER_PATIENTS = f"""
SELECT chapter_name, coalesce(year, 'all') AS period, count(*) AS diagnosis_count,
       count(DISTINCT patient_id) AS patient_count
FROM (SELECT patient_id, {sql.chapter("icd10_code")} AS chapter_name,
             coalesce(strftime({sql.day_first("diagnosis_date")}, '%Y'), 'undated') AS year
      FROM diagnoses WHERE diagnosis_id IS NOT NULL AND patient_id IS NOT NULL)
GROUP BY chapter_name, ROLLUP (year)
"""
