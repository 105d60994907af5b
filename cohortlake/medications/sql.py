"""DuckDB reference queries that define the expected output of each medication job."""

from cohortlake import sql

_SUPPLIES = f"""(
    SELECT DISTINCT patient_id, {sql.label("medication_name")} AS drug,
           {sql.day_first("medication_date")}::DATE AS opens,
           greatest(opens, {sql.day_first("end_date")}::DATE) AS closes
    FROM {sql.MEDICATIONS} WHERE patient_id IS NOT NULL AND drug <> '' AND opens IS NOT NULL)"""

MEDICATION_EPISODES = f"""
WITH supplies AS MATERIALIZED {_SUPPLIES},
days AS (
    SELECT patient_id, drug, opens + offset_days::INT AS day,
           count(*) FILTER (offset_days = 0) AS started
    FROM (SELECT *, unnest(range(closes - opens + 1)) AS offset_days FROM supplies) GROUP BY ALL),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY patient_id, drug ORDER BY day) - 1 AS gap
    FROM days),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY patient_id, drug ORDER BY day)
        AS episode
    FROM gaps)
SELECT patient_id, drug, min(day) AS first_day, max(day) AS last_day,
       sum(started)::BIGINT AS supply_count, count(*) AS covered_days
FROM numbered GROUP BY patient_id, drug, episode
"""

CONCURRENT_MEDICATIONS = f"""
SELECT patient_id, count(DISTINCT drug) AS peak_drug_count, opens + days::INT AS first_peak_day
FROM (SELECT *, unnest(range(closes - opens + 1)) AS days FROM {_SUPPLIES})
GROUP BY patient_id, first_peak_day
QUALIFY row_number() OVER (
    PARTITION BY patient_id ORDER BY peak_drug_count DESC, first_peak_day) = 1
"""

_LATEST = "last(test_value ORDER BY collected_at::DATE, row_seq)"

MEDICATION_LAB_RESPONSE = f"""
WITH starts AS (SELECT patient_id, drug, min(opens) AS start FROM {_SUPPLIES} GROUP BY ALL),
responses AS (
    SELECT patient_id, drug, lower(test_name) AS test_name,
           {_LATEST} FILTER (start - collected_at::DATE BETWEEN 0 AND 365) AS before,
           {_LATEST} FILTER (collected_at::DATE - start BETWEEN 1 AND 365) AS after
    FROM starts JOIN {sql.DATED_LABS} ON patient_ref = patient_id
    WHERE lower(test_name) IN ('hba1c', 'creatinine') GROUP BY ALL)
SELECT drug, test_name, count(*) AS patient_count, avg(before) AS mean_before,
       avg(after) AS mean_after, count(*) FILTER (after < before) AS improved_count
FROM responses WHERE before IS NOT NULL AND after IS NOT NULL GROUP BY ALL
"""

DRUG_DIAGNOSIS_SIGNALS = f"""
WITH starts AS MATERIALIZED (
    SELECT patient_id, drug, min(opens) AS day FROM {_SUPPLIES} GROUP BY ALL),
onsets AS MATERIALIZED (
    SELECT patient_id, left(upper({sql.stripped("icd10_code")}), 3) AS category,
           min({sql.day_first("diagnosis_date")}::DATE) AS day
    FROM diagnoses WHERE patient_id IS NOT NULL AND category <> '' GROUP BY ALL)
SELECT drug, category, count(*) FILTER (own AND lag > 0) AS after_count,
       count(*) FILTER (own AND lag < 0) AS before_count,
       (after_count + 0.5) / (before_count + 0.5) AS crude_ratio,
       (count(*) FILTER (lag > 0) + 0.5) / (count(*) FILTER (lag < 0) + 0.5) AS background_ratio,
       crude_ratio / background_ratio AS adjusted_ratio
FROM (SELECT drug, category, s.patient_id = o.patient_id AS own, o.day - s.day AS lag
      FROM starts s, onsets o)
WHERE abs(lag) BETWEEN 1 AND 365 GROUP BY drug, category HAVING bool_or(own)
"""
