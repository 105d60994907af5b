"""DuckDB reference queries that define the expected output of the lab jobs."""

from cohortlake import sql

LAB_STATISTICS = f"""
SELECT test_name, avg(test_value) AS mean, median(test_value) AS median,
       stddev_samp(test_value) AS std
FROM {sql.LABS} WHERE test_name IS NOT NULL GROUP BY test_name
"""

LAB_FLAGGED_DATA = f"""
SELECT row_seq, lab_id, patient_ref, test_name, test_value, test_unit,
       collected_at AS collection_date, site, received_at,
       CASE WHEN critical_low IS NULL THEN 'unknown'
            WHEN {sql.IS_CRITICAL} THEN 'critical'
            WHEN test_value NOT BETWEEN normal_low AND normal_high THEN 'abnormal'
            ELSE 'normal' END AS flag
FROM {sql.LABS} LEFT JOIN lab_ranges USING (test_name)
"""

SERIES_TRENDS = f"""
SELECT patient_ref, test_name, count(*) AS result_count,
       first(test_value ORDER BY collected_at NULLS LAST, row_seq) AS earliest_value,
       last(test_value ORDER BY collected_at NULLS LAST, row_seq) AS latest_value,
       CASE WHEN result_count < 2 THEN 'insufficient_data'
            WHEN latest_value > earliest_value THEN 'worsening'
            WHEN latest_value < earliest_value THEN 'improving'
            ELSE 'stable' END AS trend
FROM {sql.LABS} WHERE patient_ref IS NOT NULL AND test_name IN ('hba1c', 'creatinine')
GROUP BY patient_ref, test_name
"""

LAB_TRENDS = f"SELECT patient_ref, test_name, trend FROM ({SERIES_TRENDS})"

LAB_UNIT_NORMALIZATION = f"""
WITH worth(name, mg_per_dl) AS (VALUES ('g/dl', 1000), ('g/l', 100), ('mg/dl', 1), ('mg/l', 0.1)),
judged AS (
    SELECT row_seq, patient_ref, {sql.label("l.test_name")} AS test_name, unit, test_value,
           given.mg_per_dl::DOUBLE / listed.mg_per_dl::DOUBLE AS factor,
           CASE WHEN r.test_name IS NULL THEN 'unknown_test'
                WHEN isfinite(test_value) IS NOT TRUE THEN 'no_value'
                WHEN test_unit IS NULL OR unit IS NULL THEN 'no_unit'
                WHEN {sql.label("test_unit")} = {sql.label("unit")} THEN 'same'
                WHEN factor IS NOT NULL THEN 'converted'
                ELSE 'unconvertible' END AS status
    FROM lab_results l
    LEFT JOIN lab_ranges r ON r.test_name = {sql.label("l.test_name")}
    LEFT JOIN worth given ON given.name = {sql.label("test_unit")}
    LEFT JOIN worth listed ON listed.name = {sql.label("unit")})
SELECT row_seq, patient_ref, test_name, unit,
       CASE status WHEN 'same' THEN test_value WHEN 'converted' THEN test_value * factor END
           AS value,
       status
FROM judged
"""

LAB_FLAG_ROLLUP = f"""
SELECT CASE grouping(site, test_name, month) WHEN 0 THEN 'site_test_month'
            WHEN 1 THEN 'site_test' WHEN 3 THEN 'site' ELSE 'total' END AS level,
       site, test_name, month,
       count(*) FILTER (flag = 'normal') AS normal_count,
       count(*) FILTER (flag = 'abnormal') AS abnormal_count,
       count(*) FILTER (flag = 'critical') AS critical_count,
       count(*) FILTER (flag = 'unknown') AS unknown_count
FROM (SELECT flag, coalesce(site, 'Unknown') AS site, coalesce(test_name, 'Unknown') AS test_name,
             coalesce(strftime(collection_date, '%Y-%m'), 'Unknown') AS month
      FROM ({LAB_FLAGGED_DATA}))
GROUP BY ROLLUP (site, test_name, month)
"""

LAB_QUARANTINE = f"""
SELECT * FROM (
    SELECT row_seq, lab_id, patient_ref, list_filter([
        CASE WHEN (patient_ref {sql.IS_REGISTERED}) IS NOT TRUE THEN 'unknown_patient' END,
        CASE WHEN normal_low IS NULL THEN 'unknown_test' END,
        CASE WHEN test_value IS NULL THEN 'missing_value' END,
        CASE WHEN test_value < 0 THEN 'negative_value' END,
        CASE WHEN collected_at IS NULL THEN 'bad_date' END,
        CASE WHEN copy > 1 THEN 'repeat' END], lambda reason: reason IS NOT NULL) AS reasons
    FROM (SELECT *, row_number() OVER (
              PARTITION BY lab_id, patient_ref, test_name, test_value, test_unit, collection_date,
                           site, received_at
              ORDER BY row_seq) AS copy
          FROM {sql.LABS})
    LEFT JOIN lab_ranges USING (test_name))
WHERE len(reasons) > 0
"""

LAB_CORRECTIONS_UPSERT = """
SELECT * FROM lab_results WHERE lab_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lab_id ORDER BY received_at DESC NULLS LAST, row_seq DESC) = 1
"""

LAB_QUARTILES_BY_AGE_SEX = f"""
SELECT test_name, coalesce(p.sex, 'Unknown') AS sex,
       coalesce({sql.age_group(sql.age("born"))}, 'Unknown') AS age_group, count(*) AS value_count,
       quantile_cont(test_value, 0.25) AS p25, median(test_value) AS median,
       quantile_cont(test_value, 0.75) AS p75
FROM lab_results JOIN {sql.PATIENT_ATTRIBUTES} p ON patient_ref = patient_id
WHERE test_name IS NOT NULL AND isfinite(test_value) GROUP BY ALL
"""

LAB_OUTLIERS = """
WITH measured AS (SELECT * FROM lab_results WHERE isfinite(test_value)),
quartiles AS (
    SELECT test_name, quantile_cont(test_value, 0.25) AS p25, quantile_cont(test_value, 0.75) AS p75
    FROM measured GROUP BY test_name)
SELECT row_seq, patient_ref, test_name, test_value, p25, p75,
       CASE WHEN test_value < p25 - 3 * (p75 - p25) - 1e-6 THEN 'low'
            WHEN test_value > p75 + 3 * (p75 - p25) + 1e-6 THEN 'high' END AS side
FROM measured JOIN quartiles USING (test_name) WHERE side IS NOT NULL
"""

LAB_TREND_SLOPES = f"""
SELECT patient_ref, test_name, count(*) AS result_count, min(collected_at::DATE) AS first_date,
       max(collected_at::DATE) AS last_date,
       365 * regr_slope(test_value, collected_at::DATE - DATE '2000-01-01') AS slope_per_year
FROM {sql.DATED_LABS} WHERE test_name IN ('hba1c', 'creatinine')
GROUP BY ALL HAVING first_date < last_date
"""

_LATEST_VALUE = "last(test_value ORDER BY collected_at, row_seq)"

LATEST_LAB_PANEL = f"""
SELECT patient_ref,
       {_LATEST_VALUE} FILTER (lower(test_name) = 'hba1c') AS hba1c,
       {_LATEST_VALUE} FILTER (lower(test_name) = 'creatinine') AS creatinine,
       {_LATEST_VALUE} FILTER (lower(test_name) = 'crp') AS crp,
       {_LATEST_VALUE} FILTER (lower(test_name) = 'bilirubin') AS bilirubin,
       max(collected_at) AS last_collected_at
FROM {sql.DATED_LABS} WHERE lower(test_name) IN ('hba1c', 'creatinine', 'crp', 'bilirubin')
GROUP BY patient_ref
"""

CRITICAL_LAB_FOLLOWUP = f"""
WITH used AS (
    SELECT *, {sql.IS_CRITICAL} AS critical FROM {sql.DATED_LABS} JOIN lab_ranges USING (test_name))
SELECT c.row_seq, c.patient_ref, c.test_name, c.test_value, c.collected_at,
       f.collected_at AS followup_at, f.test_value AS followup_value,
       CASE WHEN f.critical THEN 'still_critical' WHEN NOT f.critical THEN 'cleared'
            ELSE 'none' END AS outcome
FROM used c
LEFT JOIN used f
    ON f.patient_ref = c.patient_ref AND f.test_name = c.test_name
    AND f.collected_at > c.collected_at
WHERE c.critical
QUALIFY row_number() OVER (PARTITION BY c.row_seq ORDER BY f.collected_at, f.row_seq) = 1
"""

ABNORMAL_LAB_EPISODES = f"""
WITH used AS (
    SELECT *, test_value NOT BETWEEN normal_low AND normal_high AS abnormal
    FROM {sql.DATED_LABS} JOIN lab_ranges USING (test_name)),
marked AS (
    SELECT *, abnormal AND NOT lag(abnormal, 1, false) OVER series AS opens,
           lead(collected_at) OVER series AS next_at
    FROM used
    WINDOW series AS (PARTITION BY patient_ref, test_name ORDER BY collected_at, row_seq)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY patient_ref, test_name ORDER BY collected_at, row_seq)::BIGINT AS episode_no
    FROM marked WHERE abnormal)
SELECT patient_ref, test_name, episode_no, min(collected_at) AS started_at,
       max(collected_at) AS ended_at, count(*) AS result_count, min(test_value) AS min_value,
       max(test_value) AS max_value, last(next_at ORDER BY collected_at, row_seq) AS resolved_at
FROM numbered GROUP BY ALL
"""

LAB_DELTA_CHECKS = f"""
WITH comparable AS (
    SELECT row_seq, n.patient_ref, n.test_name, collected_at,
           if(status = 'no_unit', l.test_value, value) AS test_value
    FROM ({LAB_UNIT_NORMALIZATION}) n JOIN {sql.DATED_LABS} l USING (row_seq)
    WHERE lab_id IS NULL OR row_seq IN (SELECT row_seq FROM ({LAB_CORRECTIONS_UPSERT})))
SELECT row_seq, patient_ref, test_name, test_value, collected_at,
       lag(collected_at) OVER series AS previous_at, lag(test_value) OVER series AS previous_value
FROM comparable JOIN lab_ranges USING (test_name) WHERE isfinite(test_value)
WINDOW series AS (PARTITION BY patient_ref, test_name ORDER BY collected_at, row_seq)
QUALIFY abs(test_value - previous_value) > normal_high - normal_low + 1e-9
"""

SITE_LAB_COMPARISON = f"""
WITH used AS MATERIALIZED (
    SELECT n.test_name, coalesce(site, 'Unknown') AS origin, round(value, 6) AS value
    FROM ({LAB_UNIT_NORMALIZATION}) n JOIN lab_results USING (row_seq) WHERE isfinite(value)),
shares AS (
    SELECT test_name, site, value, origin = site AS own,
           count_if(own) OVER so_far / nullif(count_if(own) OVER whole, 0)
           - count_if(NOT own) OVER so_far / nullif(count_if(NOT own) OVER whole, 0) AS lead
    FROM used JOIN (SELECT DISTINCT test_name, origin AS site FROM used) USING (test_name)
    WINDOW whole AS (PARTITION BY test_name, site),
           so_far AS (PARTITION BY test_name, site ORDER BY value))
SELECT test_name, site, count(*) FILTER (own) AS result_count,
       count(*) FILTER (NOT own) AS other_count, median(value) FILTER (own) AS site_median,
       median(value) FILTER (NOT own) AS other_median, max(abs(lead)) AS ks_distance
FROM shares GROUP BY ALL
"""

LAB_RANGE_COVERAGE = """
SELECT r.*, (SELECT count(*) FROM lab_results l WHERE l.test_name = r.test_name) AS result_count
FROM lab_ranges r
"""
