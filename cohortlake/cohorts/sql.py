"""DuckDB reference queries defining the expected output of each cohort job."""

from cohortlake import sql

UNIFIED_PATIENT_RECORDS = f"""
SELECT p.* RENAME (site AS site_x),
       d.* EXCLUDE (patient_id) RENAME (site AS site_y),
       m.* EXCLUDE (file_no, record_no, patient_id) RENAME (notes AS notes_med),
       variant_id, gene, chromosome, start_pos, ref_allele, alt_allele, clinical_significance,
       {sql.number("allele_frequency")} AS allele_frequency, read_depth, v.site AS site_genom,
       v.received_at,
       l.row_seq AS row_seq_diag, lab_id, test_name, {sql.number("test_value")} AS test_value,
       test_unit, collection_date, l.site AS site_diag, l.received_at AS received_at_diag
FROM patients p
LEFT JOIN diagnoses d ON d.patient_id = p.patient_id
LEFT JOIN {sql.MEDICATIONS} m ON m.patient_id = p.patient_id
LEFT JOIN variants v ON v.patient_ref = p.patient_id
LEFT JOIN lab_results l ON l.patient_ref = p.patient_id
"""

UNIFIED_FANOUT_AUDIT = f"""
SELECT *, patient_rows * greatest(diagnosis_rows, 1) * greatest(medication_rows, 1)
          * greatest(variant_rows, 1) * greatest(lab_rows, 1) AS unified_rows
FROM (SELECT id AS patient_id, patient_rows,
             (SELECT count(*) FROM diagnoses d WHERE d.patient_id = id) AS diagnosis_rows,
             (SELECT count(*) FROM {sql.MEDICATIONS} m WHERE m.patient_id = id) AS medication_rows,
             (SELECT count(*) FROM variants WHERE patient_ref = id) AS variant_rows,
             (SELECT count(*) FROM lab_results WHERE patient_ref = id) AS lab_rows
      FROM (SELECT patient_id AS id, count(*) AS patient_rows FROM patients GROUP BY ALL))
"""

ORPHAN_RECORDS = f"""
SELECT source, id AS patient_id, row_count,
       (SELECT min(p.patient_id) FROM patients p WHERE p.patient_id = upper({sql.stripped("id")}))
           AS suggested_id
FROM (SELECT source, id, count(*) AS row_count
      FROM (SELECT 'diagnoses' AS source, patient_id AS id FROM diagnoses
            UNION ALL SELECT 'medications', patient_id FROM {sql.MEDICATIONS}
            UNION ALL SELECT 'variants', patient_ref FROM variants
            UNION ALL SELECT 'labs', patient_ref FROM lab_results)
      WHERE (id {sql.IS_REGISTERED}) IS NOT TRUE GROUP BY ALL)
"""

PATIENT_PROFILE = f"""
SELECT patient_id, site, {sql.age("born")} AS age, sex,
       (SELECT last(test_value ORDER BY collected_at, row_seq) FROM {sql.DATED_LABS}
        WHERE patient_ref = p.patient_id AND lower(test_name) = 'hba1c') AS latest_hba1c,
       (SELECT count(DISTINCT icd10_code) FROM diagnoses d
        WHERE d.patient_id = p.patient_id) AS code_count,
       (SELECT count(DISTINCT nullif({sql.label("medication_name")}, '')) FROM {sql.MEDICATIONS} m
        WHERE m.patient_id = p.patient_id) AS drug_count,
       coalesce((SELECT list_sort(list(DISTINCT gene)) FROM variants
                 WHERE patient_ref = p.patient_id AND gene IS NOT NULL AND {sql.IS_PATHOGENIC}),
                []) AS pathogenic_genes
FROM {sql.PATIENT_ATTRIBUTES} p
"""

_EVENTS = f"""events(patient_id, event_date, event_type, detail, test_value, test_unit) AS (
    SELECT patient_ref, collected_at::DATE, 'lab', test_name, test_value, test_unit FROM {sql.LABS}
    UNION ALL SELECT patient_id, {sql.month_first("admission_dt")}::DATE, 'admission', site,
                     NULL, NULL FROM patients
    UNION ALL SELECT patient_id, {sql.day_first("diagnosis_date")}::DATE, 'diagnosis', icd10_code,
                     NULL, NULL FROM diagnoses
    UNION ALL SELECT patient_id, {sql.day_first("medication_date")}::DATE, 'medication',
                     medication_name, NULL, NULL FROM {sql.MEDICATIONS})"""

RESEARCH_EXTRACT = f"""
WITH {_EVENTS},
dated AS (FROM events WHERE event_date IS NOT NULL),
banded AS (
    SELECT patient_id, sex, site, {sql.age("born")} AS age,
           CASE WHEN age >= 0 THEN least(age // 10 * 10, 90) END AS age_band
    FROM {sql.PATIENT_ATTRIBUTES} SEMI JOIN dated USING (patient_id)),
coarsened AS (
    SELECT patient_id, age_band, sex,
           CASE WHEN count(*) OVER (PARTITION BY age_band, sex, site) >= 5 THEN site END AS site
    FROM banded),
released AS (FROM coarsened QUALIFY count(*) OVER (PARTITION BY age_band, sex, site) >= 5)
SELECT sha256('study-1:' || patient_id) AS subject_id, age_band, sex, site,
       (event_date - min(event_date) OVER (PARTITION BY patient_id))::INT AS study_day, event_type,
       CASE WHEN event_type <> 'admission' THEN detail END AS detail, test_value, test_unit
FROM released JOIN dated USING (patient_id)
"""

PATIENT_TIMELINE = f"""
WITH {_EVENTS}
SELECT patient_id, row_number() OVER history AS event_no, event_date, event_type, detail,
       (event_date - lag(event_date) OVER history)::INT AS days_since_previous
FROM events WHERE patient_id IS NOT NULL AND event_date IS NOT NULL
WINDOW history AS (PARTITION BY patient_id ORDER BY event_date, event_type, detail NULLS LAST)
"""

HIGH_RISK_PATIENTS = f"""
SELECT patient_id FROM patients WHERE patient_id IS NOT NULL
INTERSECT SELECT patient_ref FROM lab_results WHERE {sql.IS_ELEVATED}
INTERSECT SELECT patient_ref FROM variants WHERE {sql.IS_PATHOGENIC}
"""

HIGH_RISK_ATTRITION = f"""
WITH s1 AS (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL),
s2 AS (FROM s1 INTERSECT SELECT patient_ref FROM lab_results WHERE lower(test_name) = 'hba1c'),
s3 AS (FROM s2 INTERSECT SELECT patient_ref FROM lab_results WHERE {sql.IS_ELEVATED}),
s4 AS (FROM s3 INTERSECT SELECT patient_ref FROM variants),
s5 AS (FROM s4 INTERSECT SELECT patient_ref FROM variants WHERE {sql.IS_PATHOGENIC}),
s6 AS (FROM s5 INTERSECT SELECT patient_ref FROM variants WHERE {sql.IS_CONFIDENT})
SELECT *, coalesce(lag(patient_count) OVER (ORDER BY step) - patient_count, 0) AS removed_count
FROM (SELECT 1 AS step, 'registered' AS criterion, count(*) AS patient_count FROM s1
      UNION ALL SELECT 2, 'hba1c_tested', count(*) FROM s2
      UNION ALL SELECT 3, 'hba1c_elevated', count(*) FROM s3
      UNION ALL SELECT 4, 'sequenced', count(*) FROM s4
      UNION ALL SELECT 5, 'pathogenic', count(*) FROM s5
      UNION ALL SELECT 6, 'confident', count(*) FROM s6)
"""

SOURCE_PATIENT_OVERLAP = f"""
SELECT 1 IN found AS in_patients, 2 IN found AS in_diagnoses, 3 IN found AS in_medications,
       4 IN found AS in_variants, 5 IN found AS in_labs, count(*) AS patient_count
FROM (SELECT list(DISTINCT source) AS found
      FROM (SELECT 1 AS source, patient_id FROM patients
            UNION ALL SELECT 2, patient_id FROM diagnoses
            UNION ALL SELECT 3, patient_id FROM {sql.MEDICATIONS}
            UNION ALL SELECT 4, patient_ref FROM variants
            UNION ALL SELECT 5, patient_ref FROM lab_results)
      WHERE patient_id IS NOT NULL GROUP BY patient_id)
GROUP BY ALL
"""

TIME_TO_ELEVATED_HBA1C = f"""
WITH followed AS (
    SELECT patient_ref, bool_or(test_value > 7) AS elevated,
           (coalesce(min(collected_at) FILTER (test_value > 7), max(collected_at))::DATE
            - min(collected_at)::DATE)::INT AS days
    FROM {sql.DATED_LABS} WHERE lower(test_name) = 'hba1c' GROUP BY patient_ref HAVING days > 0),
people AS (
    SELECT * FROM followed
    JOIN (SELECT patient_ref, bool_or({sql.IS_PATHOGENIC}) IS TRUE AS is_carrier
          FROM variants GROUP BY patient_ref) USING (patient_ref)),
steps AS (
    SELECT is_carrier, days,
           (SELECT count(*) FROM people p WHERE p.is_carrier = s.is_carrier AND p.days >= s.days)
               AS at_risk,
           elevated_count
    FROM (SELECT is_carrier, days, count(*) AS elevated_count FROM people WHERE elevated
          GROUP BY ALL) s)
SELECT *, product(1 - elevated_count / at_risk) OVER (PARTITION BY is_carrier ORDER BY days)
    AS free_share
FROM steps
"""

COHORT_CHARACTERIZATION = f"""
WITH people AS MATERIALIZED (
    SELECT *, patient_id IN ({HIGH_RISK_PATIENTS}) AS in_cohort FROM ({PATIENT_PROFILE})),
traits(patient_id, kind, trait) AS (
    SELECT patient_id, 'sex', coalesce(sex, 'Unknown') FROM people
    UNION SELECT patient_id, 'site', coalesce(site, 'Unknown') FROM people
    UNION SELECT patient_id, 'age_group', coalesce({sql.age_group("age")}, 'Unknown') FROM people
    UNION SELECT patient_id, 'gene', unnest(pathogenic_genes) FROM people
    UNION SELECT patient_id, 'diagnosis', nullif(upper({sql.stripped("icd10_code")})[:3], '')
          FROM diagnoses
    UNION SELECT patient_id, 'drug', nullif({sql.label("medication_name")}, '')
          FROM {sql.MEDICATIONS}),
shares AS (
    SELECT kind, trait, count(*) FILTER (in_cohort) AS cohort_count,
           count(*) FILTER (NOT in_cohort) AS other_count,
           cohort_count / nullif((SELECT count(*) FROM people WHERE in_cohort), 0) AS p,
           other_count / nullif((SELECT count(*) FROM people WHERE NOT in_cohort), 0) AS q
    FROM traits JOIN people USING (patient_id) WHERE trait IS NOT NULL GROUP BY kind, trait)
SELECT * RENAME (p AS cohort_share, q AS other_share),
       (p - q) / nullif(sqrt((p * (1 - p) + q * (1 - q)) / 2), 0) AS std_difference
FROM shares
"""
