"""DuckDB reference queries defining the expected output of each streaming job."""

from cohortlake import sql
from cohortlake.labs.sql import SERIES_TRENDS

STREAM_LAB_TRENDS = SERIES_TRENDS

STREAM_CRITICAL_LAB_ALERTS = f"""
SELECT DISTINCT lab_id, patient_ref, test_name, test_value,
       if(test_value < critical_low, 'low', 'high') AS side,
       if(test_value < critical_low, critical_low, critical_high) AS limit_value
FROM {sql.LABS} JOIN lab_ranges USING (test_name) WHERE {sql.IS_CRITICAL}
"""

STREAM_LAB_DAILY_SERIES = f"""
SELECT lower(test_name) AS test_name, collected_at::DATE AS collection_day,
       count(*) AS result_count, count(value) AS value_count, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT *, CASE WHEN isfinite(test_value) THEN test_value END AS value FROM {sql.LABS})
WHERE test_name IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL
"""

STREAM_LAB_FEED_QUALITY = f"""
SELECT coalesce(site, 'Unknown') AS site, date_trunc('week', received_at)::DATE AS week_start,
       count(*) AS rows_in, count(*) - count(test_value) AS missing_values,
       count(*) FILTER (test_value < 0) AS negative_values,
       count(*) - count(collected_at) AS bad_dates,
       count(*) FILTER (received_at > collected_at + INTERVAL 168 HOUR) AS late_rows
FROM {sql.LABS} GROUP BY ALL
"""

STREAM_HIGH_RISK_PATIENTS = f"""
SELECT patient_ref AS patient_id, first_lab_at, first_variant_at,
       CASE WHEN first_lab_at IS NOT NULL AND first_variant_at IS NOT NULL
            THEN greatest(first_lab_at, first_variant_at) END AS qualified_at
FROM (SELECT patient_ref, min(received_at) AS first_lab_at FROM lab_results
      WHERE {sql.IS_ELEVATED} GROUP BY ALL)
JOIN (SELECT patient_ref, min(received_at) AS first_variant_at FROM variants
      WHERE {sql.IS_PATHOGENIC} GROUP BY ALL) USING (patient_ref)
WHERE patient_ref {sql.IS_REGISTERED}
"""

STREAM_VARIANT_FILTER = f"""
SELECT gene, count(*) AS variant_count, avg(allele_frequency) AS mean_allele_frequency,
       max(read_depth) AS max_read_depth
FROM {sql.CONFIDENT_VARIANTS} WHERE gene IS NOT NULL GROUP BY gene
"""

STREAM_PATIENT_UPSERT = f"""
SELECT {sql.PATIENT_CELLS}, file_no, count(DISTINCT file_no) OVER (PARTITION BY id) AS file_count
FROM (SELECT * REPLACE (list_transform(r.cells, lambda cell: coalesce(cell, 'unknown')) AS cells),
             r.cells[list_position(header, 'patient_id')] AS id
      FROM {sql.CSV_RECORDS} r)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_no DESC, record_no DESC) = 1
"""

STREAM_MEDICATION_INGEST = f"""
SELECT DISTINCT medication_id, patient_id, {sql.label("medication_name")} AS drug,
       {sql.day_first("medication_date")}::DATE AS start_date,
       {sql.day_first("m.end_date")}::DATE AS end_date
FROM {sql.MEDICATIONS} m
WHERE medication_id IS NOT NULL AND patient_id IS NOT NULL AND drug <> '' AND start_date IS NOT NULL
"""
