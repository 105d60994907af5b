"""DuckDB SQL reference queries for the lake build's outputs."""

from cohortlake import sql
from cohortlake.cohorts.sql import HIGH_RISK_PATIENTS, UNIFIED_PATIENT_RECORDS
from cohortlake.diagnoses.sql import DIAGNOSIS_FREQUENCY
from cohortlake.genomics.sql import FILTERED_VARIANTS, VARIANT_HOTSPOTS
from cohortlake.labs.sql import LAB_FLAGGED_DATA, LAB_STATISTICS, LAB_TRENDS
from cohortlake.patients.sql import PATIENT_MASTER, SITE_FILES_TO_SUMMARY

LAKE_TABLES = {
    ("refined", "patients"): PATIENT_MASTER,
    ("refined", "genomics_filtered"): FILTERED_VARIANTS,
    ("refined", "final_unified_output"): UNIFIED_PATIENT_RECORDS,
    ("consumption", "patient_summary"): SITE_FILES_TO_SUMMARY,
    ("consumption", "lab_statistics"): LAB_STATISTICS,
    ("consumption", "lab_flagged_data"): LAB_FLAGGED_DATA,
    ("consumption", "lab_trends"): LAB_TRENDS,
    ("consumption", "diagnosis_frequency"): DIAGNOSIS_FREQUENCY,
    ("consumption", "variant_hotspots"): VARIANT_HOTSPOTS,
    ("consumption", "high_risk_patients"): HIGH_RISK_PATIENTS,
}

LAKE_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{zone}' AS zone, '{name}' AS dataset, count(*) AS row_count FROM ({query})"
    for (zone, name), query in LAKE_TABLES.items()
)

LAKE_RECONCILIATION = f"""
WITH master AS MATERIALIZED ({PATIENT_MASTER}),
children(source, id) AS (
    SELECT 'diagnoses', patient_id FROM diagnoses
    UNION ALL SELECT 'medication_files', patient_id FROM {sql.MEDICATIONS}
    UNION ALL SELECT 'variants', patient_ref FROM variants
    UNION ALL SELECT 'lab_results', patient_ref FROM lab_results),
remaining(source, dataset, rows_in, different, passing, rows_kept) AS (
    SELECT 'patient_csv_files', 'patients', (SELECT count(*) FROM {sql.CSV_RECORDS}),
           count(*), count(*), count(*) FROM master WHERE source = 'csv'
    UNION ALL
    SELECT 'patient_json_files', 'patients', (SELECT count(*) FROM {sql.JSON_PATIENTS}),
           count(*), count(*), count(*) FROM master WHERE source = 'json'
    UNION ALL
    SELECT 'variants', 'genomics_filtered', (SELECT count(*) FROM variants),
           (SELECT count(*) FROM {sql.DISTINCT_VARIANTS}), count(*), count(*)
    FROM ({FILTERED_VARIANTS})
    UNION ALL
    SELECT 'patients', 'final_unified_output', count(*), count(*), count(*), count(*) FROM patients
    UNION ALL
    SELECT name, 'final_unified_output', count(source), count(source), count(source),
           count(*) FILTER (id {sql.IS_REGISTERED})
    FROM unnest(['diagnoses', 'medication_files', 'variants', 'lab_results']) names(name)
    LEFT JOIN children ON source = name GROUP BY name)
SELECT source, dataset,
       CASE source WHEN 'patient_csv_files' THEN (SELECT count(*) FROM patient_csv_files)
                   WHEN 'patient_json_files' THEN (SELECT count(*) FROM patient_json_files)
                   WHEN 'medication_files' THEN (SELECT count(*) FROM medication_files) END
           AS files_archived,
       rows_in, rows_in - different AS duplicates_removed, different - passing AS filtered_out,
       passing - rows_kept AS orphaned, rows_kept
FROM remaining
"""
