"""DuckDB reference queries that define the expected output of each genomics job."""

from cohortlake import sql

FILTERED_VARIANTS = f"SELECT * FROM {sql.CONFIDENT_VARIANTS}"

VARIANT_FILTER_FUNNEL = f"""
WITH remaining AS (
    SELECT (SELECT count(*) FROM variants) AS delivered, count(*) AS once,
           count(*) FILTER ({sql.IS_PATHOGENIC}) AS pathogenic,
           count(*) FILTER ({sql.IS_PATHOGENIC} AND allele_frequency > 0.7) AS frequent,
           count(*) FILTER ({sql.IS_CONFIDENT}) AS deep
    FROM {sql.DISTINCT_VARIANTS})
SELECT 'genomics_variants' AS dataset, delivered AS rows_in, delivered - once AS duplicates_removed,
       once - pathogenic AS non_pathogenic_removed, pathogenic - frequent AS low_confidence_removed,
       frequent - deep AS low_depth_removed, deep AS rows_out
FROM remaining
"""

VARIANT_HOTSPOTS = f"""
SELECT gene, count(*) AS variant_count, avg(allele_frequency) AS mean_allele_frequency,
       quantile_cont(allele_frequency, 0.25) AS p25, quantile_cont(allele_frequency, 0.75) AS p75
FROM {sql.CONFIDENT_VARIANTS} WHERE gene IS NOT NULL
GROUP BY gene ORDER BY variant_count DESC, gene LIMIT 5
"""

ALLELE_FREQUENCY_STATS = f"""
SELECT gene, count(frequency) AS variant_count, avg(frequency) AS mean_allele_frequency,
       quantile_cont(frequency, 0.25) AS p25, quantile_cont(frequency, 0.75) AS p75
FROM (SELECT gene, {sql.number("allele_frequency")} AS frequency FROM variants)
WHERE gene IS NOT NULL GROUP BY gene
"""

CANCER_GENE_BURDEN = f"""
WITH links AS (SELECT DISTINCT gene, unnest(associated_cancers) AS linked FROM gene_reference)
SELECT coalesce(linked, 'Unknown') AS cancer, count(*) AS variant_count,
       count(DISTINCT v.gene) AS gene_count, count(DISTINCT patient_ref) AS patient_count
FROM {sql.CONFIDENT_VARIANTS} v LEFT JOIN links ON links.gene = v.gene AND linked IS NOT NULL
GROUP BY ALL
"""

GENE_CHAPTER_ASSOCIATION = f"""
WITH people AS (
    SELECT patient_ref AS patient_id, list(gene) FILTER ({sql.IS_PATHOGENIC}) AS genes
    FROM variants WHERE patient_ref IS NOT NULL GROUP BY ALL),
findings AS (
    SELECT patient_id, list(DISTINCT chapter_name) AS chapters
    FROM (SELECT patient_id, {sql.chapter("icd10_code")} AS chapter_name FROM diagnoses)
    GROUP BY ALL),
cells AS (
    SELECT gene, chapter_name, patient_id, list_contains(genes, gene) IS TRUE AS carries,
           list_contains(chapters, chapter_name) IS TRUE AS has
    FROM gene_reference
    JOIN (SELECT DISTINCT chapter_name FROM icd_chapters) ON true
    LEFT JOIN (SELECT * FROM people LEFT JOIN findings USING (patient_id)) ON true)
SELECT gene, chapter_name,
       count(patient_id) FILTER (carries AND has) AS carriers_with,
       count(patient_id) FILTER (carries AND NOT has) AS carriers_without,
       count(patient_id) FILTER (NOT carries AND has) AS others_with,
       count(patient_id) FILTER (NOT carries AND NOT has) AS others_without,
       (carriers_with + 0.5) * (others_without + 0.5)
           / ((carriers_without + 0.5) * (others_with + 0.5)) AS odds_ratio
FROM cells GROUP BY gene, chapter_name
"""

_HAS_LOCUS = """chromosome IS NOT NULL AND start_pos IS NOT NULL
    AND ref_allele IS NOT NULL AND alt_allele IS NOT NULL"""
_IS_BENIGN = f"{sql.label('clinical_significance')} IN ('benign', 'likely benign')"

VARIANT_LABEL_CONFLICTS = f"""
SELECT chromosome, start_pos, ref_allele, alt_allele,
       count(*) FILTER ({sql.IS_PATHOGENIC}) AS pathogenic_calls,
       count(*) FILTER ({_IS_BENIGN}) AS benign_calls,
       count(*) - pathogenic_calls - benign_calls AS other_calls,
       count(DISTINCT patient_ref) AS patient_count
FROM {sql.DISTINCT_VARIANTS} WHERE {_HAS_LOCUS}
GROUP BY chromosome, start_pos, ref_allele, alt_allele
HAVING pathogenic_calls > 0 AND benign_calls > 0
"""

VARIANT_THRESHOLD_SWEEP = f"""
SELECT frequency_percent, depth_limit, count(read_depth) AS variant_count,
       count(DISTINCT patient_ref) AS patient_count
FROM (SELECT frequency_percent, unnest([20, 50, 100, 200]) AS depth_limit
      FROM (SELECT unnest([50, 60, 70, 80, 90]) AS frequency_percent))
LEFT JOIN (SELECT * FROM {sql.DISTINCT_VARIANTS} WHERE {sql.IS_PATHOGENIC})
    ON allele_frequency > frequency_percent / 100 AND read_depth > depth_limit
GROUP BY ALL
"""

FREQUENT_LOCI = f"""
SELECT chromosome, start_pos, ref_allele, alt_allele, count(*) AS call_estimate,
       sum(count(*)) OVER ()::BIGINT AS total_calls
FROM variants WHERE {_HAS_LOCUS}
GROUP BY chromosome, start_pos, ref_allele, alt_allele
QUALIFY 1000 * call_estimate >= total_calls
"""
