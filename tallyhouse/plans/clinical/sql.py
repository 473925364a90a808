"""DuckDB SQL equivalents of the clinical queries that have exact results."""

from __future__ import annotations

from tallyhouse.plans.intake.sql import trim_to_null

_PRACTICE = r"nullif(regexp_extract(source_file, '(?s)^praxis_(.+)_(anamnesen|messwerte)\.csv$', 1), '')"
_CODE_PATTERN = r"'[A-Z]\d\d(\.\d\d?)?'"

_CLINICAL_CTES = rf"""
WITH histories AS (
    SELECT DISTINCT *, {_PRACTICE} AS practice FROM patient_histories
    WHERE practice IS NOT NULL AND patient_id IS NOT NULL
),
exams AS (
    SELECT DISTINCT *, {_PRACTICE} AS practice, upper({trim_to_null("diagnose")}) AS eye_code,
           CASE WHEN regexp_full_match(untersuchungsdatum, '\d\d?\.\d\d?\.\d{{4}}')
                 AND right(untersuchungsdatum, 4) >= '1900'
                THEN try_strptime(untersuchungsdatum, '%d.%m.%Y')::DATE END AS exam_date
    FROM eye_exams WHERE practice IS NOT NULL AND patient_id IS NOT NULL
),
codes AS (
    SELECT DISTINCT practice, patient_id, upper({trim_to_null("entry")}) AS code,
           regexp_full_match(code, {_CODE_PATTERN}) AS well_formed
    FROM (SELECT *, unnest([anamnese1, anamnese2]) AS entry FROM histories) WHERE code IS NOT NULL
),
placed AS (
    FROM codes LEFT JOIN diagnosis_groups ON if(well_formed, left(code, 3), NULL) BETWEEN code_from AND code_to
    QUALIFY row_number() OVER (PARTITION BY practice, patient_id, code ORDER BY code_from) = 1
)
"""

CLINICAL_LOAD = f"""{_CLINICAL_CTES}
SELECT row_number() OVER (ORDER BY practice, patient_id) AS patient_key, practice, patient_id,
       coalesce(history_rows, 0) AS history_rows, coalesce(exam_rows, 0) AS exam_rows,
       coalesce(history_codes, []) AS history_codes, last_exam_date
FROM (SELECT practice, patient_id, count(*) AS history_rows FROM histories GROUP BY ALL)
FULL JOIN (SELECT practice, patient_id, count(*) AS exam_rows, max(exam_date) AS last_exam_date FROM exams GROUP BY ALL)
    USING (practice, patient_id)
LEFT JOIN (
    SELECT practice, patient_id, list(code ORDER BY code) AS history_codes FROM codes WHERE well_formed GROUP BY ALL
) USING (practice, patient_id)
"""

DIAGNOSIS_LOOKUP = f"""{_CLINICAL_CTES}
SELECT practice, patient_id, code,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN code_from IS NULL THEN 'no_group' ELSE 'ok' END AS status,
       code_from AS group_from, placed.title AS group_title, chapter, diagnosis_chapters.title AS chapter_title
FROM placed LEFT JOIN diagnosis_chapters USING (chapter)
"""

DIAGNOSIS_PREVALENCE = f"""{_CLINICAL_CTES},
sizes AS (SELECT practice, count(DISTINCT patient_id) AS patients FROM histories GROUP BY practice),
counted AS (
    SELECT practice, chapter, count(DISTINCT patient_id) AS affected FROM placed WHERE chapter IS NOT NULL GROUP BY ALL
)
SELECT practice, chapter, affected, patients, affected / patients AS prevalence,
       sum(affected) OVER (PARTITION BY chapter) / (SELECT sum(patients) FROM sizes) AS overall_prevalence
FROM counted JOIN sizes USING (practice)
"""

EYE_MEASURES_BY_HISTORY = f"""{_CLINICAL_CTES}
SELECT eye_code AS diagnose, chapter, count(*) AS exams, count(DISTINCT (practice, patient_id)) AS patients,
       avg(tensio) FILTER (isfinite(tensio)) AS mean_tensio,
       avg(refraktion) FILTER (isfinite(refraktion)) AS mean_refraktion,
       avg(visus) FILTER (isfinite(visus)) AS mean_visus
FROM exams
LEFT JOIN (SELECT DISTINCT practice, patient_id, chapter FROM placed WHERE chapter IS NOT NULL)
    USING (practice, patient_id)
WHERE regexp_full_match(eye_code, {_CODE_PATTERN}) GROUP BY eye_code, chapter
"""
