WITH requirements AS (
    SELECT DISTINCT place.* EXCLUDE (qualification_id), onsite_type,
           list_position(['BASIC', 'CONVERSATIONAL', 'FLUENT', 'NATIVE'], english_proficiency)
    FROM {{opening_locations}} place
    JOIN opening_details ON id = qualification_id
),
subjects(model_name, repeats) AS (
    SELECT 'org_directory', count(*) FROM {{org_directory}} GROUP BY org_uid
    UNION ALL SELECT 'person_directory', count(*) FROM {{person_directory}} GROUP BY person_id
    UNION ALL SELECT 'offer_fact', count(*) FROM {{offer_fact}} GROUP BY offer_id
    UNION ALL
    SELECT 'contract_service_fees', count(*) FROM {{contract_service_fees}} GROUP BY contract_id
    UNION ALL
    SELECT 'invoice_geography', count(*) FROM {{invoice_geography}}
    GROUP BY client_id, freelancer_id
    UNION ALL
    SELECT 'openings_staging', count(*)
    FROM (SELECT DISTINCT uid FROM {{openings_staging}})
    LEFT JOIN requirements ON opening_uid = uid
    GROUP BY uid
),
models(model_name) AS (
    VALUES ('org_directory'), ('person_directory'), ('offer_fact'), ('contract_service_fees'),
           ('invoice_geography'), ('openings_staging')
)
SELECT model_name, count(repeats) AS subjects, CAST(ifnull(sum(repeats), 0) AS BIGINT) AS row_count,
       count(*) FILTER (repeats > 1) AS repeated_subjects, ifnull(max(repeats), 0) AS most_rows
FROM models
LEFT JOIN subjects USING (model_name)
GROUP BY model_name
