WITH saves AS (
    SELECT DISTINCT ON (company_rid, created_ts) company_rid, created_ts, title, country, status
    FROM account_records
    WHERE src = 'company' AND company_rid IS NOT NULL AND created_ts IS NOT NULL
    ORDER BY company_rid, created_ts, id DESC
),
changes AS (
    SELECT *
    FROM saves
    QUALIFY [title, country, status] IS DISTINCT FROM
            lag([title, country, status]) OVER (PARTITION BY company_rid ORDER BY created_ts)
)
SELECT company_rid, CAST(row_number() OVER life AS INTEGER) AS version_number,
       title, country, status, created_ts AS valid_from, lead(created_ts) OVER life AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW life AS (PARTITION BY company_rid ORDER BY created_ts)
