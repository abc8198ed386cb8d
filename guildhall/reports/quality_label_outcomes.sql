WITH posts AS (
    SELECT (
               SELECT first(pred_label ORDER BY score.created_ts DESC, id DESC)
               FROM opening_details score
               WHERE src = 'match_score' AND opening_uid = uid
           ) AS quality_label,
           EXISTS (FROM contracts WHERE opening_uid = uid) AS is_hired,
           (
               SELECT ifnull(sum(invoice.amount), 0)
               FROM contracts
               JOIN contract_details term ON term.src = 'term' AND term.contract_id = contracts.id
               JOIN contract_details invoice ON invoice.src = 'ledger' AND invoice.term_id = term.id
               WHERE opening_uid = uid AND invoice.trx_type = 'APInvoice'
           ) AS billing
    FROM openings
)
SELECT quality_label, count(*) AS opening_count, count(*) FILTER (is_hired) AS hired_count,
       sum(billing) AS billed_total, max(billing) AS largest_billing
FROM posts
GROUP BY ALL
