SELECT instance_id AS offer_id,
       CASE delivery_model
           WHEN 'CATALOG_PROJECT' THEN 'CatalogProject'
           WHEN 'TALENT_SCOUT' THEN 'TalentScout'
           ELSE if(contains(traits, 'PAYROLL'), 'Payroll', 'N/A')
       END AS offer_job_subtype,
       regexp_full_match(delivery_model, 'manage.and.pay', 'is') AS is_manage_and_pay,
       if(source_type = 'JOB_APPLICATION', source_id, NULL) AS bid_id,
       if(source_type = 'CONTRACT_PROPOSAL', source_id, NULL) AS contract_proposal_uid,
       CAST(created_ts AS DATE) AS offer_date,
       CAST(contract_start AS DATE) AS proposed_start_date
FROM offers
