SELECT uid,
       if(regexp_full_match(amount, ' *[+-]?[0-9]{1,30}(\.[0-9]+)? *'),
          TRY_CAST(amount AS DECIMAL(38, 2)), NULL) AS derived_amount,
       if(regexp_full_match(max_amount, ' *[+-]?[0-9]{1,30}(\.[0-9]+)? *'),
          TRY_CAST(max_amount AS DECIMAL(38, 2)), NULL) AS derived_max_amount,
       MAP {'FIXED_PRICE': 'Fixed', 'HOURLY': 'Hourly'}[job_type] AS derived_type,
       list_position(['ENTRY_LEVEL', 'INTERMEDIATE', 'EXPERT'], contractor_tier)
           AS derived_contractor_tier,
       coalesce(MAP {'FULL_TIME': 1, 'PART_TIME': 2, 'AS_NEEDED': 4}[engagement_type], 0)
           AS derived_engagement_type
FROM openings
