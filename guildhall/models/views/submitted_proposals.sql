SELECT DISTINCT draft_proposal_uid, job_application_uid FROM {{proposal}}
