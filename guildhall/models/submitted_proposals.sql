SELECT DISTINCT draft_proposal_uid, job_application_uid FROM opening_details WHERE src = 'proposal'
