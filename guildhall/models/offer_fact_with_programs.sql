SELECT offer_id, offer_status_name, hourly_rate, is_byo, is_manage_and_pay,
       is_sri_enabled, sri_rate_increase_percent, sri_cadence_months
FROM {{offer_fact}}
JOIN {{offer_labels}} USING (offer_id)
JOIN {{offer_invitation_flags}} USING (offer_id)
JOIN {{offer_rate_increases}} USING (offer_id)
