SELECT id, lower(username) AS username, ts, device_browser_type, device_os, device_type,
       loc_country, loc_countrycode, loc_region, loc_city, loaded_at
FROM account_events
WHERE src = 'device' AND event_code = 2
