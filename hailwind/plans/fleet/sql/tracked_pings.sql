-- Each clean ping that has a time, once.
SELECT DISTINCT * FROM {{clean_typed_pings}} WHERE ping_timestamp IS NOT NULL
