-- The rows of the including statement's "texts", with their ISO-8601 time_text read in UTC.
SELECT * EXCLUDE (iso),
       TRY_CAST(iso.clock AS TIMESTAMP)
           - IF(iso.sign = '-', -1, 1) * to_minutes(60 * ('0' || iso.hours)::INT
                                                    + ('0' || iso.minutes)::INT) AS utc_time
FROM (
    SELECT *, regexp_extract(
        time_text,
        '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|([+-])(\d\d):?(\d\d)?)?$',
        ['clock', 'sign', 'hours', 'minutes']) AS iso
    FROM texts
)
