SELECT
    unnest(['value', 'event_type']) AS feature,
    unnest(['numeric', 'categorical']) AS kind,
    period,
    unnest([if(isfinite(value), value, NULL), NULL]) AS number,
    event_type AS level
FROM (
    SELECT *, if(dense_rank() OVER (ORDER BY ts::DATE) > 10, ts::DATE, NULL) AS period
    FROM events
    WHERE ts IS NOT NULL
)
