WITH timed AS (
    SELECT e.group_id, date_sub('hour', e.created_at, r.responded_at) AS h
    FROM stg_events_responses r JOIN stg_events e ON e.event_id = r.event_id
    WHERE e.group_id IS NOT NULL AND e.created_at IS NOT NULL AND r.responded_at IS NOT NULL
), ranked AS (
    SELECT group_id, h, row_number() OVER (PARTITION BY group_id ORDER BY h) AS pos, count(*) OVER (PARTITION BY group_id) AS n
    FROM timed
)
SELECT group_id, max(n) AS n_timed, avg(h) AS avg_hours,
       min(h) FILTER (WHERE 2 * pos >= n) AS median_hours, max(h) AS max_hours
FROM ranked GROUP BY group_id
