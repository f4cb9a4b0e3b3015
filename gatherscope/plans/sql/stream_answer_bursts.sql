WITH answers AS (
    SELECT DISTINCT group_id, name, "time", r.user_id, r."when" AS answered, r.response, r.guests
    FROM (SELECT group_id, name, "time", unnest(rsvps) AS r FROM events_raw) WHERE r."when" IS NOT NULL
), begun AS (
    SELECT *, answered - lag(answered) OVER (PARTITION BY group_id, name, "time" ORDER BY answered) <= 3600000 AS goes_on FROM answers
), numbered AS (
    SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY group_id, name, "time" ORDER BY answered) AS burst FROM begun
)
SELECT group_id, name, epoch_ms("time") AS start_time, epoch_ms(min(answered)) AS burst_start, epoch_ms(max(answered)) AS burst_end, count(*) AS answers
FROM numbered GROUP BY group_id, name, "time", burst HAVING count(*) >= 5
