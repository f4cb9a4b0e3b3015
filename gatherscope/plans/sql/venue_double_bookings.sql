WITH booked AS (
    SELECT DISTINCT venue_id, group_id, name, start_time, epoch_ms(epoch_ms(start_time) + duration_seconds) AS end_time
    FROM stg_events
    WHERE status IS DISTINCT FROM 'cancelled' AND duration_seconds > 0
      AND venue_id IS NOT NULL AND group_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT a.venue_id, a.group_id, a.name, a.start_time, a.end_time, count(*) AS conflicts
FROM booked a JOIN booked b
  ON a.venue_id = b.venue_id AND a.group_id <> b.group_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
