WITH valid AS (
    SELECT * FROM stg_events_responses WHERE user_id IS NOT NULL AND response IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_id, user_id ORDER BY responded_at DESC NULLS LAST, response DESC, guests DESC NULLS LAST
    ) = 1
), placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY response = 'waitlist', responded_at NULLS FIRST, user_id
    ) AS place
    FROM valid WHERE response IN ('yes', 'waitlist')
)
SELECT event_id, e.group_id, e.name, e.start_time, p.user_id, p.place,
       e.rsvp_limit IS NULL OR p.place <= e.rsvp_limit AS has_seat, p.response, p.responded_at, p.guests
FROM placed p JOIN stg_events e USING (event_id)
