WITH located AS (
    SELECT e.event_id, e.venue_id, e.group_id, v.lat AS vlat, v.lon AS vlon, g.lat AS glat, g.lon AS glon
    FROM stg_events e
    LEFT JOIN stg_venues v ON v.venue_id = e.venue_id
    LEFT JOIN stg_groups g ON g.group_id = e.group_id
), h AS (
    SELECT *, pow(sin(radians(glat - vlat) / 2), 2)
              + cos(radians(vlat)) * cos(radians(glat)) * pow(sin(radians(glon - vlon) / 2), 2) AS hav
    FROM located
)
SELECT event_id, venue_id, group_id,
       CASE WHEN vlat BETWEEN -90 AND 90 AND glat BETWEEN -90 AND 90
            THEN round((2 * 6371010.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)))::DECIMAL(38, 6), 2)::DOUBLE
       END AS group_to_venue_distance_m
FROM h
