SELECT g.group_id, length(g.name) AS group_name_length, length(g.description) AS group_description_length,
       count(e.event_id) AS event_count,
       round(avg(length(e.name))::DECIMAL(38, 6), 2)::DOUBLE AS event_name_length_avg,
       round(avg(length(e.description))::DECIMAL(38, 6), 2)::DOUBLE AS event_description_length_avg,
       date_sub('day', min(e.start_time), max(e.start_time)) AS group_active_time,
       count(e.event_id) / nullif(date_sub('day', min(e.start_time), max(e.start_time)), 0)::DOUBLE * 30 AS events_per_month
FROM stg_groups g
LEFT JOIN stg_events e ON e.group_id = g.group_id
GROUP BY g.group_id, g.name, g.description
