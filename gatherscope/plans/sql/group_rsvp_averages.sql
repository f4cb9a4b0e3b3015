SELECT g.group_id, avg(me.rsvps_to_members_ratio) AS rsvps_to_members_ratio_avg,
       avg(me.positive_rspvs_ratio) AS positive_rspvs_ratio_avg
FROM stg_groups g LEFT JOIN mart_events me ON me.group_id = g.group_id
GROUP BY g.group_id
