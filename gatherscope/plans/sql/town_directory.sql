WITH named AS (
    SELECT 'group' AS kind, city AS name, NULL::BIGINT AS venue_id FROM stg_groups
    UNION ALL SELECT 'venue', city, venue_id FROM stg_venues
    UNION ALL SELECT 'resident', city, NULL FROM stg_users
    UNION ALL SELECT 'hometown', hometown_cleaned, NULL FROM stg_users
), spelled AS (
    SELECT kind, venue_id, regexp_replace(name, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS spelling FROM named
), counted AS (
    SELECT lower(spelling) AS town, spelling, count(*) AS n FROM spelled WHERE spelling <> '' GROUP BY ALL
), commonest AS (
    SELECT town, spelling FROM counted QUALIFY row_number() OVER (PARTITION BY town ORDER BY n DESC, spelling) = 1
)
SELECT c.town, c.spelling, count(*) FILTER (WHERE kind = 'group') AS group_count, count(DISTINCT venue_id) AS venue_count,
       count(*) FILTER (WHERE kind = 'resident') AS resident_count, count(*) FILTER (WHERE kind = 'hometown') AS hometown_count
FROM commonest c JOIN spelled s ON lower(s.spelling) = c.town
GROUP BY ALL
