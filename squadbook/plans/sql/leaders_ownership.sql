WITH leading_managers AS (
    WITH picks AS (FROM picks WHERE gw < 16),
    transfer_history AS (FROM transfer_history WHERE gw < 16)
    SELECT ent_id FROM $season_totals
    QUALIFY rank() OVER (ORDER BY total DESC) <= ceil(count(*) OVER () / 10)),
marked AS (SELECT *, ent_id IN (FROM leading_managers) AS leads FROM picks WHERE gw = 16)
SELECT el_id, count(*) FILTER (leads) AS leaders, count(*) FILTER (NOT leads) AS others,
       leaders / (SELECT nullif(count(DISTINCT ent_id), 0) FROM marked WHERE leads)
           AS leaders_share,
       others / (SELECT nullif(count(DISTINCT ent_id), 0) FROM marked WHERE NOT leads)
           AS others_share
FROM marked GROUP BY el_id
