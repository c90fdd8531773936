WITH {facts}, volumes AS (
    SELECT buyer_region AS r_name, o_year, map_from_entries(list((seller_nation, volume))) AS by_nation, sum(volume) AS total
    FROM (
        SELECT buyer_region, o_year, seller_nation, sum(revenue) AS volume
        FROM sold
        WHERE p_type = 'ECONOMY ANODIZED STEEL' AND o_year IN (1995, 1996) AND buyer_region IS NOT NULL AND seller_nation IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT r_name, o_year, n_name, CAST(coalesce(by_nation[n_name], 0) AS DOUBLE) / CAST(total AS DOUBLE) AS mkt_share
FROM volumes, (SELECT DISTINCT n_name FROM geo_nation)
