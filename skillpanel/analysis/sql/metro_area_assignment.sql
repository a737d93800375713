WITH located AS (
    SELECT ym, nullif(posting_id, -999) AS posting_id, lat, lon,
        CASE WHEN msa NOT IN (FROM markers) THEN msa END AS msa
    FROM postings WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
rural AS (
    SELECT DISTINCT ym, posting_id, lat, lon
    FROM located WHERE posting_id IS NOT NULL AND msa IS NULL
),
distances AS (
    SELECT p.lat, p.lon, msa, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - p.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(p.lat)) * sin(radians(a.lon - p.lon) / 2) ^ 2))) AS km
    FROM (SELECT DISTINCT lat, lon FROM rural) p,
        (SELECT DISTINCT lat, lon, msa FROM located WHERE msa IS NOT NULL) a
),
nearest AS (
    SELECT lat, lon, min(msa) AS msa_assigned, min(km) AS distance_km
    FROM (FROM distances QUALIFY km <= min(km) OVER (PARTITION BY lat, lon) + 0.000001)
    GROUP BY lat, lon
)
FROM rural LEFT JOIN nearest USING (lat, lon)
