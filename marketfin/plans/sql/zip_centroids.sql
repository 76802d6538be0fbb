-- Per zip prefix, exact lower medians of in-box latitude and longitude.
-- needs: raw_geolocation
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix,
        CASE WHEN regexp_full_match(trim(geolocation_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(geolocation_lat) AS DOUBLE) END AS lat,
        CASE WHEN regexp_full_match(trim(geolocation_lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(trim(geolocation_lng) AS DOUBLE) END AS lng
    FROM raw_geolocation
), inside AS (
    SELECT * FROM points WHERE lat BETWEEN -35 AND 5.5 AND lng BETWEEN -74 AND -34
), lats AS (
    SELECT zip_code_prefix, lat, row_number() OVER (PARTITION BY zip_code_prefix ORDER BY lat) AS r,
           count(*) OVER (PARTITION BY zip_code_prefix) AS n FROM inside
), lngs AS (
    SELECT zip_code_prefix, lng, row_number() OVER (PARTITION BY zip_code_prefix ORDER BY lng) AS r,
           count(*) OVER (PARTITION BY zip_code_prefix) AS n FROM inside
)
SELECT a.zip_code_prefix, a.lat, b.lng
FROM (SELECT zip_code_prefix, lat FROM lats WHERE r = ceil(n * 0.5)) a
JOIN (SELECT zip_code_prefix, lng FROM lngs WHERE r = ceil(n * 0.5)) b USING (zip_code_prefix)
