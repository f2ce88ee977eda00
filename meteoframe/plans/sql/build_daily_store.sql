-- Distinct daily station rows of the loaded files that the crosswalk lists.
WITH rows AS (
    SELECT STATION AS GHCN_ID, CAST(try_strptime(DATE, '%Y-%m-%d') AS DATE) AS date,
           try_cast(trim(TMIN, ' ') AS DOUBLE) AS tmin, try_cast(trim(TMAX, ' ') AS DOUBLE) AS tmax,
           try_cast(trim(PRCP, ' ') AS DOUBLE) AS precip, try_cast(trim(SNOW, ' ') AS DOUBLE) AS snow,
           try_cast(trim(SNWD, ' ') AS DOUBLE) AS snwd, try_cast(trim(TAVG, ' ') AS DOUBLE) AS tavg,
           try_cast(trim(LATITUDE, ' ') AS DOUBLE) AS latitude, try_cast(trim(LONGITUDE, ' ') AS DOUBLE) AS longitude,
           try_cast(trim(ELEVATION, ' ') AS DOUBLE) AS elevation, NAME AS name
    FROM daily_raw WHERE ends_with(file_name, '.csv') AND try_strptime(DATE, '%Y-%m-%d') IS NOT NULL
)
SELECT DISTINCT GHCN_ID, latitude, longitude, elevation, name FROM rows
WHERE GHCN_ID IN (SELECT GHCN_ID FROM crosswalk WHERE GHCN_ID IS NOT NULL)
