-- Raw daily rows of station files failing parsing or a quality flag.
WITH rows AS (SELECT * FROM daily_raw WHERE file_name LIKE '%.csv'),
checked AS (
    SELECT file_name, STATION, DATE,
        list_sort(list_concat(
            CASE WHEN try_strptime(DATE, '%Y-%m-%d') IS NULL OR NOT regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN ['bad_date'] ELSE [] END,
            CASE WHEN (TMIN IS NOT NULL AND try_cast(trim(TMIN, ' ') AS DOUBLE) IS NULL)
                   OR (TMAX IS NOT NULL AND try_cast(trim(TMAX, ' ') AS DOUBLE) IS NULL)
                   OR (PRCP IS NOT NULL AND try_cast(trim(PRCP, ' ') AS DOUBLE) IS NULL)
                   OR (SNOW IS NOT NULL AND try_cast(trim(SNOW, ' ') AS DOUBLE) IS NULL)
                   OR (SNWD IS NOT NULL AND try_cast(trim(SNWD, ' ') AS DOUBLE) IS NULL)
                   OR (TAVG IS NOT NULL AND try_cast(trim(TAVG, ' ') AS DOUBLE) IS NULL) THEN ['bad_number'] ELSE [] END,
            CASE WHEN coalesce(split_part(TMAX_ATTRIBUTES, ',', 2), '') <> '' THEN ['qc_tmax'] ELSE [] END,
            CASE WHEN coalesce(split_part(TMIN_ATTRIBUTES, ',', 2), '') <> '' THEN ['qc_tmin'] ELSE [] END,
            CASE WHEN coalesce(split_part(PRCP_ATTRIBUTES, ',', 2), '') <> '' THEN ['qc_prcp'] ELSE [] END,
            CASE WHEN STATION <> trim(STATION, ' ') OR DATE <> trim(DATE, ' ') OR LATITUDE <> trim(LATITUDE, ' ')
                   OR LONGITUDE <> trim(LONGITUDE, ' ') OR ELEVATION <> trim(ELEVATION, ' ') OR NAME <> trim(NAME, ' ')
                   OR PRCP <> trim(PRCP, ' ') OR PRCP_ATTRIBUTES <> trim(PRCP_ATTRIBUTES, ' ')
                   OR SNOW <> trim(SNOW, ' ') OR SNWD <> trim(SNWD, ' ') OR TMAX <> trim(TMAX, ' ')
                   OR TMAX_ATTRIBUTES <> trim(TMAX_ATTRIBUTES, ' ') OR TMIN <> trim(TMIN, ' ')
                   OR TMIN_ATTRIBUTES <> trim(TMIN_ATTRIBUTES, ' ') OR TAVG <> trim(TAVG, ' ') THEN ['padded'] ELSE [] END
        )) AS issues
    FROM rows
)
SELECT * FROM checked WHERE len(issues) > 0
