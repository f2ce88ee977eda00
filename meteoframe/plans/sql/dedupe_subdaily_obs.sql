-- Distinct readings over every column (NaN equals NaN, null equals null).
SELECT DISTINCT * FROM subdaily_obs
