SELECT
    id,
    if(land = 'D', 'DE', 'unknown') AS land,
    CASE art WHEN 'P' THEN 'PKV' WHEN 'K' THEN 'GKV' WHEN 'Z' THEN 'Sonstige' ELSE 'unknown' END AS art
FROM rechnung
