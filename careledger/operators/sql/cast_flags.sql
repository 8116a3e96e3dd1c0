SELECT id, nachberechnung <> 0 AS nachberechnung, coalesce(versendet, 0) <> 0 AS versendet FROM rechnung
