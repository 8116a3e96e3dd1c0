WITH RECURSIVE items AS (
    SELECT DISTINCT rez_nr, lei_nummer FROM rechnzeile WHERE rez_nr <> 0 AND lei_nummer <> ''
),
baskets AS (
    SELECT count(DISTINCT rez_nr) FROM items
),
singles AS (
    SELECT lei_nummer, count(*) / (FROM baskets) AS share FROM items GROUP BY lei_nummer
),
subsets AS (
    SELECT rez_nr, [lei_nummer] AS members FROM items
    UNION ALL
    SELECT s.rez_nr, list_append(s.members, i.lei_nummer)
    FROM subsets s JOIN items i ON i.rez_nr = s.rez_nr AND i.lei_nummer > s.members[-1]
    QUALIFY count(*) OVER (PARTITION BY s.members, i.lei_nummer) * 200 >= (FROM baskets)
),
frequent AS (
    SELECT members, count(*) AS receipts FROM subsets WHERE len(members) > 1 GROUP BY members
)
SELECT
    array_to_string(members, '+') AS services,
    len(members)::INT AS service_count,
    receipts,
    receipts / (FROM baskets) AS support,
    receipts / (FROM baskets) / product(singles.share) AS lift
FROM frequent JOIN singles ON list_contains(members, lei_nummer)
GROUP BY members, receipts
