-- uses: messages, records
SELECT link, coalesce(sent, 0) AS published, coalesce(stored, 0) AS landed,
    CASE WHEN landed = 0 THEN 'lost' WHEN published = 0 THEN 'unpublished'
        WHEN landed < published THEN 'short' ELSE 'repeated' END AS finding
FROM (SELECT link, count(*) AS sent FROM messages WHERE link != '' GROUP BY link)
FULL JOIN (SELECT link, count(*) AS stored FROM records WHERE link != '' GROUP BY link) USING (link)
WHERE published != landed
