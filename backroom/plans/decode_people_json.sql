-- Typed people records; mistyped or absent fields are null.
WITH r AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS body FROM broker_messages
           WHERE topic = 'people' AND value IS NOT NULL)
SELECT "partition", "offset", CAST({{int:sno}} AS INT) AS sno, {{text:name}} AS name, {{text:city}} AS city
FROM r WHERE {{isobj}}
