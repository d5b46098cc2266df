-- Trim control characters and spaces, lower-case, capitalize the first character.
SELECT customer_id, upper(substring(t, 1, 1)) || substring(t, 2) AS name_normalized
FROM (SELECT customer_id, lower(regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t FROM shoppers)
