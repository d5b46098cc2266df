-- Word counts of lower-cased requirement texts split on single spaces (trailing empties dropped).
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(CASE WHEN t = '' THEN [] ELSE string_split(t, ' ') END) AS w
      FROM (SELECT regexp_replace(lower(special_requirements), ' +$', '') AS t FROM reservations
            WHERE special_requirements IS NOT NULL))
GROUP BY w
