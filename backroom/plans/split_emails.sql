-- User and domain of e-mails with exactly two '@' parts (trailing empty parts dropped).
SELECT customer_id,
       CASE WHEN len(p) = 2 THEN p[1] END AS email_user, CASE WHEN len(p) = 2 THEN p[2] END AS email_domain
FROM (SELECT customer_id, CASE WHEN email IS NULL THEN NULL WHEN regexp_replace(email, '@+$', '') = '' THEN []
                  ELSE string_split(regexp_replace(email, '@+$', ''), '@') END AS p
      FROM shoppers)
