-- First required field that is null or empty.
SELECT customer_id, CASE WHEN name IS NULL OR name = '' THEN 'name' WHEN email IS NULL OR email = '' THEN 'email'
                         WHEN city IS NULL OR city = '' THEN 'city' END AS first_missing FROM shoppers
