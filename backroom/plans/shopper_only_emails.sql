-- Shopper e-mails no employee uses.
SELECT email FROM shoppers EXCEPT SELECT email FROM employees
