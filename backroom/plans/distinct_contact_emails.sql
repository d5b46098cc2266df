-- Distinct e-mails of employees and shoppers.
SELECT email FROM employees UNION SELECT email FROM shoppers
