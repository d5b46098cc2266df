-- Employee and shopper e-mails, duplicates kept.
SELECT 'employee' AS source, email FROM employees UNION ALL SELECT 'shopper', email FROM shoppers
