-- Each cleaned transaction once.
SELECT DISTINCT * FROM clean_transactions
