SELECT * EXCLUDE (age_group) FROM transactions
