"""General-purpose DataFrame operators used by the fund analyses."""
