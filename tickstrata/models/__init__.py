"""Statistical models fitted to the gold series."""
