"""Web analytics: flatten raw JSON responses into one typed table per report."""
