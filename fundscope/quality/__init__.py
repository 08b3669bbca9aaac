"""Data quality: the declared tests, and audits of the raw tables, the pages and the taxonomy."""
