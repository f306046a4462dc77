"""Simple queries that each answer one common question about the stored tables or feeds."""
