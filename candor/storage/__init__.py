"""Storage layer: scratch tables, atomic writes, upsert tables and JSON reports."""
