"""Outputs: raw archive, category CSV folders, database tables, search index, share topic."""
