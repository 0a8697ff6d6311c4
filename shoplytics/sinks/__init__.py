"""Idempotent result tables: run tables, keyed stores and relational exports."""
