"""Readers and writers: input tables, CSV files, weather responses, stored tables and databases."""
