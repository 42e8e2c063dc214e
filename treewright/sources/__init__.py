"""Readers and writers for typed tables, raw CSV and JSON records, PMML documents and result tables."""
