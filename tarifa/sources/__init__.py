"""Readers for the upload log, scanned workbook rows, raw CSV lines and reference tables."""
