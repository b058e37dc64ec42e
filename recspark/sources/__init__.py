"""Readers: raw text lines and stored tables into typed DataFrames."""
