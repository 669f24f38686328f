"""Cleaning rules that prepare raw source data for analysis."""
