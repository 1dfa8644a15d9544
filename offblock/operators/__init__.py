"""Lazy DataFrame transformations for cleaning, data quality, reporting, sampling and evaluation."""
