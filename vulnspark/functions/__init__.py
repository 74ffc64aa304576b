"""Reusable column expressions: text cleaning, dates, IDs and packed lists."""
