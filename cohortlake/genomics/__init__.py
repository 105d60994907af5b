"""Genomic variant analysis: quality filtering, hotspots, and cancer and diagnosis associations."""
