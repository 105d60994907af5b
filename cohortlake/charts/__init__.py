"""Datasets for the standard charts, ready for any plotting tool."""
