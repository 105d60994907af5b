"""Medication log processing: supplies, treatment episodes and the lab response to each drug."""
