"""Machine learning models: risk scoring, forecasting, patient clustering and record linkage."""
