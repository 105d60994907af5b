"""Diagnoses: ICD-10 chapter lookup and prevalence."""
