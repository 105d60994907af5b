"""Schema definitions for all sources."""

# Delivery sources hold one file per row; tabular sources hold one record per row.
DELIVERY_SOURCES = ("patient_csv_files", "patient_json_files", "medication_files")
TABULAR_SOURCES = ("patients", "lab_results", "diagnoses", "variants")

# The standard patient columns, in order, mapped to their paths in a nested JSON delivery.
PATIENT_JSON_PATHS = {
    "patient_id": "patientID",
    "first_name": "name.given",
    "last_name": "name.family",
    "date_of_birth": "birthDate",
    "sex": "gender",
    "blood_group": "bloodType",
    "admission_dt": "encounter.admissionDate",
    "discharge_dt": "encounter.dischargeDate",
    "contact_phone": "contact.phone",
    "contact_email": "contact.email",
    "site": "encounter.facility",
}
PATIENT_COLUMNS = tuple(PATIENT_JSON_PATHS)

# The documented keys of the medication log. All are optional, and records may have extra keys.
MEDICATION_KEYS = (
    "dose",
    "end_date",
    "medication_date",
    "medication_id",
    "medication_name",
    "notes",
    "patient_id",
    "prn",
    "route",
    "site",
    "warnings",
)

COLUMN_TYPES = {
    "patients": {"row_seq": "bigint", **dict.fromkeys(PATIENT_COLUMNS, "string")},
    "patient_csv_files": {"file_no": "bigint", "path": "string", "content": "binary"},
    "patient_json_files": {"file_no": "bigint", "path": "string", "content": "string"},
    "medication_files": {"file_no": "bigint", "path": "string", "content": "string"},
    "lab_results": {
        "row_seq": "bigint",
        "lab_id": "bigint",
        "patient_ref": "string",
        "test_name": "string",
        "test_value": "double",
        "test_unit": "string",
        "collection_date": "string",
        "site": "string",
        "received_at": "timestamp_ntz",
    },
    "diagnoses": {
        "diagnosis_id": "string",
        "patient_id": "string",
        "icd10_code": "string",
        "diagnosis_date": "string",
        "severity": "bigint",
        "site": "string",
        "notes": "string",
    },
    "variants": {
        "variant_id": "bigint",
        "patient_ref": "string",
        "gene": "string",
        "chromosome": "string",
        "start_pos": "bigint",
        "ref_allele": "string",
        "alt_allele": "string",
        "clinical_significance": "string",
        "allele_frequency": "double",
        "read_depth": "bigint",
        "site": "string",
        "received_at": "timestamp_ntz",
    },
    "lab_ranges": {
        "test_name": "string",
        "unit": "string",
        "normal_low": "double",
        "normal_high": "double",
        "critical_low": "double",
        "critical_high": "double",
    },
    "icd_chapters": {
        "line_no": "bigint",
        "code_range": "string",
        "chapter_name": "string",
    },
    "gene_reference": {
        "gene": "string",
        "full_name": "string",
        "associated_cancers": "array<string>",
        "chromosome": "string",
    },
}

# Columns required to build the lake. Additional columns are passed through.
REQUIRED_COLUMNS = {
    "patients": ("patient_id", "sex", "site"),
    "patient_csv_files": ("file_no", "path", "content"),
    "patient_json_files": ("file_no", "path", "content"),
    "medication_files": ("file_no", "path", "content"),
    "lab_results": ("patient_ref", "test_name", "test_value", "collection_date"),
    "diagnoses": ("diagnosis_id", "patient_id", "icd10_code"),
    "variants": ("patient_ref", "gene", "clinical_significance"),
    "lab_ranges": (
        "test_name",
        "normal_low",
        "normal_high",
        "critical_low",
        "critical_high",
    ),
    "icd_chapters": ("code_range", "chapter_name"),
}

# The ordering column for each source where "first" and "last" depend on row order.
ORDER_COLUMNS = {
    "patients": "row_seq",
    "lab_results": "row_seq",
    "icd_chapters": "line_no",
}


def to_ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())
