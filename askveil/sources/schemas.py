"""Schemas for the input tables and storage layers."""

RULE_ATTRIBUTES = {
    "question_id": "string",
    "field_name": "string",
    "contains_phi": "boolean",
    "deid_method": "string",
    "field_type": "string",
    "question_text": "string",
    "data_type": "string",
    "sensitivity": "string",
    "granularity": "string",
    "replacement": "string",
    "link_records": "boolean",
    "need_original": "boolean",
    "need_aggregates": "boolean",
    "deprecated": "boolean",
    "deprecated_date": "date",
}
RULE = (
    "struct<"
    + ", ".join(f"{name}: {dtype}" for name, dtype in RULE_ATTRIBUTES.items())
    + ">"
)

FORM_REGISTRY = f"""
    entry_no bigint, form_id string, form_name string, target_table string, status string,
    department string, owner_email string, created_date date, field_rules array<{RULE}>
"""
DELIVERIES = "delivery_id bigint, received_at timestamp, payload string"
RAW_RESPONSES = """
    row_id bigint, target_table string, response_id string, form_id string, submitted_at string,
    respondent_email string, ingested_at string, fields_json string
"""
SOURCE_RESPONSES = (
    "form_id string, response_id string, submitted_at timestamp, body string"
)
WEBHOOK_NOTICES = """
    notice_id bigint, form_id string, received_at timestamp,
    entries array<struct<resource_data: struct<response_id: string>>>
"""
ADMIN_REQUESTS = (
    "request_id bigint, received_at timestamp, request_kind string, body string"
)
REGISTRY_FILES = "file_id bigint, uploaded_at timestamp, document string"
DEPLOYED_FLOWS = "flow_no bigint, display_name string, flow_state string"
FORM_SNAPSHOTS = """
    snapshot_id bigint, form_id string, fetched_at timestamp, fetch_status int,
    questions_json string, metadata_json string
"""
ROLE_SNAPSHOTS = """
    snapshot_id bigint, workspace_id string, department string, service_principal_id string,
    fetched_at timestamp, fetch_status int, assignments_json string
"""
APP_REQUESTS = """
    operation_id string, logged_at timestamp, function_name string, success boolean,
    result_code string, duration_ms double, custom_dimensions map<string, string>
"""
APP_LOGS = """
    operation_id string, logged_at timestamp, item_type string, message string, severity_level int,
    dependency_name string, duration_ms double, success boolean,
    custom_dimensions map<string, string>
"""
CURATED_RESPONSES = """
    curated_id bigint, raw_row_id bigint, target_table string, response_id string, form_id string,
    submitted_at string, respondent_email string, ingested_at string, fields_json string
"""
ENCRYPTED_ANSWERS = """
    answer_id bigint, raw_row_id bigint, form_id string, field_name string, encrypted_at timestamp,
    ciphertext string
"""
REJECTED_DELIVERIES = (
    "rejection_id bigint, received_at timestamp, status_code int, payload string"
)

INPUT_TABLES = {
    "form_registry": FORM_REGISTRY,
    "deliveries": DELIVERIES,
    "raw_responses": RAW_RESPONSES,
    "source_responses": SOURCE_RESPONSES,
    "webhook_notices": WEBHOOK_NOTICES,
    "admin_requests": ADMIN_REQUESTS,
    "registry_files": REGISTRY_FILES,
    "deployed_flows": DEPLOYED_FLOWS,
    "form_snapshots": FORM_SNAPSHOTS,
    "role_snapshots": ROLE_SNAPSHOTS,
    "app_requests": APP_REQUESTS,
    "app_logs": APP_LOGS,
    "curated_responses": CURATED_RESPONSES,
    "encrypted_answers": ENCRYPTED_ANSWERS,
    "rejected_deliveries": REJECTED_DELIVERIES,
}

# In the storage layers, row_id is a string: the origin for rows written by the intake (e.g.
# "delivery:17"), or the original numeric ID for rows migrated from a legacy layer. Only migrated
# rows have a curated_id or an answer_id. A row's age is measured from dated_at when it is set.
# A raw row's question_ids are positionally aligned with its stored fields.
RAW_LAYER = """
    row_id string, target_table string, response_id string, form_id string, submitted_at string,
    respondent_email string, ingested_at string, fields_json string, delivery_id bigint,
    question_ids array<string>, dated_at timestamp
"""
CURATED_LAYER = """
    row_id string, target_table string, response_id string, form_id string, submitted_at timestamp,
    respondent_email string, ingested_at timestamp,
    fields array<struct<
        pos: int, field_name: string, value: string, method: string, question_id: string
    >>,
    delivery_id bigint, curated_id bigint, dated_at timestamp
"""
WITHDRAWN = f"""
    {CURATED_LAYER}, findings array<string>, exposed_fields int, respondent string, digest binary
"""
REJECTED = """
    origin string, delivery_id bigint, received_at timestamp, payload string, form_id string,
    status_code int, claimed_form_id string, source_time timestamp
"""
WARNINGS = """
    origin string, delivery_id bigint, received_at timestamp, pos int, form_id string,
    question_id string, warning string
"""
OUTCOMES = """
    origin string, delivery_id bigint, received_at timestamp, form_id string, form_name string,
    response_id string, outcome string, status_code int, message string, errors array<string>,
    raw_table string, curated_table string, answer_count int, curated_fields int,
    decided_at timestamp, registry_version int
"""
REQUEST_OUTCOMES = """
    request_id bigint, received_at timestamp, request_kind string, form_id string, status_code int,
    message string, creates_form boolean
"""
ENCRYPTED_FIELDS = """
    row_id string, form_id string, submitted_at string, ingested_at string, pos int,
    field_name string, key_id string, ciphertext string, answer_id bigint, dated_at timestamp,
    encrypted_at timestamp, rotated_from string
"""
BREACH_NOTIFICATIONS = """
    respondent string, withdrawn bigint, forms bigint, exposed_fields bigint,
    clear_addresses bigint, first_exposed timestamp, readers bigint
"""
AUDIT_SAMPLE = f"{CURATED_LAYER}, sample_no int, form_rows bigint"

WINDOW_ALERTS = """
    alert_rule string, window_start timestamp, window_end timestamp, executions bigint,
    observations bigint, total double, last_logged timestamp, metric_value double, is_firing boolean
"""
DAILY_COUNTS = (
    "form_id string, submitted_date date, responses bigint, last_ingested timestamp"
)
FORM_PAUSES = """
    form_id string, day date, first_run timestamp, last_run timestamp, next_run timestamp
"""
