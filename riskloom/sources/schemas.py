"""Source table schemas, in column order, and the constants shared between tables."""

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
TARGET = "target"
ID_COLUMNS = (APPLICANT_ID, CREDIT_ID, LOAN_ID)

# Optional ingestion metadata: the day a payment row was loaded.
LOAD_DAY_COL = "days_loaded"

# The sentinel that the sources use for a missing value in a day column.
MISSING_DAY_SENTINEL = 365243

_APPLICATION_SCHEMA = {
    "name_contract_type": "string",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "cnt_children": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "name_type_suite": "string",
    "name_income_type": "string",
    "name_education_type": "string",
    "name_family_status": "string",
    "name_housing_type": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "own_car_age": "double",
    "flag_mobil": "int",
    "flag_emp_phone": "int",
    "flag_cont_mobile": "int",
    "flag_phone": "int",
    "flag_email": "int",
    "occupation_type": "string",
    "cnt_fam_members": "double",
    "region_rating_client": "int",
    "weekday_appr_process_start": "string",
    "reg_region_not_live_region": "int",
    "reg_city_not_work_city": "int",
    "organization_type": "string",
    "ext_source_1": "double",
    "ext_source_2": "double",
    "ext_source_3": "double",
    "elevators_avg": "double",
    "floorsmax_avg": "double",
    "floorsmin_medi": "double",
    "years_build_medi": "double",
    "fondkapremont_mode": "string",
    "housetype_mode": "string",
    "wallsmaterial_mode": "string",
    "days_last_phone_change": "double",
    **{f"flag_document_{number}": "int" for number in range(2, 22)},
    "amt_req_credit_bureau_hour": "double",
    "amt_req_credit_bureau_day": "double",
    "amt_req_credit_bureau_week": "double",
    "amt_req_credit_bureau_mon": "double",
}

# The eight tables that features are built from.
SOURCE_SCHEMAS = {
    "application_train": {APPLICANT_ID: "bigint", TARGET: "int", **_APPLICATION_SCHEMA},
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_SCHEMA},
    "bureau": {
        CREDIT_ID: "bigint",
        APPLICANT_ID: "bigint",
        "credit_active": "string",
        "credit_currency": "string",
        "days_credit": "double",
        "credit_day_overdue": "double",
        "days_credit_enddate": "double",
        "amt_credit_max_overdue": "double",
        "cnt_credit_prolong": "bigint",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_sum_limit": "double",
        "amt_credit_sum_overdue": "double",
        "credit_type": "string",
        "days_credit_update": "double",
        "amt_annuity": "double",
    },
    "bureau_balance": {
        CREDIT_ID: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_type": "string",
        "amt_annuity": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_down_payment": "double",
        "amt_goods_price": "double",
        "weekday_appr_process_start": "string",
        "hour_appr_process_start": "bigint",
        "flag_last_appl_per_contract": "string",
        "rate_down_payment": "double",
        "name_cash_loan_purpose": "string",
        "name_contract_status": "string",
        "days_decision": "bigint",
        "name_payment_type": "string",
        "code_reject_reason": "string",
        "name_type_suite": "string",
        "name_client_type": "string",
        "name_goods_category": "string",
        "name_portfolio": "string",
        "name_product_type": "string",
        "channel_type": "string",
        "name_seller_industry": "string",
        "cnt_payment": "double",
        "name_yield_group": "string",
        "product_combination": "string",
        "days_first_drawing": "double",
        "days_first_due": "double",
        "days_last_due_1st_version": "double",
        "days_last_due": "double",
        "days_termination": "double",
    },
    "pos_cash_balance": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "name_contract_status": "string",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "installments_payments": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "num_instalment_version": "double",
        "num_instalment_number": "double",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
        LOAD_DAY_COL: "bigint",
    },
    "credit_card_balance": {
        APPLICANT_ID: "bigint",
        LOAN_ID: "bigint",
        "months_balance": "bigint",
        "amt_balance": "double",
        "amt_credit_limit_actual": "double",
        "amt_drawings_atm_current": "double",
        "amt_drawings_current": "double",
        "amt_drawings_other_current": "double",
        "amt_drawings_pos_current": "double",
        "amt_inst_min_regularity": "double",
        "amt_payment_total_current": "double",
        "amt_receivable_principal": "double",
        "amt_recivable": "double",
        "amt_total_receivable": "double",
        "cnt_drawings_atm_current": "double",
        "cnt_drawings_current": "double",
        "cnt_drawings_other_current": "double",
        "cnt_drawings_pos_current": "double",
        "cnt_instalment_mature_cum": "double",
        "name_contract_status": "string",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = tuple(
    name for name in SOURCE_SCHEMAS if name not in APPLICATION_TABLES
)

SCHEMAS = {
    **SOURCE_SCHEMAS,
    "model_scores": {APPLICANT_ID: "bigint", "model_name": "string", "score": "double"},
    "holdout_scores": {
        APPLICANT_ID: "bigint",
        "model_name": "string",
        "fold": "int",
        "score": "double",
    },
    "bureau_csv_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "feature_drop_list": {"feature_name": "string"},
}


def get_schema_ddl(table_name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[table_name].items()
    )


def require_columns(table_name: str, columns: list[str]) -> None:
    """Raise ValueError if any of the table's required columns is missing from `columns`."""
    missing_cols = [
        c for c in SCHEMAS.get(table_name, ()) if c not in columns and c != LOAD_DAY_COL
    ]
    if missing_cols:
        raise ValueError(f"Source {table_name} lacks the columns {missing_cols}")
