"""Declared loan tables: names, keys, decimal amounts and string lengths.

The stored tables keep the extracts' column types, lower-cased names and
NULL for NaN, with two declared changes: the four application amounts are
``decimal(15,2)``, and string columns carry a declared maximum length that
the audit checks.
"""

from __future__ import annotations

from dataclasses import dataclass

# Application amounts stored as decimal(15,2).
DECIMAL_AMOUNTS = ("amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price")
DECIMAL_TYPE = "decimal(15,2)"

# Declared maximum lengths of string columns, per stored table.
STRING_LENGTHS: dict[str, dict[str, int]] = {
    "applications": {
        "name_contract_type": 50,
        "code_gender": 1,
        "flag_own_car": 1,
        "flag_own_realty": 1,
        "name_type_suite": 100,
        "name_income_type": 100,
        "name_education_type": 100,
        "name_family_status": 100,
        "name_housing_type": 100,
        "occupation_type": 100,
        "weekday_appr_process_start": 20,
        "organization_type": 100,
        "fondkapremont_mode": 100,
        "housetype_mode": 100,
        "wallsmaterial_mode": 100,
        "emergencystate_mode": 10,
    },
    "bureau": {"credit_active": 50, "credit_currency": 20, "credit_type": 100},
    "bureau_balance": {"status": 10},
    "previous_applications": {
        "name_contract_type": 50,
        "weekday_appr_process_start": 20,
        "flag_last_appl_per_contract": 5,
        "name_cash_loan_purpose": 100,
        "name_contract_status": 50,
        "name_payment_type": 100,
        "code_reject_reason": 50,
        "name_type_suite": 100,
        "name_client_type": 50,
        "name_goods_category": 100,
        "name_portfolio": 50,
        "name_product_type": 50,
        "channel_type": 100,
        "name_seller_industry": 100,
        "name_yield_group": 50,
        "product_combination": 100,
    },
    "pos_cash_balance": {"name_contract_status": 50},
    "installments_payments": {},
    "credit_card_balance": {"name_contract_status": 50},
}


@dataclass(frozen=True)
class ManifestEntry:
    source: str
    target_table: str
    mode: str  # replace or append


# The load order: each extract, the table it fills and how.
MANIFEST = (
    ManifestEntry("application_train", "applications", "replace"),
    ManifestEntry("application_test", "applications", "append"),
    ManifestEntry("bureau", "bureau", "replace"),
    ManifestEntry("bureau_balance", "bureau_balance", "replace"),
    ManifestEntry("previous_application", "previous_applications", "replace"),
    ManifestEntry("pos_cash_balance", "pos_cash_balance", "replace"),
    ManifestEntry("installments_payments", "installments_payments", "replace"),
    ManifestEntry("credit_card_balance", "credit_card_balance", "replace"),
)


@dataclass(frozen=True)
class KeyRule:
    rule: str  # primary_key or foreign_key
    table: str
    column: str
    ref_table: str | None = None


# Key rules over the extracts; "applications" is train and test together.
KEY_RULES = (
    KeyRule("primary_key", "applications", "sk_id_curr"),
    KeyRule("primary_key", "bureau", "sk_id_bureau"),
    KeyRule("primary_key", "previous_application", "sk_id_prev"),
    KeyRule("foreign_key", "bureau", "sk_id_curr", "applications"),
    KeyRule("foreign_key", "bureau_balance", "sk_id_bureau", "bureau"),
    KeyRule("foreign_key", "previous_application", "sk_id_curr", "applications"),
    KeyRule("foreign_key", "pos_cash_balance", "sk_id_curr", "applications"),
    KeyRule("foreign_key", "pos_cash_balance", "sk_id_prev", "previous_application"),
    KeyRule("foreign_key", "installments_payments", "sk_id_curr", "applications"),
    KeyRule("foreign_key", "installments_payments", "sk_id_prev", "previous_application"),
    KeyRule("foreign_key", "credit_card_balance", "sk_id_curr", "applications"),
    KeyRule("foreign_key", "credit_card_balance", "sk_id_prev", "previous_application"),
)

# Stored table whose declared string lengths apply to each audited extract.
AUDITED_LENGTHS = {
    "applications": "applications",
    "bureau": "bureau",
    "bureau_balance": "bureau_balance",
    "previous_application": "previous_applications",
    "pos_cash_balance": "pos_cash_balance",
    "installments_payments": "installments_payments",
    "credit_card_balance": "credit_card_balance",
}
