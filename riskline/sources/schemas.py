"""Declared column types of the eight loan extracts, by lower-case name.

CSV files carry no types. Inferring them would read every file twice and give a
column another type whenever a delivery happens to hold only whole numbers.
"""

from __future__ import annotations

from riskline.sources.catalog import DECIMAL_AMOUNTS, DECIMAL_TYPE, STRING_LENGTHS

# Measures of the applicant's building; each comes as average, mode and median.
BUILDING_MEASURES = (
    "apartments basementarea years_beginexpluatation years_build commonarea elevators entrances floorsmax floorsmin "
    "landarea livingapartments livingarea nonlivingapartments nonlivingarea"
).split()
DOCUMENT_FLAGS = [f"flag_document_{n}" for n in range(2, 22)]

_APPLICATION = {
    "bigint": "sk_id_curr",
    "int": "cnt_children days_birth days_employed days_id_publish",
    "smallint": (
        "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile flag_phone flag_email region_rating_client "
        "region_rating_client_w_city hour_appr_process_start reg_region_not_live_region reg_region_not_work_region "
        "live_region_not_work_region reg_city_not_live_city reg_city_not_work_city live_city_not_work_city " + " ".join(DOCUMENT_FLAGS)
    ),
    DECIMAL_TYPE: " ".join(DECIMAL_AMOUNTS),
    "double": (
        "region_population_relative days_registration own_car_age cnt_fam_members ext_source_1 ext_source_2 ext_source_3 totalarea_mode "
        "obs_30_cnt_social_circle def_30_cnt_social_circle obs_60_cnt_social_circle def_60_cnt_social_circle days_last_phone_change "
        "amt_req_credit_bureau_hour amt_req_credit_bureau_day amt_req_credit_bureau_week amt_req_credit_bureau_mon "
        "amt_req_credit_bureau_qrt amt_req_credit_bureau_year "
        + " ".join(f"{measure}_{kind}" for kind in ("avg", "mode", "medi") for measure in BUILDING_MEASURES)
    ),
    "string": " ".join(STRING_LENGTHS["applications"]),
}

_COLUMNS = {
    "application_train": _APPLICATION | {"smallint": "target " + _APPLICATION["smallint"]},
    "application_test": _APPLICATION,
    "bureau": {
        "bigint": "sk_id_curr sk_id_bureau",
        "int": "days_credit credit_day_overdue cnt_credit_prolong days_credit_update",
        "double": (
            "days_credit_enddate days_enddate_fact amt_credit_max_overdue amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit "
            "amt_credit_sum_overdue amt_annuity"
        ),
        "string": " ".join(STRING_LENGTHS["bureau"]),
    },
    "bureau_balance": {"bigint": "sk_id_bureau", "int": "months_balance", "string": "status"},
    "previous_application": {
        "bigint": "sk_id_prev sk_id_curr",
        "int": "days_decision",
        "smallint": "hour_appr_process_start nflag_last_appl_in_day",
        "double": (
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price rate_down_payment rate_interest_primary "
            "rate_interest_privileged sellerplace_area cnt_payment days_first_drawing days_first_due days_last_due_1st_version "
            "days_last_due days_termination nflag_insured_on_approval"
        ),
        "string": " ".join(STRING_LENGTHS["previous_applications"]),
    },
    "pos_cash_balance": {
        "bigint": "sk_id_prev sk_id_curr",
        "int": "months_balance sk_dpd sk_dpd_def",
        "double": "cnt_instalment cnt_instalment_future",
        "string": "name_contract_status",
    },
    "installments_payments": {
        "bigint": "sk_id_prev sk_id_curr",
        "int": "num_instalment_number",
        "double": "num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment",
    },
    "credit_card_balance": {
        "bigint": "sk_id_prev sk_id_curr",
        "int": "months_balance cnt_drawings_current sk_dpd sk_dpd_def",
        "double": (
            "amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_current amt_drawings_other_current "
            "amt_drawings_pos_current amt_inst_min_regularity amt_payment_current amt_payment_total_current amt_receivable_principal "
            "amt_recivable amt_total_receivable cnt_drawings_atm_current cnt_drawings_other_current cnt_drawings_pos_current "
            "cnt_instalment_mature_cum"
        ),
        "string": "name_contract_status",
    },
}


def declared_types(table: str) -> dict[str, str]:
    """Type of each column of an extract, by lower-case name."""
    return {name: type_name for type_name, names in _COLUMNS[table].items() for name in names.split()}
