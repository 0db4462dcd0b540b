"""Column roles and declared types of the lending tables.

Every operator takes column names as parameters; these lists are the lending
preset that the end-to-end jobs use.
"""

from __future__ import annotations

KEY = "SK_ID_CURR"
LABEL = "TARGET"
MISSING_LABEL = "Missing"

# Placeholder that the source systems write into DAYS_EMPLOYED for applicants
# who are not employed (pensioners and the like).
DAYS_EMPLOYED_PLACEHOLDER = 365243
DAYS_PER_YEAR = 365.25

RAW_NUMERIC = [
    "AMT_INCOME_TOTAL",
    "AMT_CREDIT",
    "AMT_ANNUITY",
    "AMT_GOODS_PRICE",
    "REGION_POPULATION_RELATIVE",
    "DAYS_REGISTRATION",
    "DAYS_ID_PUBLISH",
    "OWN_CAR_AGE",
    "CNT_FAM_MEMBERS",
    "CNT_CHILDREN",
    "REGION_RATING_CLIENT",
    "REGION_RATING_CLIENT_W_CITY",
    "HOUR_APPR_PROCESS_START",
    "EXT_SOURCE_1",
    "EXT_SOURCE_2",
    "EXT_SOURCE_3",
]

CATEGORICAL = [
    "NAME_CONTRACT_TYPE",
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_HOUSING_TYPE",
    "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE",
]

EXT_SOURCES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]

ENGINEERED = [
    "AGE_YEARS",
    "DAYS_EMPLOYED_ANOM",
    "EMPLOYED_YEARS",
    "CREDIT_INCOME_RATIO",
    "ANNUITY_INCOME_RATIO",
    "CREDIT_TERM",
    "CREDIT_GOODS_RATIO",
    "INCOME_PER_FAM_MEMBER",
    "EXT_SOURCE_MEAN",
    "EXT_SOURCE_STD",
    "EXT_SOURCE_COUNT",
]

# The 0/1 placeholder flag bins badly as a number (equal-frequency edges
# collapse), so it is treated as a category.
FLAG_CATEGORICAL = ["DAYS_EMPLOYED_ANOM"]

APPLICATION_NUMERIC_CANDIDATES = RAW_NUMERIC + [
    c for c in ENGINEERED if c not in FLAG_CATEGORICAL
]
APPLICATION_CATEGORICAL_CANDIDATES = CATEGORICAL + FLAG_CATEGORICAL

# Numeric inputs of the baseline (impute, scale) model: every numeric column
# of the application feature table, the flag included.
BASELINE_NUMERIC = RAW_NUMERIC + ENGINEERED

# Declared types of the application table, in the order the scan returns them.
APPLICATION_TYPES = {
    "SK_ID_CURR": "bigint",
    "TARGET": "int",
    "AMT_INCOME_TOTAL": "double",
    "AMT_CREDIT": "double",
    "AMT_ANNUITY": "double",
    "AMT_GOODS_PRICE": "double",
    "REGION_POPULATION_RELATIVE": "double",
    "DAYS_REGISTRATION": "double",
    "DAYS_ID_PUBLISH": "int",
    "OWN_CAR_AGE": "double",
    "CNT_FAM_MEMBERS": "double",
    "CNT_CHILDREN": "int",
    "REGION_RATING_CLIENT": "int",
    "REGION_RATING_CLIENT_W_CITY": "int",
    "HOUR_APPR_PROCESS_START": "int",
    "EXT_SOURCE_1": "double",
    "EXT_SOURCE_2": "double",
    "EXT_SOURCE_3": "double",
    "NAME_CONTRACT_TYPE": "string",
    "CODE_GENDER": "string",
    "FLAG_OWN_CAR": "string",
    "FLAG_OWN_REALTY": "string",
    "NAME_INCOME_TYPE": "string",
    "NAME_EDUCATION_TYPE": "string",
    "NAME_FAMILY_STATUS": "string",
    "NAME_HOUSING_TYPE": "string",
    "OCCUPATION_TYPE": "string",
    "ORGANIZATION_TYPE": "string",
    "DAYS_BIRTH": "int",
    "DAYS_EMPLOYED": "int",
}

# Declared types of the history columns the roll-ups read.
HISTORY_TYPES = {
    "bureau": {
        "SK_ID_BUREAU": "bigint",
        "SK_ID_CURR": "bigint",
        "CREDIT_ACTIVE": "string",
        "DAYS_CREDIT": "int",
        "CREDIT_DAY_OVERDUE": "int",
        "AMT_CREDIT_SUM": "double",
        "AMT_CREDIT_SUM_DEBT": "double",
    },
    "bureau_balance": {
        "SK_ID_BUREAU": "bigint",
        "STATUS": "string",
    },
    "previous_application": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "NAME_CONTRACT_STATUS": "string",
        "AMT_APPLICATION": "double",
        "AMT_CREDIT": "double",
        "DAYS_DECISION": "int",
    },
    "pos_cash_balance": {
        "SK_ID_CURR": "bigint",
        "SK_DPD": "int",
        "SK_DPD_DEF": "int",
        "CNT_INSTALMENT": "double",
    },
    "credit_card_balance": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "MONTHS_BALANCE": "int",
        "AMT_BALANCE": "double",
        "AMT_CREDIT_LIMIT_ACTUAL": "double",
        "SK_DPD": "int",
    },
    "installments_payments": {
        "SK_ID_PREV": "bigint",
        "SK_ID_CURR": "bigint",
        "NUM_INSTALMENT_NUMBER": "int",
        "DAYS_INSTALMENT": "double",
        "DAYS_ENTRY_PAYMENT": "double",
        "AMT_INSTALMENT": "double",
        "AMT_PAYMENT": "double",
    },
}

# Types of further columns of the published tables, which no roll-up reads.
OTHER_TYPES = {
    "bureau_balance": {"MONTHS_BALANCE": "int"},
    "previous_application": {"NAME_CONTRACT_TYPE": "string", "AMT_ANNUITY": "double"},
    "pos_cash_balance": {"SK_ID_PREV": "bigint", "MONTHS_BALANCE": "int", "NAME_CONTRACT_STATUS": "string"},
    "installments_payments": {"NUM_INSTALMENT_VERSION": "double"},
}

# All declared columns of the eight published tables.
TABLE_TYPES = {
    "application_train": APPLICATION_TYPES,
    "application_test": {c: t for c, t in APPLICATION_TYPES.items() if c != LABEL},
    **{name: {**types, **OTHER_TYPES.get(name, {})} for name, types in HISTORY_TYPES.items()},
}

BUREAU_FEATURES = [
    "BUREAU_COUNT",
    "BUREAU_ACTIVE_SHARE",
    "BUREAU_DAYS_CREDIT_MIN",
    "BUREAU_DAYS_CREDIT_MEAN",
    "BUREAU_OVERDUE_MAX",
    "BUREAU_OVERDUE_MEAN",
    "BUREAU_CREDIT_SUM_TOTAL",
    "BUREAU_CREDIT_SUM_DEBT_TOTAL",
    "BUREAU_EVER_DELINQUENT_SHARE",
]
PREVIOUS_FEATURES = [
    "PREV_APP_COUNT",
    "PREV_APPROVED_SHARE",
    "PREV_REFUSED_SHARE",
    "PREV_AMT_APPLICATION_MEAN",
    "PREV_AMT_CREDIT_MEAN",
    "PREV_DAYS_DECISION_MAX",
]
POS_FEATURES = [
    "POS_DPD_MAX",
    "POS_DPD_MEAN",
    "POS_DPD_DEF_MAX",
    "POS_CNT_INSTALMENT_MEAN",
]
CARD_FEATURES = [
    "CC_BALANCE_MEAN",
    "CC_BALANCE_MAX",
    "CC_UTILIZATION_MEAN",
    "CC_DPD_MAX",
]
INSTALMENT_FEATURES = [
    "INSTAL_COUNT",
    "INSTAL_DAYS_LATE_MEAN",
    "INSTAL_DAYS_LATE_MAX",
    "INSTAL_SHORTFALL_MEAN",
    "INSTAL_SHORTFALL_SUM",
]
HISTORY_FEATURES = (
    BUREAU_FEATURES + PREVIOUS_FEATURES + POS_FEATURES + CARD_FEATURES + INSTALMENT_FEATURES
)

FULL_NUMERIC_CANDIDATES = APPLICATION_NUMERIC_CANDIDATES + HISTORY_FEATURES
FULL_CATEGORICAL_CANDIDATES = APPLICATION_CATEGORICAL_CANDIDATES

INTERCEPT = "(intercept)"
