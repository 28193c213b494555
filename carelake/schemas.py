"""Raw layouts, staging rename maps and model names of the claims warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# Years of the member summary files, one raw table each.
MEMBER_YEARS = (2008, 2009, 2010)

# The seven raw tables loaded by the warehouse.
RAW_TABLES = (
    "beneficiary_2008",
    "beneficiary_2009",
    "beneficiary_2010",
    "inpatient_claims",
    "outpatient_claims",
    "carrier_claims",
    "drug_events",
)

# Member summary: raw column -> staging column, in staging order (after calendar_year).
MEMBER_RENAMES = (
    ("DESYNPUF_ID", "beneficiary_id"),
    ("BENE_BIRTH_DT", "birth_date"),
    ("BENE_DEATH_DT", "death_date"),
    ("BENE_SEX_IDENT_CD", "sex"),
    ("BENE_RACE_CD", "race_cd"),
    ("BENE_ESRD_IND", "esrd_ind"),
    ("SP_STATE_CODE", "state_cd"),
    ("BENE_COUNTY_CD", "county_cd"),
    ("BENE_HI_CVRAGE_TOT_MONS", "part_a_months"),
    ("BENE_SMI_CVRAGE_TOT_MONS", "part_b_months"),
    ("BENE_HMO_CVRAGE_TOT_MONS", "hmo_months"),
    ("PLAN_CVRG_MOS_NUM", "part_d_months"),
)

# A member has one summary row per year; repeated rows of a member-year are copies.
MEMBER_YEAR_KEY = ["beneficiary_id", "calendar_year"]

# Chronic-condition indicators of the member summary and their staged flag names, in order.
CONDITION_FLAGS = (
    ("SP_ALZHDMTA", "has_alzheimers"),
    ("SP_CHF", "has_chf"),
    ("SP_CHRNKIDN", "has_ckd"),
    ("SP_CNCR", "has_cancer"),
    ("SP_COPD", "has_copd"),
    ("SP_DEPRESSN", "has_depression"),
    ("SP_DIABETES", "has_diabetes"),
    ("SP_ISCHMCHT", "has_ischemic_heart"),
    ("SP_OSTEOPRS", "has_osteoporosis"),
    ("SP_RA_OA", "has_ra_oa"),
    ("SP_STRKETIA", "has_stroke_tia"),
)
FLAG_COLUMNS = tuple(flag for _, flag in CONDITION_FLAGS)

# Inpatient claims: raw column -> staging column, in staging order.
INPATIENT_RENAMES = (
    ("DESYNPUF_ID", "beneficiary_id"),
    ("CLM_ID", "claim_id"),
    ("SEGMENT", "segment"),
    ("CLM_FROM_DT", "claim_from_date"),
    ("CLM_THRU_DT", "claim_thru_date"),
    ("CLM_ADMSN_DT", "admission_date"),
    ("NCH_BENE_DSCHRG_DT", "discharge_date"),
    ("PRVDR_NUM", "provider_id"),
    ("AT_PHYSN_NPI", "attending_physician_npi"),
    ("OP_PHYSN_NPI", "operating_physician_npi"),
    ("CLM_PMT_AMT", "claim_payment_amount"),
    ("NCH_PRMRY_PYR_CLM_PD_AMT", "primary_payer_paid"),
    ("CLM_PASS_THRU_PER_DIEM_AMT", "pass_thru_per_diem"),
    ("NCH_BENE_IP_DDCTBL_AMT", "beneficiary_deductible"),
    ("NCH_BENE_PTA_COINSRNC_LBLTY_AM", "beneficiary_coinsurance"),
    ("NCH_BENE_BLOOD_DDCTBL_LBLTY_AM", "beneficiary_blood_deductible"),
    ("CLM_UTLZTN_DAY_CNT", "length_of_stay_days"),
    ("ADMTNG_ICD9_DGNS_CD", "admitting_diagnosis_cd"),
    ("CLM_DRG_CD", "drg_cd"),
) + tuple((f"ICD9_DGNS_CD_{k}", f"dx_{k}") for k in range(1, 11)) + tuple(
    (f"ICD9_PRCDR_CD_{k}", f"proc_{k}") for k in range(1, 7)
)
INPATIENT_DATE_COLUMNS = ("CLM_FROM_DT", "CLM_THRU_DT", "CLM_ADMSN_DT", "NCH_BENE_DSCHRG_DT")
INPATIENT_TYPES = {
    "CLM_ID": "bigint",
    "SEGMENT": "int",
    "CLM_UTLZTN_DAY_CNT": "int",
    "CLM_PMT_AMT": "decimal(12,2)",
    "NCH_PRMRY_PYR_CLM_PD_AMT": "decimal(12,2)",
    "CLM_PASS_THRU_PER_DIEM_AMT": "decimal(12,2)",
    "NCH_BENE_IP_DDCTBL_AMT": "decimal(12,2)",
    "NCH_BENE_PTA_COINSRNC_LBLTY_AM": "decimal(12,2)",
    "NCH_BENE_BLOOD_DDCTBL_LBLTY_AM": "decimal(12,2)",
}

# Full raw inpatient layout (all 37 columns), used by streaming readers that need a fixed schema.
INPATIENT_RAW_SCHEMA = T.StructType(
    [
        T.StructField("DESYNPUF_ID", T.StringType()),
        T.StructField("CLM_ID", T.LongType()),
        T.StructField("SEGMENT", T.IntegerType()),
        T.StructField("CLM_FROM_DT", T.IntegerType()),
        T.StructField("CLM_THRU_DT", T.IntegerType()),
        T.StructField("PRVDR_NUM", T.StringType()),
        T.StructField("CLM_PMT_AMT", T.DecimalType(12, 2)),
        T.StructField("NCH_PRMRY_PYR_CLM_PD_AMT", T.DecimalType(12, 2)),
        T.StructField("AT_PHYSN_NPI", T.StringType()),
        T.StructField("OP_PHYSN_NPI", T.StringType()),
        T.StructField("OT_PHYSN_NPI", T.StringType()),
        T.StructField("CLM_ADMSN_DT", T.IntegerType()),
        T.StructField("ADMTNG_ICD9_DGNS_CD", T.StringType()),
        T.StructField("CLM_PASS_THRU_PER_DIEM_AMT", T.DecimalType(12, 2)),
        T.StructField("NCH_BENE_IP_DDCTBL_AMT", T.DecimalType(12, 2)),
        T.StructField("NCH_BENE_PTA_COINSRNC_LBLTY_AM", T.DecimalType(12, 2)),
        T.StructField("NCH_BENE_BLOOD_DDCTBL_LBLTY_AM", T.DecimalType(12, 2)),
        T.StructField("CLM_UTLZTN_DAY_CNT", T.IntegerType()),
        T.StructField("NCH_BENE_DSCHRG_DT", T.IntegerType()),
        T.StructField("CLM_DRG_CD", T.StringType()),
    ]
    + [T.StructField(f"ICD9_DGNS_CD_{k}", T.StringType()) for k in range(1, 11)]
    + [T.StructField(f"ICD9_PRCDR_CD_{k}", T.StringType()) for k in range(1, 7)]
    + [T.StructField("RECEIVED_TS", T.TimestampType())]
)

# The canonical 18-column inpatient landing extract, in file order.
LANDING_INPATIENT_COLUMNS = (
    ("DESYNPUF_ID", "string"),
    ("CLM_ID", "bigint"),
    ("SEGMENT", "int"),
    ("CLM_FROM_DT", "int"),
    ("CLM_THRU_DT", "int"),
    ("PRVDR_NUM", "string"),
    ("CLM_PMT_AMT", "decimal(12,2)"),
    ("AT_PHYSN_NPI", "string"),
    ("OP_PHYSN_NPI", "string"),
    ("CLM_ADMSN_DT", "int"),
    ("ADMTNG_ICD9_DGNS_CD", "string"),
    ("CLM_UTLZTN_DAY_CNT", "int"),
    ("NCH_BENE_DSCHRG_DT", "int"),
    ("CLM_DRG_CD", "string"),
    ("ICD9_DGNS_CD_1", "string"),
    ("ICD9_DGNS_CD_2", "string"),
    ("ICD9_DGNS_CD_3", "string"),
    ("ICD9_PRCDR_CD_1", "string"),
)

# The member-summary landing extract (the year comes from the file name).
LANDING_MEMBER_COLUMNS = (
    ("DESYNPUF_ID", "string"),
    ("BENE_BIRTH_DT", "int"),
    ("BENE_DEATH_DT", "int"),
    ("BENE_SEX_IDENT_CD", "string"),
    ("BENE_RACE_CD", "string"),
    ("BENE_ESRD_IND", "string"),
    ("SP_STATE_CODE", "string"),
    ("BENE_COUNTY_CD", "string"),
    ("BENE_HI_CVRAGE_TOT_MONS", "int"),
    ("BENE_SMI_CVRAGE_TOT_MONS", "int"),
    ("BENE_HMO_CVRAGE_TOT_MONS", "int"),
    ("PLAN_CVRG_MOS_NUM", "int"),
) + tuple((raw, "int") for raw, _ in CONDITION_FLAGS)
