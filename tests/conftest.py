import os
import sys
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from carelake.schemas import CONDITION_FLAGS, INPATIENT_RAW_SCHEMA
from tests.edge_rows import CLAIMS, MEMBERS


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(os.path.dirname(data_root.rstrip("/")), "odd") \
        if not os.path.isdir(os.path.join(data_root, "odd")) else os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("carelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch + "/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


# Hand-made raw rows shared by the edge-case and build tests (made up for the tests).


@pytest.fixture(scope="session")
def raw_claims(spark):
    rows = []
    names = [f.name for f in INPATIENT_RAW_SCHEMA.fields]
    for m, c, seg, adm, dis, days, drg, dx1, paid in CLAIMS:
        r = dict.fromkeys(names)
        r.update(DESYNPUF_ID=m, CLM_ID=c, SEGMENT=seg, CLM_ADMSN_DT=adm, NCH_BENE_DSCHRG_DT=dis,
                 CLM_UTLZTN_DAY_CNT=days, CLM_DRG_CD=drg, ICD9_DGNS_CD_1=dx1,
                 CLM_PMT_AMT=Decimal(paid))
        rows.append(tuple(r[n] for n in names))
    return spark.createDataFrame(rows, INPATIENT_RAW_SCHEMA)


@pytest.fixture(scope="session")
def raw_members(spark):
    schema = ("DESYNPUF_ID string, BENE_BIRTH_DT int, BENE_DEATH_DT int, BENE_SEX_IDENT_CD string, "
              "BENE_RACE_CD string, BENE_ESRD_IND string, SP_STATE_CODE string, BENE_COUNTY_CD string, "
              "BENE_HI_CVRAGE_TOT_MONS int, BENE_SMI_CVRAGE_TOT_MONS int, BENE_HMO_CVRAGE_TOT_MONS int, "
              "PLAN_CVRG_MOS_NUM int, " + ", ".join(f"{raw} int" for raw, _ in CONDITION_FLAGS))
    by_year = {}
    for y in (2008, 2009, 2010):
        rows = []
        for m, year, born, died, sex, ones in MEMBERS:
            if year != y:
                continue
            flags = [None if ones is None else (1 if raw in ones else 2) for raw, _ in CONDITION_FLAGS]
            rows.append((m, born, died, sex, "1", "0", "01", "001", 12, 12, 0, 12, *flags))
        by_year[y] = spark.createDataFrame(rows, schema)
    return by_year


