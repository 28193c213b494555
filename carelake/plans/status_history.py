"""History of each stay's readmission status, as claims and corrections arrived.

A figure published earlier can be reproduced from the rows valid at its time,
and explained by what changed since. Three steps lead there:

1. Versions of segments give versions of stays: a stay is collapsed anew at every
   receipt for its claim, and lasts until the next one.
2. A stay's status depends on the admission day of the member's next stay, which
   changes as other stays come, go and are corrected. It is looked up among the
   stays of the same day first, then among days, as a day has one last stay at any
   time. So no task holds all stays of a member, only one or a few rows for each day.
3. Periods that follow each other with the same status become one.

Claims without an id or a receipt time take no part, and repeated rows change nothing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import flag_overlap, flag_readmission, gap_days, parse_packed_date
from carelake.session import cut_lineage
from carelake.sources.raw import read_table

#: End of a period that lasts, in microseconds.
FOREVER = (1 << 63) - 1
STATUS = ("is_30d_readmit", "is_transfer_or_overlap", "days_to_readmit")

_ROWS_OUT = 10_000
_STAY = ("beneficiary_id", "day", "claim_id", "discharged", "since", "until")
_STAY_TYPES = "beneficiary_id string, day int, claim_id long, discharged int, since long, until long, next_day int"


def stay_versions(raw: DataFrame) -> DataFrame:
    """Every state of every stay: member, claim, admission and discharge (days since 1970), and its period."""
    segments = (raw.where(F.col("CLM_ID").isNotNull() & F.col("RECEIVED_TS").isNotNull())
                .select(F.col("CLM_ID").cast("long").alias("claim_id"), "SEGMENT",
                        F.unix_micros(F.col("RECEIVED_TS").cast("timestamp")).alias("received"),
                        F.col("DESYNPUF_ID").cast("string").alias("beneficiary_id"),
                        F.unix_date(parse_packed_date("CLM_ADMSN_DT")).alias("day"),
                        F.unix_date(parse_packed_date("NCH_BENE_DSCHRG_DT")).alias("discharged"))
                .dropDuplicates(["claim_id", "SEGMENT", "received"]))

    def until(*keys: str):
        return F.coalesce(F.lead("received").over(Window.partitionBy(*keys).orderBy("received")), F.lit(FOREVER))

    receipts = (segments.select("claim_id", "received").distinct()
                .select("claim_id", F.col("received").alias("since"), until("claim_id").alias("until")))
    versions = segments.withColumn("replaced", until("claim_id", "SEGMENT"))
    return (versions.where("beneficiary_id is not null and day is not null").join(receipts, "claim_id")
            .where("since >= received and since < replaced")
            .groupBy("beneficiary_id", "claim_id", "since", "until")
            .agg(F.min("day").alias("day"), F.max("discharged").alias("discharged"))
            .select(*_STAY))


def following(periods: Sequence[tuple[int, int]]) -> Iterator[tuple[int, int, int, int | None]]:
    """(row, since, until, next row) for rows that each exist from a time until another.

    The next row is the first after it that exists at the time; a row has one
    result for each stretch of time with the same next row.
    """
    starts, ends = defaultdict(list), defaultdict(list)
    for row, (since, until) in enumerate(periods):
        starts[since].append(row)
        if until != FOREVER:
            ends[until].append(row)
    present: list[int] = []
    current: dict[int, tuple[int, int | None]] = {}
    for time in sorted(starts.keys() | ends.keys()):
        for row in ends[time]:
            del present[bisect_left(present, row)]
            since, after = current.pop(row)
            yield row, since, time, after
        for row in starts[time]:
            insort(present, row)
        # Only new rows and those just before a change can have another next row.
        changed = set(starts[time])
        for row in chain(starts[time], ends[time]):
            if place := bisect_left(present, row):
                changed.add(present[place - 1])
        for row in changed:
            place = bisect_left(present, row) + 1
            after = present[place] if place < len(present) else None
            if row in current:
                since, before = current[row]
                if before == after:
                    continue
                yield row, since, time, before
            current[row] = time, after
    for row, (since, after) in current.items():
        yield row, since, FOREVER, after


def _with_next_day(keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds the next stay's day to sorted stays, within groups that share the first ``keys`` columns."""
    schema = pa.schema([("beneficiary_id", pa.string()), ("day", pa.int32()), ("claim_id", pa.int64()),
                        ("discharged", pa.int32()), ("since", pa.int64()), ("until", pa.int64()),
                        ("next_day", pa.int32())])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(batch.column(c).to_pylist() for c in _STAY)) for batch in batches)
        out: list[tuple] = []
        for _, group in groupby(rows, itemgetter(*range(keys))):
            stays = list(group)
            for row, since, until, after in following([stay[4:] for stay in stays]):
                out.append((*stays[row][:4], since, until, None if after is None else stays[after][1]))
                if len(out) >= _ROWS_OUT:
                    yield batch_of(out)
                    out = []
        if out:
            yield batch_of(out)
    return run


def status_history(raw: DataFrame) -> DataFrame:
    """One row per stay and longest period with the same readmission status, from all versions of its segments."""
    order = ["beneficiary_id", "day", F.col("discharged").asc_nulls_last(), "claim_id"]
    same_day = cut_lineage(stay_versions(raw).repartition("beneficiary_id", "day").sortWithinPartitions(*order)
                           .mapInArrow(_with_next_day(2), _STAY_TYPES))
    last_of_day = same_day.where("next_day is null").select(*_STAY)
    later = (last_of_day.repartition("beneficiary_id").sortWithinPartitions(*order)
             .mapInArrow(_with_next_day(1), _STAY_TYPES))
    discharge, readmitted = F.date_from_unix_date("discharged"), F.date_from_unix_date("next_day")
    periods = same_day.where("next_day is not null").unionByName(later).select(
        "beneficiary_id", F.col("claim_id").alias("index_claim_id"), "since", "until",
        flag_readmission(discharge, readmitted).alias("is_30d_readmit"),
        flag_overlap(discharge, readmitted).alias("is_transfer_or_overlap"),
        gap_days(discharge, readmitted).alias("days_to_readmit"))
    stay = Window.partitionBy("beneficiary_id", "index_claim_id").orderBy("since")
    state = F.struct("since", *STATUS)
    before = F.lag(F.struct(F.col("until").alias("since"), *STATUS)).over(stay)
    runs = (periods.withColumn("changed", (~state.eqNullSafe(before)).cast("int"))
            .withColumn("run", F.sum("changed").over(stay)))
    last = F.max("until")
    return (runs.groupBy("beneficiary_id", "index_claim_id", "run", *STATUS)
            .agg(F.timestamp_micros(F.min("since")).alias("valid_from"),
                 F.when(last != FOREVER, F.timestamp_micros(last)).alias("valid_to"))
            .select("beneficiary_id", "index_claim_id", "valid_from", "valid_to", *STATUS))


def readmission_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_history(read_table(spark, data_dir, "inpatient_claims"))
