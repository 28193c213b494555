"""Landing-line parsing against a plain Python reading of the same rules."""

import gzip
import os
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from carelake.plans import landing_load
from carelake.schemas import LANDING_INPATIENT_COLUMNS, LANDING_MEMBER_COLUMNS
from carelake.sources.raw import read_table

TOKENS = {"", "NA", "null", "NULL"}


def split_line(line: str) -> list[tuple[str, bool]]:
    """Fields of a CSV line as (value text, quoted), by a character scanner."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        quoted_ok = False
        if j < n and line[j] == '"':
            k, buf = j + 1, []
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    break
                buf.append(line[k])
                k += 1
            if k < n:  # closing quote found
                m = k + 1
                while m < n and line[m] == " ":
                    m += 1
                if m == n or line[m] == ",":
                    fields.append(("".join(buf), True))
                    quoted_ok = True
                    i = m
        if not quoted_ok:
            m = line.find(",", i)
            m = n if m < 0 else m
            fields.append((line[i:m], False))
            i = m
        if i >= n:
            return fields
        i += 1  # skip the comma
        if i == n:
            fields.append(("", False))
            return fields


def value_of(text: str, quoted: bool):
    if quoted:
        return text if text != "" else None
    t = text.strip(" ")
    return None if t in TOKENS else t


def typed_ok(v, kind):
    if v is None or kind == "string":
        return True
    if kind in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return False
        lim = 2**31 if kind == "int" else 2**63
        return -lim <= int(v) < lim
    if kind == "decimal(12,2)":
        m = re.fullmatch(r"[+-]?([0-9]+)(\.[0-9]{0,2})?", v)
        return bool(m) and len(m.group(1).lstrip("0")) <= 10
    raise AssertionError(kind)


def expected(lines, pattern, columns):
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    ok, bad = {}, {}
    for f, rows in by_file.items():
        if not re.match(pattern, f) or 1 not in rows:
            continue
        header = [value_of(t, q) for t, q in split_line(rows[1])]
        header = [(h or "").strip().upper() for h in header]
        for n, line in rows.items():
            if n == 1:
                continue
            vals = [value_of(t, q) for t, q in split_line(line)]
            if len(vals) != len(header):
                bad[(f, n)] = "field_count"
                continue
            rec = {}
            good = True
            for name, kind in columns:
                v = vals[header.index(name)] if name in header else None
                good &= typed_ok(v, kind)
                rec[name] = v
            if good:
                ok[(f, n)] = rec
            else:
                bad[(f, n)] = "bad_value"
    return ok, bad


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_landing_parse_matches_scanner(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, data_dir, "landing_lines").collect()]
    exp_ip_ok, exp_ip_bad = expected(lines, r"inpatient_extract_", LANDING_INPATIENT_COLUMNS)
    exp_b_ok, exp_b_bad = expected(lines, r"beneficiary_summary_[0-9]{4}_", LANDING_MEMBER_COLUMNS)

    got_ip = {(r.FILE_NAME, r.LINE_NO): r for r in landing_load.landing_inpatient_parse(spark, data_dir).collect()}
    got_b = {(r.FILE_NAME, r.LINE_NO): r for r in landing_load.landing_beneficiary_parse(spark, data_dir).collect()}
    got_bad = {(r.FILE_NAME, r.LINE_NO): r.reason for r in landing_load.landing_rejects(spark, data_dir).collect()}

    assert set(got_ip) == set(exp_ip_ok)
    assert set(got_b) == set(exp_b_ok)
    assert got_bad == {**exp_ip_bad, **exp_b_bad}
    for key, rec in exp_ip_ok.items():
        row = got_ip[key]
        for name, kind in LANDING_INPATIENT_COLUMNS:
            v = rec[name]
            if kind == "string" or v is None:
                assert row[name] == v, (key, name)
            elif kind == "decimal(12,2)":
                assert float(row[name]) == float(v), (key, name)
            else:
                assert row[name] == int(v), (key, name)
    for key, rec in exp_b_ok.items():
        row = got_b[key]
        assert row.calendar_year == int(re.search(r"_([0-9]{4})_", key[0]).group(1))
        for name, kind in LANDING_MEMBER_COLUMNS:
            v = rec[name]
            assert row[name] == (v if kind == "string" or v is None else int(v)), (key, name)


def test_raw_landing_load_counts_every_line(spark, sf001):
    lines = read_table(spark, sf001, "landing_lines")
    report = {r.target: r for r in landing_load.raw_landing_load(spark, sf001).collect()}
    per_target = {r.t: r.n for r in lines.where("LINE_NO <> 1").select(
        F.when(F.col("FILE_NAME").startswith("inpatient_extract_"), "inpatient_claims")
        .otherwise(F.concat(F.lit("beneficiary_"), F.regexp_extract("FILE_NAME", "_([0-9]{4})_", 1)))
        .alias("t")).groupBy("t").agg(F.count("*").alias("n")).collect()}
    assert set(report) == set(per_target)
    for t, n in per_target.items():
        assert report[t].loaded + report[t].rejected == n
    again = {r.target: tuple(r) for r in landing_load.raw_landing_load(spark, sf001).collect()}
    assert again == {t: tuple(r) for t, r in report.items()}


@pytest.mark.parametrize("table", ["inpatient_claims", "quarantine", "ledger"])
def test_ledger_survives_a_stop(spark, sf001, tmp_path, monkeypatch, table):
    lines = read_table(spark, sf001, "landing_lines")
    out = str(tmp_path / "ledger_run")
    names = sorted(r[0] for r in lines.select("FILE_NAME").distinct().collect())
    first = landing_load.load_with_ledger(lines.where(F.col("FILE_NAME").isin(names[:2])), out)
    assert first.count() == 2
    # The load of the other files stops before this table is written; those before it are.
    parquet = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if f"/{table}/" in path:
            raise RuntimeError("stopped")
        return parquet(self, path, *args, **kwargs)

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            landing_load.load_with_ledger(lines, out)
    final = landing_load.load_with_ledger(lines, out)
    again = landing_load.load_with_ledger(lines, out)
    assert final.count() == len(names) and again.count() == len(names)
    for r in final.collect():
        assert r.loaded + r.rejected == r.record_lines
    clean = str(tmp_path / "clean_run")
    targets = [r.target for r in landing_load.load_landing(lines, clean).collect()]
    assert len(targets) > 1
    for t in (*targets, "quarantine"):
        a = spark.read.parquet(f"{out}/{t}").drop("load")
        b = spark.read.parquet(f"{clean}/{t}").select(*a.columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _infer(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vals):
        return "int"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", v) for v in vals):
        return "double"
    return "string"


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_schema_inference_and_positional_load_match_scanner(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    lines = [tuple(r) for r in read_table(spark, data_dir, "landing_lines").collect()]
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, {})[n] = line
    expected = {}
    for f, rows in by_file.items():
        header = [value_of(t, q) for t, q in split_line(rows[1])]
        recs = [[value_of(t, q) for t, q in split_line(rows[n])] for n in rows if n != 1]
        recs = [r for r in recs if len(r) == len(header)]
        for i, h in enumerate(header):
            expected[(f, i + 1)] = ((h or "").strip(), _infer([r[i] for r in recs]))
    got = {(r.FILE_NAME, r.position): (r.column_name, r.inferred_type)
           for r in landing_load.landing_schema_inference(spark, data_dir).collect()}
    assert got == expected

    ok = {}
    for f, rows in by_file.items():
        if not f.startswith("inpatient_extract_"):
            continue
        for n, line in rows.items():
            if n == 1:
                continue
            vals = [value_of(t, q) for t, q in split_line(line)]
            if len(vals) == len(LANDING_INPATIENT_COLUMNS) and all(
                    typed_ok(v, kind) for v, (_, kind) in zip(vals, LANDING_INPATIENT_COLUMNS)):
                ok[(f, n)] = vals
    got = {(r.FILE_NAME, r.LINE_NO): r for r in landing_load.landing_positional_load(spark, data_dir).collect()}
    assert set(got) == set(ok)
    for key, vals in ok.items():
        for v, (name, kind) in zip(vals, LANDING_INPATIENT_COLUMNS):
            g = got[key][name]
            if v is None or kind == "string":
                assert g == v
            elif kind == "decimal(12,2)":
                assert float(g) == float(v)
            else:
                assert g == int(v)
