"""Raw tables created from CSV files alone. All file contents are made up for the tests."""

import pytest

from carelake.plans.raw_layer import load_raw_layer
from carelake.sources.inferred import infer_column_types

FIRST = '''id,Code,amount,note,big,odd\r
1,0389, 10.50 ,"a, ""b""
c",3000000000,x\r
-2,NA,7,"  ",+5,1\r
'''
SECOND = '''AMOUNT,ID,CODE,EXTRA
"null",3,"NA",
.5,4,12,
'''


def _write(folder, text):
    folder.mkdir(parents=True)
    (folder / "part.csv").write_bytes(text.encode())
    return str(folder)


def test_tables_take_names_and_types_from_their_files(spark, tmp_path):
    extracts = {"t": [_write(tmp_path / "a", FIRST.replace("\r", "")), _write(tmp_path / "b", SECOND)]}
    for _ in range(2):  # a second load replaces the first
        report = {r.column_name: tuple(r)[3:] for r in
                  load_raw_layer(spark, extracts, str(tmp_path / "out")).collect()}
    assert report == {
        "ID": ("int", 4, 0, 6.0), "CODE": ("int", 4, 2, 401.0), "AMOUNT": ("double", 4, 1, 18.0),
        "NOTE": ("string", 4, 3, None), "BIG": ("bigint", 4, 2, 3000000005.0), "ODD": ("string", 4, 2, None),
        "EXTRA": ("string", 4, 4, None)}
    rows = spark.read.parquet(str(tmp_path / "out" / "t"))
    assert rows.where("ID = 1").first().NOTE == 'a, "b"\nc'


@pytest.mark.parametrize("values, kind", [
    (["2147483647", "-2147483648", "+0000000000001"], "int"), (["1", "2147483648"], "bigint"),
    (["-9223372036854775808"], "bigint"), (["9223372036854775808"], "double"), (["123456789", "\t1"], "string"),
])
def test_whole_numbers_take_the_narrowest_type(spark, values, kind):
    assert infer_column_types(spark.createDataFrame([(v,) for v in values], "v string")) == {"v": kind}


def test_files_of_one_delivery_must_share_a_header(spark, tmp_path):
    folder = _write(tmp_path / "a", "x,y\n1,2\n")
    (tmp_path / "a" / "other.csv").write_text("y,x\n3,4\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_raw_layer(spark, {"t": [folder]}, str(tmp_path / "out"))
