"""Hand-made claims and members covering the readmission rules (made up for the tests)."""

CLAIMS = [
    # member, claim, segment, admitted, discharged, days, drg, dx_1, paid
    ("A", 101, 1, 20080101, 20080105, 4, "291", "4280", "100.00"),
    ("A", 102, 1, 20080106, 20080110, 4, "291", "4280", "100.00"),
    ("A", 103, 1, 20080209, 20080212, 3, "291", "4280", "100.00"),
    ("A", 104, 1, 20080314, 20080315, 1, "291", "4280", "100.00"),
    ("B", 201, 1, 20090301, 20090305, 4, "190", "0389", "100.00"),
    ("B", 202, 1, 20090305, 20090310, 5, "190", "0389", "100.00"),
    ("B", 203, 1, 20090308, 20090309, 1, "190", "0389", "100.00"),
    ("B", 204, 1, 20090320, 20090322, 2, "190", "0389", "100.00"),
    ("C", 301, 1, 20100601, 20100610, 9, "100", "4280", "1000.00"),
    ("C", 301, 2, 20100603, 20100615, 5, "099", "V5789", "250.50"),
    ("C", 301, 3, None, 20100630, 2, "999", "4280", "999.00"),
    ("D", 401, 1, 20080701, None, None, "291", "4280", "100.00"),
    ("D", 402, 1, 20080710, 20080712, 2, "291", "4280", "100.00"),
    ("E", 501, 1, 20080801, 20080801, 0, "291", "4280", "100.00"),
    ("E", 502, 1, 20080801, 20080811, 10, "291", "4280", "100.00"),
    ("E", 503, 1, 20080810, 20080812, 2, "291", "4280", "100.00"),
    ("F", 601, 1, 20090229, 20090303, 2, "291", "4280", "100.00"),
    (None, 701, 1, 20090401, 20090402, 1, "291", "4280", "100.00"),
    ("G", None, 1, 20090401, 20090402, 1, "291", "4280", "100.00"),
    ("H", 801, 1, 20101220, 20101228, 8, "291", "4280", "100.00"),
]

EXPECTED_READMISSIONS = {
    101: (102, 1, True, False), 102: (103, 30, True, False), 103: (104, 31, False, False),
    104: (None, None, False, False), 201: (202, None, False, True), 202: (203, None, False, True),
    203: (204, 11, True, False), 204: (None, None, False, False), 301: (None, None, False, False),
    401: (402, None, False, False), 402: (None, None, False, False), 501: (502, None, False, True),
    502: (503, None, False, True), 503: (None, None, False, False), 801: (None, None, False, False),
}

# member, year, born, died, sex code, indicators equal to 1 (others 2; None = all NULL)
MEMBERS = [
    ("A", 2008, 19400701, None, "1", {"SP_CHF"}),
    ("A", 2009, 19400701, None, "1", {"SP_CHF", "SP_DIABETES"}),
    ("A", 2010, 19400701, None, "1", {"SP_COPD", "SP_DIABETES"}),
    ("B", 2008, 19351231, None, "2", set()),
    ("B", 2009, 19351231, 20091201, "2", {"SP_CHF", "SP_DIABETES"}),
    ("C", 2010, 19500230, None, "9", None),
    ("D", 2010, 19450101, None, "2", {"SP_CHRNKIDN"}),
    ("E", 2010, 19600615, None, "1", {"SP_CHF", "SP_ISCHMCHT"}),
]
