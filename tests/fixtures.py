"""The 13-row edge fixture: landing rows that exercise every cleaning and rounding rule.

Station names, ride ids and times are made up for the tests.
"""

EDGE_ROWS = [
    # source_month, ride_id, started_at, ended_at, start_station_name, member_casual
    ("202407", "r01", "2024-07-01 08:00:00", "2024-07-01 08:10:00", "A", "member"),
    ("202407", "r02", "2024-07-01 09:00:00", "2024-07-01 09:01:00", "A", "Casual"),
    ("202407", "r03", "2024-07-01 10:00:00", "2024-07-01 10:00:59.600", "A", "member"),
    ("202407", "r04", "2024-07-01 11:00:00", "2024-07-01 11:01:00.500", "B", "MEMBER"),
    ("202407", "r05", "2024-06-30 23:50:00", "2024-07-01 00:20:00", "B", "casual"),
    ("202407", "r06", "2024-07-02 00:00:00", "2024-07-03 00:00:00", "", "member"),
    ("202407", "r07", "2024-07-02 00:00:00", "2024-07-03 00:00:00.001", "A", "member"),
    ("202407", "r08", "2024-07-02 12:00:00", "2024-07-02 11:00:00", "A", "casual"),
    ("202407", "r09", "2024-07-02 13:00:00", "", "A", "casual"),
    ("202407", "r10", "2024-07-31 12:00:00", "2024-07-31 12:20:00", "A", " member"),
    ("202408", "r11", "2024-07-31 23:55:00", "2024-08-01 00:05:00", "C", "member"),
    ("202408", "r12", "2024-08-04 07:00:00", "2024-08-04 07:15:00", "A", "casual"),
    ("202411", "r13", "2024-11-03 00:30:00", "2024-11-03 02:30:00", "C", "member"),
]

EDGE_SECONDS = {
    "r01": 600, "r02": 60, "r04": 61, "r05": 1800, "r06": 86400,
    "r10": 1200, "r11": 600, "r12": 900, "r13": 7200,
}


def edge_dicts(rows=EDGE_ROWS):
    keys = ["source_month", "ride_id", "started_at", "ended_at", "start_station_name", "member_casual"]
    return [dict(zip(keys, r)) for r in rows]
