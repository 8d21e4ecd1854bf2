"""CSV records parsed line by line, malformed ones kept apart with their position."""

import datetime as dt
from pipekit.sources.csv_lines import record_pattern

HEADER = "user_id,full_name,email,country_code,signup_date,lifetime_value"

# Lines made up for the test, one per malformed kind plus well-formed edge cases.
LINES = [
    "\ufeff" + HEADER,
    'u1,"Doe, Jane",jane@example.com,DE,2026-01-02,10.5\r',
    'u2,"Say ""hi""", ,  fr ,2026-02-03,',
    "",
    "u3,Too,Few,Fields",
    "u4,A,b@c.de,DE,2026-01-01,1,extra",
    'u5,"Unclosed,x@y.z,DE,2026-01-01,1',
    "u6,Bad Date,x@y.z,DE,2026-13-45,1",
    "u7,Bad Value,x@y.z,DE,2026-01-01,abc",
    "u1,\"Doe, Jane\",jane@example.com,DE,2026-01-02,10.5",
    ",,,,,",
]


def test_record_pattern_counts_quoted_commas_once():
    import re

    assert re.match(record_pattern(3), 'a,"b,c",d')
    assert not re.match(record_pattern(3), 'a,"b,c,d')
