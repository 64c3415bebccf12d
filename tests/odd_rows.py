"""Edge-case rows for every table: nulls, duplicates, extreme IDs, boundary values and malformed lines.

All data, including the profiles and the corrupted text, is synthetic.
"""

from tests.support import numbered_lines

A, B, C, D, E, GHOST = range(5_000_000_001, 5_000_000_007)
SMALLEST, LARGEST = -(2**63), 2**63 - 1
FIRST_ID = 9_000_000

_PROFILES = [
    (A, ' "Quoted ', "American", 0, "back\\slash"),
    (B, None, "American", None, None),
    (C, "NULL", "American ", 51, "Kite\u00a0mending"),
    (D, "#Zoe\u0308", None, -1, "Kite mending"),
    (E, "\U0001f600", "\uff21merican", 50, "x" * 20_000),
    (SMALLEST, "\uff5e", "\U0001f600", 1, "Kite mending"),
    (LARGEST, "Zo\u00eb", "american", 1, " "),
]

_FRIENDSHIPS = [
    (A, B, "50607", "Friend"),
    (B, A, "700101", None),
    (A, B, None, "friend"),
    (B, C, "230229", "Family"),
    (C, A, "000229", "Other"),
    (C, C, "691231", "Partner"),
    (D, None, "101", "Friend"),
    (None, D, " 10101", "Friend"),
    (None, None, "1234567", "Friend"),
    (D, GHOST, "\u0662\u0663\u0660\u0661\u0660\u0661", "Friend"),
    (GHOST, LARGEST, "111230", "Relative"),
    (LARGEST, SMALLEST, "231301", "Relative"),
    (E, E, "0", "Other"),
]

_VISITS = [
    (A, B, "just viewed", 500),
    (A, B, "left a like", 500),
    (A, None, "just viewed", 470),
    (A, B, "left a note", 439),
    (A, B, "added a friendship", 439),
    (B, A, "just viewed", 440),
    (B, A, "left a like", 439),
    (B, A, "added a friendship", 379),
    (B, A, None, 379),
    (B, A, "reported", 378),
    (C, None, "added a friendship", 129_600),
    (C, C, "added a friendship", 129_600),
    (C, A, "Reported", 259_200),
    (C, A, "reported ", 388_801),
    (A, C, "just viewed", 388_801),
    (B, C, "just viewed", 388_800),
    (D, D, "added a friendship", 129_601),
    (None, D, "added a friendship", 0),
    (None, None, None, None),
    (E, A, "just viewed", None),
    (GHOST, D, "just viewed", -1),
    (GHOST, SMALLEST, "just viewed", -1441),
    (SMALLEST, LARGEST, "added a friendship", 1_000_001),
    *[(LARGEST, page, "left a note", 7009 - page % 10) for page in range(15)],
    *[(LARGEST, page, "left a note", 8000 - page % 2) for page in range(16)],
    *[
        (None, GHOST, "just viewed", 1440 * day)
        for day in [3] * 10 + [10] * 9 + [11] * 10
    ],
]

_MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    ",,,,",
    ",,,,,",
    "1,2,3",
    "1\t2\t3\t4\t5",
    '1,"2,2",3,4,5',
]
_BAD_IDS = ["+1", " 1", "1 ", "1.0", "1e3", "-", "\ufeff1", "\u0661", "1\n", str(2**63)]

_PROFILE_LINES = [
    f"{A},,,,",
    f"00{B},,American,,",
    f"{C},NULL,Welsh,1,Chess",
    f"{C},NULL,Welsh,01,Chess",
    f"{C},NULL,American ,51,Kite\u00a0mending",
    f"{GHOST},New,Lone,-0,",
    f"{GHOST},New,,-0,",
    f"{D},Too large,Welsh,{2**31},Chess",
    f"{SMALLEST},Low,Welsh,{-(2**31)},Chess",
]

_FRIENDSHIP_LINES = [
    f"{FIRST_ID},{A},{E},230101,Friend",
    f"{FIRST_ID + 100},{B},{A},230101,Friend",
    f"{FIRST_ID + 101},{A},{A},230101,Friend",
    f"{FIRST_ID + 101},{B},{E},230101,Friend",
    f"{FIRST_ID + 103},{E},{A},,",
    f"{FIRST_ID + 102},{A},{E},230101,Friend",
    f"{FIRST_ID + 104},,{E},230101,Friend",
]

_ACCESS_LINES = [
    f"{FIRST_ID},{E},{B},just viewed,1",
    f"{FIRST_ID + 500},{A},{B},just viewed,43200",
    f"0{FIRST_ID + 500},{A},{B},just viewed,043200",
    f"{FIRST_ID + 500},{A},{D},just viewed,4320",
    f"{FIRST_ID + 501},{A},{E}, odd ,-1",
    f"{FIRST_ID + 502},,,,",
    f"{FIRST_ID + 502},,,,",
]


def _with_ids(rows: list[tuple]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, FIRST_ID)]


def _with_malformed_lines(lines: list[str]) -> list[tuple]:
    return numbered_lines(
        [
            *lines,
            *_MALFORMED_LINES,
            *[f"{invalid_id},2,3,4,5" for invalid_id in _BAD_IDS],
        ],
        FIRST_ID,
        "odd.csv",
    )


ROWS = {
    "profiles": _PROFILES,
    "friendships": _with_ids(_FRIENDSHIPS),
    "access_log": _with_ids(_VISITS) + _with_ids(_VISITS[:19]),
    "profile_lines": _with_malformed_lines(_PROFILE_LINES),
    "friendship_lines": _with_malformed_lines(_FRIENDSHIP_LINES),
    "access_lines": _with_malformed_lines(_ACCESS_LINES),
    "nationality_list": [('Made "up", too ',)],
    "hobby_list": [
        ("Kite mending", "Outdoors"),
        ("Kite mending", "Craft"),
        ("Kite mending", "Craft"),
    ],
}
