"""Syslog parser tests. All log lines, including the malformed ones, are synthetic."""

import random
import re
import time
from datetime import UTC, datetime

import duckdb
import pytest

from tests.helpers import (
    START,
    YEAR,
    assert_same_rows,
    collect_column,
    make_log_line,
    make_log_lines_df,
    collect_dicts,
    collect_tuples,
)
from threatloom.operators import auth_kinds, syslog
from threatloom.operators.auth_kinds import FIELDS, MESSAGE_KINDS
from threatloom.queries.statements import load_statements

PEER_FIELDS = {"ip": "10.0.0.7", "port": 50001}
PEER_TEXT = "from 10.0.0.7 port 50001"

MESSAGE_CASES = [
    (
        "sshd",
        f"Accepted gssapi-with-mic for ana {PEER_TEXT} ssh2",
        "ssh_accepted",
        {"method": "gssapi-with-mic", "user": "ana", **PEER_FIELDS},
    ),
    (
        "sshd",
        f"Failed password for invalid user ana {PEER_TEXT} ssh2",
        "ssh_failed_password",
        {"user": "ana", **PEER_FIELDS},
    ),
    (
        "SSHD-session",
        f"message repeated 4 times: [ Failed password for 測試 {PEER_TEXT} ssh2]",
        "ssh_failed_password",
        {"user": "測試", **PEER_FIELDS},
    ),
    (
        "sshd",
        "Failed password for ana from 10.0.0.7 port 99999999999999999999",
        "ssh_failed_password",
        {"user": "ana", "ip": "10.0.0.7"},
    ),
    (
        "sshd",
        "Invalid user\N{NO-BREAK SPACE}ana\N{EM SPACE}from 2001:db8::1 port 2",
        "ssh_invalid_user",
        {"user": "ana", "ip": "2001"},
    ),
    (
        "sshd",
        f"error: maximum authentication attempts exceeded {PEER_TEXT}",
        "ssh_max_attempts",
        PEER_FIELDS,
    ),
    (
        "sshd",
        "User ana from 10.0.0.7 not allowed because it costs $1 \\ day",
        "ssh_not_allowed",
        {"user": "ana", "ip": "10.0.0.7", "reason": "it costs $1 \\ day"},
    ),
    (
        "sshd",
        "Connection closed by invalid user ana 10.0.0.7 port 50001 [ preauth ] [x]",
        "ssh_disconnected",
        {"user": "ana", "reason": "preauth", **PEER_FIELDS},
    ),
    (
        "sshd",
        f"Received disconnect {PEER_TEXT}:11: bye",
        "ssh_recv_disconnect",
        {"code": "11", "reason": "bye", **PEER_FIELDS},
    ),
    (
        "sshd",
        "pam_unix(sshd:session): session opened for user ana(uid=7) by (uid=0)",
        "ssh_session",
        {"action": "opened", "user": "ana(uid=7)"},
    ),
    (
        "sudo",
        "ana : TTY=pts/2 ; PWD=/my files ; USER=root ; COMMAND=/bin/env USER=x "
        + "y" * 9000,
        "sudo_command",
        {
            "user": "ana",
            "tty": "pts/2",
            "pwd": "/my",
            "target_user": "root",
            "command": "/bin/env USER=x " + "y" * 9000,
        },
    ),
    (
        "sudo",
        "pam_unix(sudo:auth): authentication failure; ruser=ana rhost= user=root",
        "sudo_auth_failure",
        {"user": "ana"},
    ),
    (
        "sudo",
        "pam_unix(sudo:session): session opened for user root by ana(uid=7)",
        "sudo_session",
        {"action": "opened", "target_user": "root", "user": "ana(uid=7)"},
    ),
    (
        "su",
        "Successful su for root by ana",
        "su_success",
        {"target_user": "root", "user": "ana"},
    ),
    (
        "su",
        "FAILED su for root by ana",
        "su_failed",
        {"target_user": "root", "user": "ana"},
    ),
    (
        "sshd",
        "pam_unix(sshd:auth): authentication failure; ruser= rhost=10.0.0.7 user=ana",
        "pam_auth_failure",
        {"service": "sshd", "user": "ana"},
    ),
    (
        "ftpd",
        "pam_unix( my ftp :auth): authentication failure; user=ana rhost=10.0.0.7",
        "pam_auth_failure",
        {"service": "my ftp", "user": "ana", "ip": "10.0.0.7"},
    ),
    (
        "login",
        "pam_unix(login:auth): check pass; user unknown",
        "pam_unknown_user",
        {"service": "login"},
    ),
    (
        "login",
        "pam_tally2: user ana (uid=7) tally 6, deny 4",
        "pam_tally",
        {"user": "ana", "uid": 7, "tally": 6},
    ),
    (
        "CRON",
        "pam_unix(cron:session): session closed for user ana",
        "cron_session",
        {"action": "closed", "user": "ana"},
    ),
    (
        "useradd",
        "new user: name=ana, UID=7, GID=08, home=/home/ana",
        "useradd",
        {"user": "ana", "uid": 7, "gid": "08"},
    ),
    ("userdel", "delete user 'o'neil'", "userdel", {"user": "o'neil"}),
    ("usermod", "changed user ana shell", "usermod", {"user": "ana"}),
    (
        "logind",
        "New session 12 of user ana.",
        "logind_new_session",
        {"session_id": "12", "user": "ana."},
    ),
    ("logind", "Removed session 12.", "logind_removed_session", {"session_id": "12."}),
    # Precedence follows the order of MESSAGE_KINDS, not the match position in the message.
    (
        "su",
        "Removed session 3 after FAILED su for root by ana",
        "su_failed",
        {"target_user": "root", "user": "ana"},
    ),
    ("ftpd", f"Failed password for ana {PEER_TEXT}", "unknown", {}),
    ("sshd", "Accepted password for ana from 2001:db8::1 port 2", "unknown", {}),
    ("sshd", "Disconnected from user ana 10.0.0.7 port 50001", "unknown", {}),
]


@pytest.fixture(scope="module")
def lines(spark):
    return make_log_lines_df(
        spark,
        (make_log_line(text, process=process) for process, text, *_ in MESSAGE_CASES),
    )


def test_classifies_every_message_kind_and_extracts_fields(lines):
    assert {kind for _, _, kind, _ in MESSAGE_CASES} == {
        kind.name for kind in MESSAGE_KINDS
    } | {"unknown"}
    parsed_rows = collect_dicts(syslog.parse_auth_log(lines, YEAR).orderBy("line_id"))
    actual = [
        (row["kind"], {f: row[f] for f in FIELDS if row[f] is not None})
        for row in parsed_rows
    ]
    assert actual == [(kind, fields) for _, _, kind, fields in MESSAGE_CASES]


@pytest.mark.parametrize(
    "kinds",
    [
        ["logind_removed_session", "pam_auth_failure"],
        ["ssh_failed_password"],
        ["unknown"],
    ],
)
def test_filtering_by_kind_preserves_precedence(lines, kinds):
    parsed_df = syslog.parse_auth_log(lines, YEAR, kinds, ["user"])
    assert collect_column(parsed_df, "user") == [
        f.get("user") for *_, kind, f in MESSAGE_CASES if kind in kinds
    ]


def test_fuzzed_message_classification_matches_reference_sql(spark):
    rng = random.Random(9)
    tokens = ["TTY=", "PWD=", "USER=", "COMMAND=", ":", " ", " ", "x"]

    def make_fuzzed_line() -> str:
        (process, first, *_), (_, second, *_) = rng.choices(MESSAGE_CASES, k=2)
        spliced = first[: rng.randrange(120)] + second[rng.randrange(40) : 120]
        return make_log_line(" ".join(spliced.split()), process=process)

    raw_lines = [make_fuzzed_line() for _ in range(5000)]
    raw_lines += [
        make_log_line("".join(rng.choices(tokens, k=12)), process="sudo")
        for _ in range(5000)
    ]
    lines_df = make_log_lines_df(spark, raw_lines)
    conn = duckdb.connect()
    conn.register("auth_lines", lines_df.toArrow())
    parsed_df = syslog.parse_auth_log(lines_df, YEAR).drop("message")
    assert assert_same_rows(parsed_df, conn, load_statements()["auth_classify"]) > 9000


def test_adversarial_command_does_not_cause_catastrophic_backtracking(spark):
    command = (
        "/bin/echo " + "TTY=aa " * 400 + "PWD=bb " * 400 + "USER=cc " * 400 + "end"
    )
    line = make_log_line(f"ana : PWD=/ ; USER=root ; COMMAND={command}", process="sudo")
    start_time = time.monotonic()
    assert collect_column(
        syslog.parse_auth_log(make_log_lines_df(spark, [line]), YEAR), "command"
    ) == [command]
    assert time.monotonic() - start_time < 20


REFERENCE_PATTERNS = {
    "sudo_command": r"(\S+)\s*:(?:.*?TTY=(\S+))?(?:.*?PWD=(\S+))?(?:.*?USER=(\S+))?"
    r"(?:.*?COMMAND=(.+))?\Z",
    "pam_unknown_user": r"pam_unix\(([^:]+):auth\):\s+check pass;\s+user unknown",
}


@pytest.mark.parametrize(
    "name, pieces",
    [
        ("sudo_command", [*"a::  ", "TTY=", "PWD=", "USER=", "COMMAND="]),
        (
            "pam_unknown_user",
            [*"a: ", "pam_unix(", ":auth):", ":auth): check pass; user unknown"],
        ),
    ],
)
def test_linear_time_patterns_capture_same_groups_as_reference(name, pieces):
    (kind,) = (kind for kind in auth_kinds.MESSAGE_KINDS if kind.name == name)
    linear_re = re.compile(kind.pattern.replace(r"\z", r"\Z"))
    reference_re = re.compile(REFERENCE_PATTERNS[name])
    rng = random.Random(9)
    for _ in range(100_000):
        message = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        actual, expected = linear_re.match(message), reference_re.search(message)
        assert bool(actual) == bool(expected), message
        if actual:
            captured = {pair for pair in zip(kind.fields, actual.groups()) if pair[1]}
            fields = dict.fromkeys(kind.fields)
            assert captured == {
                pair for pair in zip(fields, expected.groups()) if pair[1]
            }, message


def test_long_adversarial_lines_parse_in_linear_time(spark):
    tokens = [
        "a: ",
        "a:",
        "a : TTY=",
        "USER=",
        ":PWD=",
        "pam_unix(",
        "pam_unix(a:auth):",
        " ",
    ]
    suffixes = ["x", " x", " :", " COMMAND=x", ": :auth) check pass; x"]
    messages = [
        f"a: {token * (100_000 // len(token))}{suffix}"
        for token in tokens
        for suffix in suffixes
    ]
    lines_df = make_log_lines_df(
        spark, (make_log_line(message, process="sudo") for message in messages)
    )
    start_time = time.monotonic()
    assert len(collect_tuples(syslog.parse_auth_log(lines_df, YEAR))) == len(messages)
    assert time.monotonic() - start_time < len(messages)


def test_rejects_unsupported_kind(lines):
    with pytest.raises(ValueError, match="telnet"):
        syslog.parse_auth_log(lines, YEAR, ["telnet"])


def test_headers_allow_padding_any_case_and_unicode(spark):
    raw_lines = [
        "Mar  4 10:00:00 web1 sshd[77]: two  words",
        " \tMAR 04\t10:00:00 web1 sudo:\ttext \N{IDEOGRAPHIC SPACE}",
        "mar 4 10:00:00 wéb copiañ@a.b-c_1[99999999999999999999]: a\N{LINE SEPARATOR}b",
    ]
    assert sorted(
        collect_tuples(syslog.parse_headers(make_log_lines_df(spark, raw_lines), YEAR))
    ) == [
        (1, START, "web1", "sshd", 77, "two  words"),
        (2, START, "web1", "sudo", None, "text"),
        (3, START, "wéb", "copiañ@a.b-c_1", None, "a\N{LINE SEPARATOR}b"),
    ]


def test_malformed_lines_are_skipped_and_counted(spark):
    bad_dates = [
        "Feb 30 10:00:00",
        "Mar 0 10:00:00",
        "Mar 4 24:00:00",
        "Mar 4 23:59:60",
    ]
    bad_formats = [
        "June 4 10:00:00",
        "Mär 4 10:00:00",
        "Xyz 4 10:00:00",
        "Mar ٤ 10:00:00",
    ]
    bad_suffixes = [
        "web1 sshd[77]:",
        "web1 sshd[77]:  ",
        "web1 sshd[]: x",
        "web1 sshd:x",
        "web1 a/b: x",
    ]
    malformed_lines = [
        *("", "  ", "-- MARK --", "#" + make_log_line("x")),
        *(f"{prefix} web1 sshd: x" for prefix in bad_dates + bad_formats),
        *(f"Mar 4 10:00:00 {suffix}" for suffix in bad_suffixes),
    ]
    lines_df = make_log_lines_df(spark, [*malformed_lines, *[make_log_line("x")] * 3])
    assert syslog.parse_headers(lines_df, YEAR).count() == 3
    assert collect_tuples(syslog.parse_coverage(lines_df, YEAR)) == [
        ("a", 20, 3, 17, 85.0)
    ]


def test_leap_day_validity_depends_on_year(spark):
    lines_df = make_log_lines_df(
        spark, ["Feb 29 00:00:00 web1 sshd: x", "Jan 1 00:00:00 web1 sshd: x"]
    )
    assert syslog.parse_headers(lines_df, 2024).count() == 2
    assert collect_column(syslog.parse_headers(lines_df, 2023), "timestamp") == [
        datetime(2023, 1, 1, tzinfo=UTC)
    ]
    assert (
        collect_column(syslog.parse_headers(lines_df), "timestamp")[-1].year
        == datetime.now(UTC).year
    )
