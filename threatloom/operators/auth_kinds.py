"""Authentication log message kinds, with their regex patterns and severities."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MessageKind:
    """Parsing and classification rule for one message format.

    `fields` names the capture groups of `pattern`, in order. Every matching message contains one
    of the `keywords`, which serve as a much cheaper prefilter than the regex. If `process` is set,
    it must be a case-insensitive substring of the logging process's name. The pattern can match
    anywhere in the message unless it is `anchored`, in which case it is matched from the start
    and must consume any prefix itself.
    """

    name: str
    event_type: str
    severity: int
    keywords: tuple[str, ...]
    pattern: str
    fields: tuple[str, ...]
    process: str | None = None
    anchored: bool = False


# Log lines are attacker-controlled, so every pattern must run in linear time to prevent ReDoS. The
# naive sudo pattern does not, because it rescans to the end of the line after every colon and key:
#     (\S+)\s*:(?:.*?TTY=(\S+))?(?:.*?PWD=(\S+))?(?:.*?USER=(\S+))?(?:.*?COMMAND=(.+))?\z
# The version below captures the same groups, but checks the remainder only once per part.
_SKIP_TO_LAST_WORD = r"(?>.*\s|)"


def _build_remainder_pattern(keys: str) -> str:
    """Build a lookahead: the line ends here, with a command, or with a value for one of `keys`."""
    return rf"(?=\z|.*?COMMAND=.|{_SKIP_TO_LAST_WORD}\S*?(?:{keys})=\S)"


def _build_sudo_field_pattern(key: str, later_keys: str) -> str:
    """Build a pattern that captures the value of `key`.

    It tries the first value, in full or up to an embedded `COMMAND=`, then one that ends the line.
    """
    value_pattern = rf"\S++{_build_remainder_pattern(later_keys)}|\S+(?=COMMAND=.)"
    return rf"(?>(?>.*?{key}=(?=\S))({value_pattern})|{_SKIP_TO_LAST_WORD}\S*?{key}=(\S++)|)"


_SUDO_USER = (
    # Capture the first word with a colon in or after it, up to the last colon where the rest matches.
    r"(?>(?>.*?(?<!\S)(?=\S+?:|\S++\s++:))("
    rf"\S++(?=\s++:{_build_remainder_pattern('TTY|PWD|USER')})"
    rf"|(?>\S+(?=:))(?=:{_build_remainder_pattern('TTY|PWD|USER')})"
    r"|(?=\S++\z)\S+(?=:[^\s:]*?(?:TTY|PWD|USER|COMMAND)=.)"
    r"|\S+(?=:[^\s:]*?COMMAND=.)"
    # Fall back to the word before a trailing colon.
    r")|.*?(?<!\S)(\S+(?=\s*+:\z)))\s*+:"
)
_SUDO_COMMAND = (
    _SUDO_USER
    + _build_sudo_field_pattern("TTY", "PWD|USER")
    + _build_sudo_field_pattern("PWD", "USER")
    + _build_sudo_field_pattern("USER", "COMMAND")
    + r"(?:.*?COMMAND=(.+))?\z"
)
# Service names contain no colon, so only the first `pam_unix(` between two colons needs checking.
_PAM_AUTH = r"(?:.*?:)??(?>[^:]*?pam_unix\()([^:]++):auth\):"

# Messages from sshd, sudo, su, PAM, cron, account management tools and logind. First match wins.
MESSAGE_KINDS = (
    MessageKind(
        name="ssh_accepted",
        event_type="auth_success",
        severity=1,
        process="sshd",
        keywords=("Accepted",),
        pattern=r"Accepted\s+(password|publickey|keyboard-interactive|gssapi\S*)"
        r"\s+for\s+(\S+)\s+from\s+([0-9.]+)\s+port\s+([0-9]+)",
        fields=("method", "user", "ip", "port"),
    ),
    MessageKind(
        name="ssh_failed_password",
        event_type="auth_failure",
        severity=3,
        process="sshd",
        keywords=("Failed password",),
        pattern=r"Failed password for (?:invalid user )?(\S+)\s+from\s+([0-9.]+)\s+port\s+([0-9]+)",
        fields=("user", "ip", "port"),
    ),
    MessageKind(
        name="ssh_invalid_user",
        event_type="auth_failure",
        severity=3,
        process="sshd",
        keywords=("Invalid user",),
        pattern=r"Invalid user\s+(\S+)\s+from\s+([0-9.]+)(?:\s+port\s+([0-9]+))?",
        fields=("user", "ip", "port"),
    ),
    MessageKind(
        name="ssh_max_attempts",
        event_type="brute_force",
        severity=4,
        process="sshd",
        keywords=("maximum authentication",),
        pattern=r"maximum authentication attempts exceeded(?:\s+for\s+(?:invalid user\s+)?(\S+))?"
        r"\s+from\s+([0-9.]+)\s+port\s+([0-9]+)",
        fields=("user", "ip", "port"),
    ),
    MessageKind(
        name="ssh_not_allowed",
        event_type="policy_violation",
        severity=3,
        process="sshd",
        keywords=("not allowed",),
        pattern=r"User\s+(\S+)\s+from\s+([0-9.]+)\s+not allowed(?:\s+because\s+(.+))?",
        fields=("user", "ip", "reason"),
    ),
    MessageKind(
        name="ssh_disconnected",
        event_type="connection",
        severity=1,
        process="sshd",
        keywords=("Disconnected from", "Connection closed by"),
        pattern=r"(?:Disconnected from|Connection closed by)(?:\s+invalid user\s+(\S+))?"
        r"\s+([0-9.]+)\s+port\s+([0-9]+)(?:\s+\[([^\]]+)\])?",
        fields=("user", "ip", "port", "reason"),
    ),
    MessageKind(
        name="ssh_recv_disconnect",
        event_type="connection",
        severity=1,
        process="sshd",
        keywords=("Received disconnect",),
        pattern=r"Received disconnect from\s+([0-9.]+)\s+port\s+([0-9]+)(?::\s*([0-9]+):\s*(.+))?",
        fields=("ip", "port", "code", "reason"),
    ),
    MessageKind(
        name="ssh_session",
        event_type="session",
        severity=1,
        process="sshd",
        keywords=("(sshd:session)",),
        pattern=r"pam_unix\(sshd:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)",
        fields=("action", "user"),
    ),
    MessageKind(
        name="sudo_command",
        event_type="privilege_op",
        severity=2,
        process="sudo",
        keywords=(":",),
        pattern=_SUDO_COMMAND,
        fields=(
            "user",
            "user",
            "tty",
            "tty",
            "pwd",
            "pwd",
            "target_user",
            "target_user",
            "command",
        ),
        anchored=True,
    ),
    MessageKind(
        name="sudo_auth_failure",
        event_type="auth_failure",
        severity=4,
        process="sudo",
        keywords=("(sudo:auth)",),
        pattern=r"pam_unix\(sudo:auth\):\s+authentication failure"
        r"(?:.*?user=(\S+))?(?:.*?ruser=(\S+))?",
        fields=("user", "ruser"),
    ),
    MessageKind(
        name="sudo_session",
        event_type="session",
        severity=1,
        process="sudo",
        keywords=("(sudo:session)",),
        pattern=r"pam_unix\(sudo:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)"
        r"(?:\s+by\s+(\S+))?",
        fields=("action", "target_user", "user"),
    ),
    MessageKind(
        name="su_success",
        event_type="privilege_op",
        severity=3,
        keywords=("Successful su",),
        pattern=r"Successful su for\s+(\S+)\s+by\s+(\S+)",
        fields=("target_user", "user"),
    ),
    MessageKind(
        name="su_failed",
        event_type="auth_failure",
        severity=3,
        keywords=("FAILED su",),
        pattern=r"FAILED su for\s+(\S+)\s+by\s+(\S+)",
        fields=("target_user", "user"),
    ),
    MessageKind(
        name="pam_auth_failure",
        event_type="auth_failure",
        severity=3,
        keywords=(":auth)",),
        pattern=rf"{_PAM_AUTH}\s+authentication failure"
        r"(?:.*?user=(\S+))?(?:.*?rhost=([0-9.]+))?",
        fields=("service", "user", "ip"),
        anchored=True,
    ),
    MessageKind(
        name="pam_unknown_user",
        event_type="auth_failure",
        severity=2,
        keywords=("check pass;",),
        pattern=rf"{_PAM_AUTH}\s+check pass;\s+user unknown",
        fields=("service",),
        anchored=True,
    ),
    MessageKind(
        name="pam_tally",
        event_type="brute_force",
        severity=4,
        keywords=("pam_tally",),
        pattern=r"pam_tally2?:\s+user\s+(\S+)(?:\s+\(uid=([0-9]+)\))?\s+tally\s+([0-9]+)",
        fields=("user", "uid", "tally"),
    ),
    MessageKind(
        name="cron_session",
        event_type="scheduled_task",
        severity=1,
        process="cron",
        keywords=("(cron:session)",),
        pattern=r"pam_unix\(cron:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)",
        fields=("action", "user"),
    ),
    MessageKind(
        name="useradd",
        event_type="account_change",
        severity=4,
        keywords=("new user:",),
        pattern=r"new user:\s+name=(\S+),\s+UID=([0-9]+),\s+GID=([0-9]+)",
        fields=("user", "uid", "gid"),
    ),
    MessageKind(
        name="userdel",
        event_type="account_change",
        severity=4,
        keywords=("delete user", "remove user"),
        pattern=r"(?:delete|remove) user (\S+)",
        fields=("user",),
    ),
    MessageKind(
        name="usermod",
        event_type="account_change",
        severity=3,
        keywords=("change",),
        pattern=r"(?:change|changed) user (\S+)",
        fields=("user",),
    ),
    MessageKind(
        name="logind_new_session",
        event_type="session",
        severity=1,
        keywords=("New session",),
        pattern=r"New session\s+(\S+)\s+of user\s+(\S+)",
        fields=("session_id", "user"),
    ),
    MessageKind(
        name="logind_removed_session",
        event_type="session",
        severity=1,
        keywords=("Removed session",),
        pattern=r"Removed session\s+(\S+)",
        fields=("session_id",),
    ),
)

UNKNOWN_KIND = "unknown"
LOGIN_KIND = "ssh_accepted"

# All fields that can be extracted from a message, in output order.
FIELDS = (
    "user",
    "target_user",
    "ip",
    "port",
    "method",
    "command",
    "tty",
    "pwd",
    "action",
    "reason",
    "service",
    "uid",
    "gid",
    "tally",
    "ruser",
    "session_id",
    "code",
)
INTEGER_FIELDS = ("port", "uid", "tally")
# Fields whose capture groups can match whitespace.
FREE_TEXT_FIELDS = ("command", "reason", "service")

# These account management tools wrap the username in single quotes.
QUOTED_USER_KINDS = ("userdel", "usermod")
# Failed attempts that count toward brute-force detection.
FAILURE_KINDS = (
    "ssh_failed_password",
    "ssh_invalid_user",
    "ssh_max_attempts",
    "pam_auth_failure",
    "sudo_auth_failure",
    "su_failed",
)
# Privileged operations via sudo or su.
PRIVILEGE_KINDS = ("sudo_command", "sudo_session", "su_success", "su_failed")
# Kinds whose severity is raised by one level at night.
NIGHT_SENSITIVE_KINDS = ("sudo_command", "su_success", "ssh_accepted")
# Kinds that are anomaly hints regardless of context.
HINT_KINDS = ("useradd", "userdel", "sudo_auth_failure")
