-- uses: line_headers
WITH sshd AS (FROM line_headers WHERE process ILIKE '%sshd%'),
sudo AS (FROM line_headers WHERE process ILIKE '%sudo%'),
cron AS (FROM line_headers WHERE process ILIKE '%cron%'),
tries AS (
    SELECT line_id, 1 AS place, 'ssh_accepted' AS kind, unnest(regexp_extract(message,
        '(Accepted)\s+(password|publickey|keyboard-interactive|gssapi\S*)\s+for\s+(\S+)'
            || '\s+from\s+([\d.]+)\s+port\s+(\d+)',
        ['fit', 'method', 'user', 'ip', 'port'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 2 AS place, 'ssh_failed_password' AS kind, unnest(regexp_extract(message,
        '(Failed) password for (?:invalid user )?(\S+)\s+from\s+([\d.]+)\s+port\s+(\d+)',
        ['fit', 'user', 'ip', 'port'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 3 AS place, 'ssh_invalid_user' AS kind, unnest(regexp_extract(message,
        '(Invalid) user\s+(\S+)\s+from\s+([\d.]+)(?:\s+port\s+(\d+))?',
        ['fit', 'user', 'ip', 'port'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 4 AS place, 'ssh_max_attempts' AS kind, unnest(regexp_extract(message,
        '(maximum) authentication attempts exceeded(?:\s+for\s+(?:invalid user\s+)?(\S+))?'
            || '\s+from\s+([\d.]+)\s+port\s+(\d+)',
        ['fit', 'user', 'ip', 'port'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 5 AS place, 'ssh_not_allowed' AS kind, unnest(regexp_extract(message,
        '(User)\s+(\S+)\s+from\s+([\d.]+)\s+not allowed(?:\s+because\s+(.+))?',
        ['fit', 'user', 'ip', 'reason'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 6 AS place, 'ssh_disconnected' AS kind, unnest(regexp_extract(message,
        '(Disconnected from|Connection closed by)(?:\s+invalid user\s+(\S+))?'
            || '\s+([\d.]+)\s+port\s+(\d+)(?:\s+\[([^\]]+)\])?',
        ['fit', 'user', 'ip', 'port', 'reason'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 7 AS place, 'ssh_recv_disconnect' AS kind, unnest(regexp_extract(message,
        '(Received) disconnect from\s+([\d.]+)\s+port\s+(\d+)(?::\s*(\d+):\s*(.+))?',
        ['fit', 'ip', 'port', 'code', 'reason'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 8 AS place, 'ssh_session' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(sshd:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)',
        ['fit', 'action', 'user'])) FROM sshd
    UNION ALL BY NAME
    SELECT line_id, 9 AS place, 'sudo_command' AS kind, unnest(regexp_extract(message,
        '(\S+)\s*(:)(?:.*?TTY=(\S+))?(?:.*?PWD=(\S+))?(?:.*?USER=(\S+))?(?:.*?COMMAND=(.+))?$',
        ['user', 'fit', 'tty', 'pwd', 'target_user', 'command'])) FROM sudo
    UNION ALL BY NAME
    SELECT line_id, 10 AS place, 'sudo_auth_failure' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(sudo:auth\):\s+authentication failure(?:.*?user=(\S+))?(?:.*?ruser=(\S+))?',
        ['fit', 'user', 'ruser'])) FROM sudo
    UNION ALL BY NAME
    SELECT line_id, 11 AS place, 'sudo_session' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(sudo:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)'
            || '(?:\s+by\s+(\S+))?',
        ['fit', 'action', 'target_user', 'user'])) FROM sudo
    UNION ALL BY NAME
    SELECT line_id, 12 AS place, 'su_success' AS kind, unnest(regexp_extract(message,
        '(Successful) su for\s+(\S+)\s+by\s+(\S+)',
        ['fit', 'target_user', 'user'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 13 AS place, 'su_failed' AS kind, unnest(regexp_extract(message,
        '(FAILED) su for\s+(\S+)\s+by\s+(\S+)',
        ['fit', 'target_user', 'user'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 14 AS place, 'pam_auth_failure' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(([^:]+):auth\):\s+authentication failure'
            || '(?:.*?user=(\S+))?(?:.*?rhost=([\d.]+))?',
        ['fit', 'service', 'user', 'ip'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 15 AS place, 'pam_unknown_user' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(([^:]+):auth\):\s+check pass;\s+user unknown',
        ['fit', 'service'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 16 AS place, 'pam_tally' AS kind, unnest(regexp_extract(message,
        '(pam_tally)2?:\s+user\s+(\S+)(?:\s+\(uid=(\d+)\))?\s+tally\s+(\d+)',
        ['fit', 'user', 'uid', 'tally'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 17 AS place, 'cron_session' AS kind, unnest(regexp_extract(message,
        '(pam_unix)\(cron:session\):\s+session\s+(opened|closed)\s+for\s+user\s+(\S+)',
        ['fit', 'action', 'user'])) FROM cron
    UNION ALL BY NAME
    SELECT line_id, 18 AS place, 'useradd' AS kind, unnest(regexp_extract(message,
        '(new) user:\s+name=(\S+),\s+UID=(\d+),\s+GID=(\d+)',
        ['fit', 'user', 'uid', 'gid'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 19 AS place, 'userdel' AS kind, unnest(regexp_extract(message,
        '(delete|remove) user (\S+)', ['fit', 'user'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 20 AS place, 'usermod' AS kind, unnest(regexp_extract(message,
        '(changed?) user (\S+)', ['fit', 'user'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 21 AS place, 'logind_new_session' AS kind, unnest(regexp_extract(message,
        '(New) session\s+(\S+)\s+of user\s+(\S+)',
        ['fit', 'session_id', 'user'])) FROM line_headers
    UNION ALL BY NAME
    SELECT line_id, 22 AS place, 'logind_removed_session' AS kind, unnest(regexp_extract(message,
        '(Removed) session\s+(\S+)', ['fit', 'session_id'])) FROM line_headers
),
first_fits AS (
    FROM tries WHERE fit <> '' QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY place) = 1
)
SELECT
    line_id, timestamp, host, process, pid,
    coalesce(f.kind, 'unknown') AS kind,
    CASE
        WHEN f.kind IN ('userdel', 'usermod') THEN regexp_replace(f."user", '^''|''$', '', 'g')
        ELSE nullif(f."user", '')
    END AS "user",
    nullif(target_user, '') AS target_user,
    nullif(ip, '') AS ip,
    try_cast(port AS BIGINT) AS port,
    nullif(method, '') AS method,
    trim(nullif(command, '')) AS command,
    nullif(tty, '') AS tty,
    nullif(pwd, '') AS pwd,
    nullif(action, '') AS action,
    trim(nullif(reason, '')) AS reason,
    trim(nullif(service, '')) AS service,
    try_cast(uid AS BIGINT) AS uid,
    nullif(gid, '') AS gid,
    try_cast(tally AS BIGINT) AS tally,
    nullif(ruser, '') AS ruser,
    nullif(session_id, '') AS session_id,
    nullif(code, '') AS code
FROM line_headers LEFT JOIN first_fits f USING (line_id)
