-- uses: auth_classify
SELECT line_id, timestamp, host, kind, "user", uid, gid
FROM auth_classify
WHERE kind IN ('useradd', 'userdel', 'usermod')
