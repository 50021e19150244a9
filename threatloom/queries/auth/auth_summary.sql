-- uses: auth_classify, brute_force_candidates, privilege_escalations, success_after_fail
SELECT
    kind,
    count(*) AS n,
    (SELECT count(*) FROM auth_classify) AS total_events,
    (SELECT count(DISTINCT ip) FROM auth_classify) AS unique_ips,
    (SELECT count(DISTINCT "user") FROM auth_classify) AS unique_users,
    (SELECT count(*) FROM brute_force_candidates) AS brute_force_ips,
    (SELECT count(*) FROM privilege_escalations WHERE is_night) AS night_privilege_ops,
    (SELECT count(*) FROM success_after_fail WHERE ip_failures >= 3) AS successes_after_fail,
    (SELECT min(timestamp) FROM auth_classify) AS first_event,
    (SELECT max(timestamp) FROM auth_classify) AS last_event
FROM auth_classify
GROUP BY kind
