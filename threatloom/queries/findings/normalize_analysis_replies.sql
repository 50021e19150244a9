-- uses: parsed_replies
SELECT * EXCLUDE received_at
FROM parsed_replies
QUALIFY row_number() OVER (PARTITION BY anomaly_id ORDER BY received_at DESC, reply_id DESC) = 1
