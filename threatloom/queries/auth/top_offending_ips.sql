-- uses: failed_attempts
SELECT row_number() OVER (ORDER BY count(*) DESC, ip)::INT AS rank, ip, count(*) AS failed_attempts
FROM failed_attempts
WHERE ip IS NOT NULL
GROUP BY ip
QUALIFY rank <= 10
