-- uses: pending_queue
SELECT * FROM pending_queue WHERE rank <= 10
