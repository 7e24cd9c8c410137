-- How late distinct ledger rows arrive, per event day.
WITH ledger AS (SELECT DISTINCT * FROM payment_transactions)
SELECT CAST(TransactionTime AS DATE) AS event_date, count(*) AS rows,
       count(*) FILTER (LoadedAt > TransactionTime + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(LoadedAt) - epoch_us(TransactionTime)) / 3.6e9 AS max_delay_hours,
       count(*) FILTER (CAST(LoadedAt AS DATE) > CAST(TransactionTime AS DATE) + 1) AS loaded_after_next_day
FROM ledger GROUP BY 1
