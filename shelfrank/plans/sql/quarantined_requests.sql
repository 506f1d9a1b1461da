-- Invalid recommendation requests with the first failed check.
WITH checked AS (
    SELECT *, CASE
        WHEN mode IS NULL OR mode NOT IN ('book', 'author') THEN 'bad_mode'
        WHEN init IS NOT NULL AND init NOT IN ('nndsvd', 'random') THEN 'bad_init'
        WHEN rank IS NOT NULL AND rank < 1 THEN 'bad_rank'
        WHEN top_n IS NOT NULL AND top_n < 1 THEN 'bad_top_n'
    END AS reason
    FROM (SELECT DISTINCT * FROM rec_requests)
)
SELECT request_id, user_id, mode, init, rank, top_n, requested_at, reason
FROM checked WHERE reason IS NOT NULL
