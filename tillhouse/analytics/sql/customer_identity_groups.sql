-- uses: silver_customers, silver_clickstream
WITH RECURSIVE clues AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS clue
    FROM silver_customers
    WHERE trim(email, ' ') != ''
    UNION
    SELECT customer_id, 'session', session_id
    FROM silver_clickstream SEMI JOIN silver_customers USING (customer_id)
), links AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS neighbour
    FROM clues one JOIN clues other USING (kind, clue)
), chains AS (
    SELECT customer_id, customer_id AS reached FROM silver_customers
    UNION
    SELECT customer_id, neighbour FROM chains JOIN links USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM chains GROUP BY customer_id
