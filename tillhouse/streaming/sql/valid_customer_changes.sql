-- uses: bronze_customers
SELECT customer_id, email, first_name, last_name,
       CASE WHEN registration_date ~ '.*[+-]\d\d:\d\d'
            THEN timezone('UTC', try_cast(registration_date AS timestamptz))
            ELSE try_cast(registration_date AS timestamp) END AS registration_date,
       loyalty_tier, country, is_active,
       CASE WHEN updated_at ~ '.*[+-]\d\d:\d\d'
            THEN timezone('UTC', try_cast(updated_at AS timestamptz))
            ELSE try_cast(updated_at AS timestamp) END AS updated_at,
       op, ts_ms, batch_no
FROM (SELECT unnest("after"), op, ts_ms, batch_no FROM bronze_customers WHERE NOT is_quarantined)
