-- uses: observations
WITH runs AS (
    SELECT as_of AS run, lag(as_of) OVER (ORDER BY as_of) AS previous_run
    FROM (SELECT DISTINCT as_of FROM listing_responses)
    QUALIFY previous_run IS NOT NULL
)
SELECT run AS as_of, product_id,
       CASE WHEN old.as_of IS NULL THEN 'appeared'
            WHEN new.as_of IS NULL THEN 'vanished' ELSE 'changed' END AS change_kind,
       old.price AS old_price, new.price AS new_price, old.shop_id AS old_shop_id,
       new.shop_id AS new_shop_id,
       change_kind = 'changed' AND old.product_name IS DISTINCT FROM new.product_name AS renamed
FROM (SELECT * FROM observations JOIN runs ON as_of = previous_run) AS old
FULL JOIN (SELECT * FROM observations JOIN runs ON as_of = run) AS new USING (run, product_id)
WHERE change_kind <> 'changed' OR renamed OR old.price IS DISTINCT FROM new.price
   OR old.shop_id IS DISTINCT FROM new.shop_id
