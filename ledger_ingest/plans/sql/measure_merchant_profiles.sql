SELECT merchant_category,
       count(*) / sum(count(*)) OVER () AS weight,
       avg(amount::DOUBLE) AS mean_amount,
       stddev_pop(amount::DOUBLE) AS sd_amount,
       coalesce(list_sort(list(DISTINCT merchant_name) FILTER (WHERE merchant_name IS NOT NULL)), []) AS merchants,
       coalesce(list_sort(list(DISTINCT channel) FILTER (WHERE channel IS NOT NULL)), []) AS channels
FROM txn_ledger WHERE merchant_category IS NOT NULL GROUP BY merchant_category
