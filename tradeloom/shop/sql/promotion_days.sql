SELECT CAST(unnest(['2025-02-14', '2025-06-18', '2025-09-09', '2025-11-11', '2025-12-12']) AS DATE) AS promotion_day
