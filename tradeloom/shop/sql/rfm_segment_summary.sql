-- uses: buyer_segments
SELECT rfm_segment, count(*) AS users, sum(monetary) AS revenue, avg(frequency) AS avg_frequency
FROM buyer_segments
WHERE method = 'rank_quantile'
GROUP BY rfm_segment
