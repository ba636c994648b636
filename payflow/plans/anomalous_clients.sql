-- Active clients whose fail rate lies more than two sample deviations from the mean.
WITH a AS (SELECT client_id, fail_rate FROM {{client_summary}} WHERE total_events > 0),
st AS (SELECT avg(fail_rate) AS m, stddev_samp(fail_rate) AS s FROM a)
SELECT a.client_id, a.fail_rate, st.m AS mean_fail_rate, st.s AS stddev_fail_rate, (a.fail_rate - st.m) / st.s AS z_score
FROM a, st
WHERE st.s IS NOT NULL AND st.s > 0 AND abs(a.fail_rate - st.m) > 2 * st.s
