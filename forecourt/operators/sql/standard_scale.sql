-- Z-scores of the feature rows with mean and population deviation of the train rows.
WITH s AS (SELECT a.txn_id, a.features, p.split FROM assemble_features a JOIN stratified_split p USING (txn_id)),
u AS (SELECT s.txn_id, s.split, i, s.features[i] AS x FROM s, range(1, 8) AS g(i)),
m AS (SELECT i, AVG(x) AS mu, CASE WHEN stddev_pop(x) = 0 OR stddev_pop(x) IS NULL THEN 1.0 ELSE stddev_pop(x) END AS sd
      FROM u WHERE split = 'train' GROUP BY i)
SELECT u.txn_id, u.split, list((u.x - m.mu) / m.sd ORDER BY u.i) AS scaled
FROM u JOIN m USING (i)
GROUP BY u.txn_id, u.split
