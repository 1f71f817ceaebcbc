WITH clean AS (SELECT ROW_NUMBER() OVER () AS rid, *, CAST(CAST('0x' || substr(md5('10:' || CAST(PassengerId AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER) AS bucket FROM passengers WHERE Survived IS NOT NULL AND Pclass IS NOT NULL AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL AND Fare IS NOT NULL AND NOT isnan(Fare) AND Sex IS NOT NULL AND Embarked IS NOT NULL),
tr AS (SELECT m.model, clean.rid, clean.Survived AS y, clean.Pclass AS f0, clean.SibSp AS f1, clean.Parch AS f2, clean.Sex AS f3 FROM clean JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS model) m ON clean.bucket % 5 <> m.model WHERE clean.bucket < 80),
ev AS (SELECT clean.bucket % 5 AS model, clean.rid, clean.Survived AS y, clean.Pclass AS f0, clean.SibSp AS f1, clean.Parch AS f2, clean.Sex AS f3, clean.PassengerId AS key FROM clean WHERE clean.bucket < 80),
vals AS (SELECT DISTINCT model, 0 AS fi, CAST(f0 AS DOUBLE) AS v FROM tr
          UNION SELECT DISTINCT model, 1, CAST(f1 AS DOUBLE) FROM tr
          UNION SELECT DISTINCT model, 2, CAST(f2 AS DOUBLE) FROM tr),
th AS (SELECT model, fi, t, ROW_NUMBER() OVER (PARTITION BY model, fi ORDER BY t) AS ci FROM (
          SELECT model, fi, (v + LEAD(v) OVER (PARTITION BY model, fi ORDER BY v)) / 2 AS t FROM vals) WHERE t IS NOT NULL),
fr AS (SELECT model, f3 AS v, COUNT(*) AS cnt FROM tr GROUP BY model, f3),
a0 AS (SELECT model, rid, 1 AS node FROM tr),
e0 AS (SELECT model, rid, 1 AS node FROM ev),
s0 AS (SELECT a.model, a.node, COUNT(*) AS n, SUM(t.y) AS p
        FROM a0 a JOIN tr t ON t.model = a.model AND t.rid = a.rid WHERE a.node >= 1 AND a.node < 2 GROUP BY ALL),
cn0 AS (SELECT a.model, a.node, th.fi, th.ci, th.t,
          COUNT(*) FILTER (WHERE CASE th.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= th.t) AS nl,
          COALESCE(SUM(t.y) FILTER (WHERE CASE th.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= th.t), 0) AS pl
        FROM a0 a JOIN tr t ON t.model = a.model AND t.rid = a.rid JOIN th ON th.model = a.model
        WHERE a.node >= 1 AND a.node < 2 GROUP BY ALL),
cv0 AS (SELECT a.model, a.node, t.f3 AS v, COUNT(*) AS n, SUM(t.y) AS p
        FROM a0 a JOIN tr t ON t.model = a.model AND t.rid = a.rid WHERE a.node >= 1 AND a.node < 2 GROUP BY ALL),
cp0 AS (SELECT c.model, c.node, c.v, c.n, c.p,
          ROW_NUMBER() OVER (PARTITION BY c.model, c.node ORDER BY c.p ASC, f.cnt DESC, c.v ASC) AS pos,
          COUNT(*) OVER (PARTITION BY c.model, c.node) AS k_all
        FROM cv0 c JOIN fr f ON f.model = c.model AND f.v = c.v),
cc0 AS (SELECT model, node, 3 AS fi, pos AS ci, CAST(NULL AS DOUBLE) AS t,
          SUM(n) OVER (PARTITION BY model, node ORDER BY pos) AS nl, SUM(p) OVER (PARTITION BY model, node ORDER BY pos) AS pl,
          pos, k_all FROM cp0),
cand0 AS (
        SELECT c.model, c.node, c.fi, c.ci, c.t, c.nl, c.pl, s.n - c.nl AS nr, s.p - c.pl AS pr
        FROM (SELECT model, node, fi, ci, t, nl, pl FROM cn0
              UNION ALL SELECT model, node, fi, ci, t, nl, pl FROM cc0 WHERE pos < k_all) c
        JOIN s0 s ON s.model = c.model AND s.node = c.node
        WHERE s.p > 0 AND s.p < s.n AND c.nl > 0 AND s.n - c.nl > 0),
q0 AS (SELECT *, CAST(pl AS HUGEINT) * (nl - pl) * nr + CAST(pr AS HUGEINT) * (nr - pr) * nl AS num,
          CAST(nl AS HUGEINT) * nr AS den FROM cand0),
sp0 AS (SELECT c.* FROM q0 c WHERE NOT EXISTS (
          SELECT 1 FROM q0 o WHERE o.model = c.model AND o.node = c.node AND
            (o.num * c.den < c.num * o.den OR (o.num * c.den = c.num * o.den AND (o.fi < c.fi OR (o.fi = c.fi AND o.ci < c.ci)))))),
a1 AS (SELECT a.model, a.rid,
          CASE WHEN s.node IS NULL THEN a.node
               WHEN s.fi < 3 AND CASE s.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= s.t THEN 2 * a.node
               WHEN s.fi = 3 AND cp.pos IS NOT NULL AND cp.pos <= s.ci THEN 2 * a.node
               ELSE 2 * a.node + 1 END AS node
        FROM a0 a JOIN tr t ON t.model = a.model AND t.rid = a.rid
        LEFT JOIN sp0 s ON s.model = a.model AND s.node = a.node
        LEFT JOIN cp0 cp ON cp.model = a.model AND cp.node = a.node AND cp.v = t.f3),
e1 AS (SELECT a.model, a.rid,
          CASE WHEN s.node IS NULL THEN a.node
               WHEN s.fi < 3 AND CASE s.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= s.t THEN 2 * a.node
               WHEN s.fi = 3 AND cp.pos IS NOT NULL AND cp.pos <= s.ci THEN 2 * a.node
               ELSE 2 * a.node + 1 END AS node
        FROM e0 a JOIN ev t ON t.model = a.model AND t.rid = a.rid
        LEFT JOIN sp0 s ON s.model = a.model AND s.node = a.node
        LEFT JOIN cp0 cp ON cp.model = a.model AND cp.node = a.node AND cp.v = t.f3),
s1 AS (SELECT a.model, a.node, COUNT(*) AS n, SUM(t.y) AS p
        FROM a1 a JOIN tr t ON t.model = a.model AND t.rid = a.rid WHERE a.node >= 2 AND a.node < 4 GROUP BY ALL),
cn1 AS (SELECT a.model, a.node, th.fi, th.ci, th.t,
          COUNT(*) FILTER (WHERE CASE th.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= th.t) AS nl,
          COALESCE(SUM(t.y) FILTER (WHERE CASE th.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= th.t), 0) AS pl
        FROM a1 a JOIN tr t ON t.model = a.model AND t.rid = a.rid JOIN th ON th.model = a.model
        WHERE a.node >= 2 AND a.node < 4 GROUP BY ALL),
cv1 AS (SELECT a.model, a.node, t.f3 AS v, COUNT(*) AS n, SUM(t.y) AS p
        FROM a1 a JOIN tr t ON t.model = a.model AND t.rid = a.rid WHERE a.node >= 2 AND a.node < 4 GROUP BY ALL),
cp1 AS (SELECT c.model, c.node, c.v, c.n, c.p,
          ROW_NUMBER() OVER (PARTITION BY c.model, c.node ORDER BY c.p ASC, f.cnt DESC, c.v ASC) AS pos,
          COUNT(*) OVER (PARTITION BY c.model, c.node) AS k_all
        FROM cv1 c JOIN fr f ON f.model = c.model AND f.v = c.v),
cc1 AS (SELECT model, node, 3 AS fi, pos AS ci, CAST(NULL AS DOUBLE) AS t,
          SUM(n) OVER (PARTITION BY model, node ORDER BY pos) AS nl, SUM(p) OVER (PARTITION BY model, node ORDER BY pos) AS pl,
          pos, k_all FROM cp1),
cand1 AS (
        SELECT c.model, c.node, c.fi, c.ci, c.t, c.nl, c.pl, s.n - c.nl AS nr, s.p - c.pl AS pr
        FROM (SELECT model, node, fi, ci, t, nl, pl FROM cn1
              UNION ALL SELECT model, node, fi, ci, t, nl, pl FROM cc1 WHERE pos < k_all) c
        JOIN s1 s ON s.model = c.model AND s.node = c.node
        WHERE s.p > 0 AND s.p < s.n AND c.nl > 0 AND s.n - c.nl > 0),
q1 AS (SELECT *, CAST(pl AS HUGEINT) * (nl - pl) * nr + CAST(pr AS HUGEINT) * (nr - pr) * nl AS num,
          CAST(nl AS HUGEINT) * nr AS den FROM cand1),
sp1 AS (SELECT c.* FROM q1 c WHERE NOT EXISTS (
          SELECT 1 FROM q1 o WHERE o.model = c.model AND o.node = c.node AND
            (o.num * c.den < c.num * o.den OR (o.num * c.den = c.num * o.den AND (o.fi < c.fi OR (o.fi = c.fi AND o.ci < c.ci)))))),
a2 AS (SELECT a.model, a.rid,
          CASE WHEN s.node IS NULL THEN a.node
               WHEN s.fi < 3 AND CASE s.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= s.t THEN 2 * a.node
               WHEN s.fi = 3 AND cp.pos IS NOT NULL AND cp.pos <= s.ci THEN 2 * a.node
               ELSE 2 * a.node + 1 END AS node
        FROM a1 a JOIN tr t ON t.model = a.model AND t.rid = a.rid
        LEFT JOIN sp1 s ON s.model = a.model AND s.node = a.node
        LEFT JOIN cp1 cp ON cp.model = a.model AND cp.node = a.node AND cp.v = t.f3),
e2 AS (SELECT a.model, a.rid,
          CASE WHEN s.node IS NULL THEN a.node
               WHEN s.fi < 3 AND CASE s.fi WHEN 0 THEN CAST(t.f0 AS DOUBLE) WHEN 1 THEN CAST(t.f1 AS DOUBLE) ELSE CAST(t.f2 AS DOUBLE) END <= s.t THEN 2 * a.node
               WHEN s.fi = 3 AND cp.pos IS NOT NULL AND cp.pos <= s.ci THEN 2 * a.node
               ELSE 2 * a.node + 1 END AS node
        FROM e1 a JOIN ev t ON t.model = a.model AND t.rid = a.rid
        LEFT JOIN sp1 s ON s.model = a.model AND s.node = a.node
        LEFT JOIN cp1 cp ON cp.model = a.model AND cp.node = a.node AND cp.v = t.f3),
s2 AS (SELECT a.model, a.node, COUNT(*) AS n, SUM(t.y) AS p
        FROM a2 a JOIN tr t ON t.model = a.model AND t.rid = a.rid WHERE a.node >= 4 GROUP BY ALL),
st AS (SELECT model, node, n, p FROM s0 UNION ALL SELECT model, node, n, p FROM s1 UNION ALL SELECT model, node, n, p FROM s2),
at_depth AS (SELECT e.model, e.rid, 2 AS depth, e.node FROM e2 e),
scored AS (SELECT a.model, a.rid, a.depth, CASE WHEN 2 * s.p > s.n THEN 1.0 ELSE 0.0 END AS prediction,
          s.p / s.n AS probability
        FROM at_depth a JOIN st s ON s.model = a.model AND s.node = a.node)
SELECT CAST(s.model AS INTEGER) AS fold, COUNT(*) AS n,
  COUNT(*) FILTER (WHERE s.prediction = CAST(ev.y AS DOUBLE)) / COUNT(*) AS accuracy
FROM scored s JOIN ev ON ev.model = s.model AND ev.rid = s.rid GROUP BY s.model
