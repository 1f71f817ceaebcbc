WITH d AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM manifest_lines),
t AS (SELECT file_name, line_no, line,
             regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt FROM d WHERE line_no > 1),
f AS (SELECT file_name, line_no, line,
             list_transform(regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         WHEN x = '' THEN NULL ELSE x END) AS fl
      FROM t WHERE txt <> ''),
p AS (SELECT file_name, line_no, line, fl,
        TRY_CAST(fl[1] AS BIGINT) AS PassengerId, TRY_CAST(fl[2] AS INTEGER) AS Survived,
        TRY_CAST(fl[3] AS INTEGER) AS Pclass, fl[4] AS Name, fl[5] AS Sex, TRY_CAST(fl[6] AS DOUBLE) AS Age,
        TRY_CAST(fl[7] AS INTEGER) AS SibSp, TRY_CAST(fl[8] AS INTEGER) AS Parch, fl[9] AS Ticket,
        TRY_CAST(fl[10] AS DOUBLE) AS Fare, fl[11] AS Cabin, fl[12] AS Embarked
      FROM f),
g AS (SELECT *, (len(fl) = 12 AND fl[1] IS NOT NULL
        AND (fl[1] IS NULL OR PassengerId IS NOT NULL) AND (fl[2] IS NULL OR Survived IS NOT NULL)
        AND (fl[3] IS NULL OR Pclass IS NOT NULL) AND (fl[6] IS NULL OR Age IS NOT NULL)
        AND (fl[7] IS NULL OR SibSp IS NOT NULL) AND (fl[8] IS NULL OR Parch IS NOT NULL)
        AND (fl[10] IS NULL OR Fare IS NOT NULL)) AS good FROM p),
w AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY PassengerId ORDER BY file_name DESC, line_no DESC) AS rn
                     FROM g WHERE good) WHERE rn = 1),
s AS (SELECT DISTINCT ON (PassengerId) * FROM passengers),
j AS (SELECT w.Survived IS DISTINCT FROM s.Survived AS c_Survived, w.Pclass IS DISTINCT FROM s.Pclass AS c_Pclass, w.Name IS DISTINCT FROM s.Name AS c_Name, w.Sex IS DISTINCT FROM s.Sex AS c_Sex, w.Age IS DISTINCT FROM s.Age AS c_Age, w.SibSp IS DISTINCT FROM s.SibSp AS c_SibSp, w.Parch IS DISTINCT FROM s.Parch AS c_Parch, w.Ticket IS DISTINCT FROM s.Ticket AS c_Ticket, w.Fare IS DISTINCT FROM s.Fare AS c_Fare, w.Cabin IS DISTINCT FROM s.Cabin AS c_Cabin, w.Embarked IS DISTINCT FROM s.Embarked AS c_Embarked
      FROM w JOIN s ON s.PassengerId = w.PassengerId)
SELECT 'Survived' AS "column", COUNT(*) FILTER (WHERE c_Survived) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Pclass' AS "column", COUNT(*) FILTER (WHERE c_Pclass) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Name' AS "column", COUNT(*) FILTER (WHERE c_Name) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Sex' AS "column", COUNT(*) FILTER (WHERE c_Sex) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Age' AS "column", COUNT(*) FILTER (WHERE c_Age) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'SibSp' AS "column", COUNT(*) FILTER (WHERE c_SibSp) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Parch' AS "column", COUNT(*) FILTER (WHERE c_Parch) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Ticket' AS "column", COUNT(*) FILTER (WHERE c_Ticket) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Fare' AS "column", COUNT(*) FILTER (WHERE c_Fare) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Cabin' AS "column", COUNT(*) FILTER (WHERE c_Cabin) AS n_corrected, COUNT(*) AS n_records FROM j
UNION ALL
SELECT 'Embarked' AS "column", COUNT(*) FILTER (WHERE c_Embarked) AS n_corrected, COUNT(*) AS n_records FROM j
