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
        AND (fl[10] IS NULL OR Fare IS NOT NULL)) AS good FROM p)
SELECT file_name, line_no, PassengerId, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked FROM g WHERE good
