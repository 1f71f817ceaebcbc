WITH f AS (SELECT MIN(file_name) AS name FROM manifest_lines),
d AS (SELECT DISTINCT ON (line_no) line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS txt
      FROM manifest_lines WHERE file_name = (SELECT name FROM f) AND line_no > 1),
p AS (SELECT line_no,
        list_transform(regexp_extract_all(',' || txt, ',("(?:[^"]|"")*"|[^,]*)', 1),
          lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                         WHEN x = '' THEN NULL ELSE x END) AS fl
      FROM d WHERE txt <> '')
SELECT TRY_CAST(fl[1] AS BIGINT) AS PassengerId, TRY_CAST(fl[2] AS INTEGER) AS Survived,
       TRY_CAST(fl[3] AS INTEGER) AS Pclass, fl[4] AS Name, fl[5] AS Sex, TRY_CAST(fl[6] AS DOUBLE) AS Age,
       TRY_CAST(fl[7] AS INTEGER) AS SibSp, TRY_CAST(fl[8] AS INTEGER) AS Parch, fl[9] AS Ticket,
       TRY_CAST(fl[10] AS DOUBLE) AS Fare, fl[11] AS Cabin, fl[12] AS Embarked
FROM p
