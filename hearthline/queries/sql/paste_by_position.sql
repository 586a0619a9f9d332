WITH a AS (
    SELECT row_number() OVER (ORDER BY serialno, sporder) AS row_no, *
    FROM (SELECT DISTINCT serialno, sporder FROM acs_person)
), i AS (
    SELECT row_number() OVER (ORDER BY cbserial, serial, pernum) AS row_no, *
    FROM (SELECT DISTINCT cbserial, serial, pernum FROM ipums_person)
)
SELECT row_no, serialno, sporder, serial, pernum,
       coalesce(left(serialno, 4) = left(cbserial, 4) AND right(serialno, 7) = right(cbserial, 7) AND sporder = pernum,
                false) AS same_person
FROM a FULL JOIN i USING (row_no)
